"""Statistical models of film revenue."""
