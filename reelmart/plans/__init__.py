"""Business logic for the film warehouse, as pure DataFrame transformations."""
