"""Data quality and box-office reports."""
