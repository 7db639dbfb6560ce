"""Column expressions for parsing text, JSON and numbers from the source feeds."""
