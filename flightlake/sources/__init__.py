"""Reading raw extracts and reading or writing tables."""
