"""Column expressions used by the cleaning, staging and mart steps."""
