"""Data quality checks for missing, invalid or changed data in the inputs and stored tables."""
