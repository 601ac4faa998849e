"""Data quality checks for source and derived tables."""
