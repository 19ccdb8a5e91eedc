"""Data quality queries and their SQL definitions."""
