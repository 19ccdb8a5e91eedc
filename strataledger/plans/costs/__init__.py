"""Building cost queries, with their SQL definitions."""
