"""Owner and tenant queries and their SQL definitions."""
