"""Bank payment queries and their SQL definitions."""
