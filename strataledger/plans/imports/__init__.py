"""Raw file ingestion queries, with their SQL definitions."""
