"""PII encryption queries."""
