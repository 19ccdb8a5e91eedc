"""Receivables and payment behavior queries and their SQL definitions."""
