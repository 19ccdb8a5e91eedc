"""Billing and period-close queries, with their SQL definitions."""
