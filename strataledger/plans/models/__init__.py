"""Predictive queries, with a SQL definition for the one that has an exact result."""
