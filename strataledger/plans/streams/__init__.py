"""Queries that run streaming jobs to completion, and their SQL definitions."""
