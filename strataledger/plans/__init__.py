"""Predefined queries: each takes a session and a folder, and returns a DataFrame.

The folder contains the raw feeds. Reporting queries also accept a stored ledger's folder.
Queries named after a job run that job on a temporary ledger and return its output, which
provides a dry run without modifying a real ledger.
"""
