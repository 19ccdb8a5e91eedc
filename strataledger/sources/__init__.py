"""Data sources and sinks: raw feeds, the stored ledger and published files."""
