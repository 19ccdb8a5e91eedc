"""Jobs that update a stored ledger. Each job is idempotent and runs in a single transaction."""
