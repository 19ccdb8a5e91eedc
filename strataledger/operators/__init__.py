"""DataFrame-to-DataFrame transformations that do not use storage paths or modify the ledger."""
