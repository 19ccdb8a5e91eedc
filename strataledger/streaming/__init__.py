"""Structured Streaming jobs that update the ledger incrementally as files arrive.

Late data is always accepted, so there are no watermarks. State is stored in the ledger's tables,
and each micro-batch is merged in a single transaction that also records its batch id.
"""
