"""Ledger inspection and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strataledger.sources.ledger import Ledger, LedgerError


def show_table(ledger: Ledger, table: str) -> DataFrame:
    """Read a ledger table by name, such as bills or quarantine_payment_file."""
    if table not in ledger.tables:
        raise LedgerError(
            f"There is no table {table}, only {', '.join(ledger.tables)}."
        )
    return ledger.read(ledger.tables[table])


def list_superseded_folders(ledger: Ledger) -> list[str]:
    """List folders the ledger no longer references; delete them only when no job is running."""
    return ledger.superseded_folders()
