"""Streaming job that applies account changes to the units table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strataledger.jobs.imports import import_accounts_with_history
from strataledger.operators.accounts import count_applied_lines, validate_accounts
from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import ingest_feed, stream_feed
from strataledger.streaming.changes import increment_totals
from strataledger.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_ledger_stream,
)
from strataledger.streaming.tables import ACCOUNT_ACTIVITY


def stream_accounts(
    ledger: Ledger, source: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge incoming account files into the units table. Older lines never overwrite newer ones."""

    def merge_batch(batch_df: DataFrame) -> None:
        lines = ingest_feed(ledger, feeds.ACCOUNT_FILE, batch_df)
        import_accounts_with_history(ledger, lines)
        validated = validate_accounts(lines, ledger.read(tables.BUILDINGS))
        counts = count_applied_lines(ledger.read(tables.UNITS), validated)
        increment_totals(ledger, ACCOUNT_ACTIVITY, counts)

    lines = stream_feed(
        ledger.spark, feeds.ACCOUNT_FILE, source, trigger.files_per_batch
    )
    return start_ledger_stream(lines, ledger, "accounts", merge_batch, trigger)


def get_account_state(ledger: Ledger) -> DataFrame:
    """Return each unit's account, its source line and the number of lines applied."""
    return (
        ledger.read(tables.UNITS)
        .select("unit_id", "account_no")
        .join(ledger.read(tables.ACCOUNT_MARKS), "unit_id")
        .join(ledger.read(ACCOUNT_ACTIVITY), "unit_id")
    )
