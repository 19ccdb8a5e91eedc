"""Streaming payment ingestion: one query maintains the payments table and its views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import Source, stream_feed
from strataledger.sources.tables import Table
from strataledger.streaming.changes import Changes
from strataledger.streaming.merges import merge_payments, merge_reports
from strataledger.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_ledger_stream,
)
from strataledger.streaming.views import View


def stream_payments(
    ledger: Ledger,
    source: str,
    views: Sequence[View] = (),
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge incoming bank files into the payments table and update ``views``.

    Payments are deduplicated by ID, keeping the first valid line in file order regardless of
    batching or arrival order.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        fresh_views = _get_up_to_date_views(ledger, views)
        _update_views(
            ledger,
            views,
            fresh_views,
            {tables.PAYMENTS: merge_payments(ledger, batch_df)},
        )

    stream_df = stream_feed(
        ledger.spark, feeds.PAYMENT_FILE, source, trigger.files_per_batch
    )
    return start_ledger_stream(stream_df, ledger, "payments", merge_batch, trigger)


def stream_payments_and_costs(
    ledger: Ledger,
    payment_source: str,
    cost_source: str,
    extra_costs: Source,
    views: Sequence[View],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream payments as in ``stream_payments``, with monthly cost reports as a second feed.

    Both feeds run in one query, so each micro-batch commits its payments and reports atomically.
    Reports create billable periods, to which ``extra_costs`` are then posted.
    """
    sources = {feeds.PAYMENT_FILE: payment_source, feeds.COST_FILE: cost_source}
    payment_stream, cost_stream = (
        stream_feed(ledger.spark, feed, path, trigger.files_per_batch).select(
            lit(feed.name).alias("feed"), struct("*").alias(feed.name)
        )
        for feed, path in sources.items()
    )

    def merge_batch(batch_df: DataFrame) -> None:
        payments_df, costs_df = (
            batch_df.filter(col("feed") == feed.name).select(f"{feed.name}.*")
            for feed in sources
        )
        fresh_views = _get_up_to_date_views(ledger, views)
        previous_revision = ledger.revision(tables.PERIODS)
        changes = {
            tables.PAYMENTS: merge_payments(ledger, payments_df),
            tables.PERIODS: merge_reports(ledger, costs_df, extra_costs),
        }
        if ledger.revision(tables.PERIODS) != previous_revision:
            fresh_views = [
                view for view in fresh_views if tables.PERIODS not in view.reads
            ]
        _update_views(ledger, views, fresh_views, changes)

    stream_df = payment_stream.unionByName(cost_stream, allowMissingColumns=True)
    return start_ledger_stream(
        stream_df, ledger, "payments_and_costs", merge_batch, trigger
    )


def refresh_views(ledger: Ledger, views: Sequence[View]) -> None:
    """Rebuild missing or stale views without waiting for the next micro-batch."""
    with ledger.transaction():
        fresh_views = _get_up_to_date_views(ledger, views)
        _update_views(
            ledger, [view for view in views if view not in fresh_views], [], {}
        )


def _get_table_revisions(ledger: Ledger, view: View) -> list[str]:
    return [
        ledger.revision(table) for table in (*view.follows, *view.reads, *view.writes)
    ]


def _get_up_to_date_views(ledger: Ledger, views: Sequence[View]) -> list[View]:
    """Return the views whose input and output tables are unchanged since their last update."""
    revisions = ledger.properties.get("views", {})
    return [
        view
        for view in views
        if revisions.get(view.name) == _get_table_revisions(ledger, view)
    ]


def _update_views(
    ledger: Ledger,
    views: Sequence[View],
    fresh_views: Sequence[View],
    changes: Mapping[Table, Changes],
) -> None:
    for view in views:
        if view in fresh_views:
            view.revise(ledger, *(changes[table] for table in view.follows))
        else:
            for table in view.writes:
                ledger.clear(table)
            view.revise(
                ledger,
                *(Changes.of_whole(ledger.read(table)) for table in view.follows),
            )
        ledger.properties.setdefault("views", {})[view.name] = _get_table_revisions(
            ledger, view
        )
