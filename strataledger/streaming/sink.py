"""Streaming sink that applies each micro-batch to the ledger exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strataledger.sources.ledger import Ledger, LedgerConflict

MAX_RETRIES = 4


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    With an ``interval`` such as ``"10 minutes"``, the query runs until stopped. Without one, it
    processes the available files and terminates.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_ledger_stream(
    df: DataFrame,
    ledger: Ledger,
    name: str,
    merge: Callable[[DataFrame], None],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge`` inside a ledger transaction.

    Spark replays a batch that was interrupted before its checkpoint. The batch ID is committed
    with its changes, which makes replays idempotent. The checkpoint is stored in the ledger
    directory so the two stay together. If another job or stream commits concurrently, the merge
    is retried on top of that commit; each writer needs its own ``Ledger`` instance.
    """

    def merge_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with ledger.transaction():
            last_batch_ids = ledger.properties.setdefault("merged_batches", {})
            if batch_id > last_batch_ids.get(name, -1):
                merge(batch_df)
                last_batch_ids[name] = batch_id
            else:
                # A stateful query only advances its state store when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    def commit_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_RETRIES):
            with suppress(LedgerConflict):
                return merge_idempotently(batch_df, batch_id)
        return merge_idempotently(batch_df, batch_id)

    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", ledger.folder.path_of(f"_streams/{name}"))
        .foreachBatch(commit_with_retries)
        .trigger(**trigger_kwargs)
        .start()
    )
