"""Micro-batch change sets and incremental aggregate updates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from strataledger.operators.keyed import build_key_set
from strataledger.session import materialize
from strataledger.sources.ledger import Ledger
from strataledger.sources.tables import BY_PAID_MONTH, NULL_PARTITION, Table


@dataclass
class Changes:
    """The rows a micro-batch ``added`` to a table, and the existing rows they replaced.

    If ``whole`` is set, ``added`` is the entire table and derived tables need a full refresh.
    """

    added: DataFrame
    withdrawn: DataFrame
    whole: bool = False

    @classmethod
    def of_whole(cls, df: DataFrame) -> Changes:
        """Create a full-refresh change set that treats every row as added."""
        return cls(df, df.limit(0), whole=True)

    @cached_property
    def signed(self) -> DataFrame:
        """All changed rows, with a ``sign`` of 1 if added and -1 if withdrawn."""
        return self.added.withColumn("sign", lit(1)).unionByName(
            self.withdrawn.withColumn("sign", lit(-1))
        )

    def narrowing(
        self, affected: DataFrame, *keys: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters rows to the affected keys (a no-op on full refresh)."""
        if self.whole:
            return lambda df: df
        affected_keys = build_key_set(affected, keys)
        return lambda df: df.join(affected_keys, list(keys), "left_semi")

    @cached_property
    def months(self) -> list[str] | None:
        """The partitions containing changed payments, or None for all partitions."""
        return None if self.whole else list(BY_PAID_MONTH.counts(self.signed))

    @cached_property
    def earliest(self) -> date:
        """The earliest ``paid_on`` among changed payments, or ``date.max`` if none has a date."""
        return self.signed.agg(F.min("paid_on")).first()[0] or date.max

    def read_since(
        self, ledger: Ledger, table: Table, lookback_days: int = 0
    ) -> DataFrame:
        """Read monthly partitions starting from ``lookback_days`` before the earliest change."""
        if self.whole:
            return ledger.read(table)
        start_month = (self.earliest - timedelta(days=lookback_days)).replace(day=1)
        months = ledger.partitions(table)
        recent = months and [
            name for name in months if str(start_month) <= name != NULL_PARTITION
        ]
        return ledger.read(table, recent).filter(
            expr(table.partitioning.expression) >= start_month
        )


def increment_totals(ledger: Ledger, table: Table, deltas: DataFrame) -> None:
    """Add ``deltas`` (one row per key) to the stored totals, updating only those keys."""
    if ledger.is_empty(table):
        ledger.append(table, deltas)
        return
    key = list(table.key)
    deltas = materialize(deltas.select(*table.columns))
    affected = ledger.read(table, list(table.partitioning.counts(deltas)))
    existing = affected.join(build_key_set(deltas, key), key, "left_semi")
    sums = (F.sum(name).alias(name) for name in table.columns if name not in key)
    ledger.upsert(table, existing.unionByName(deltas).groupBy(*key).agg(*sums))
