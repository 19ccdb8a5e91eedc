"""Column expressions and join helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from strataledger.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def valid_text(column: str = "text") -> Column:
    """Return the document text, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text(column)).alias(column)


def row_key() -> Column:
    """Build a composite row key that handles null and duplicate ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("nameless"),
        doc_id(),
        xxhash64(text()).alias("text_hash"),
    ).alias("row_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping each group's canonical row and all ungrouped rows.

    ``members`` maps each grouped ``row_key`` to ``keeper``, the key of its group's canonical row.
    If several rows share the canonical id and text, only one is kept.
    """
    duplicate_keys = materialize(
        members.groupBy("row_key", expr("row_key = keeper AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed = docs.select(row_key(), struct("*").alias("row"))
    deduped = keyed.join(broadcast_if_small(duplicate_keys), "row_key", "left_anti")
    canonical_keys = duplicate_keys.filter("stays")
    if not canonical_keys.isEmpty():
        deduped = deduped.union(
            keyed.dropDuplicates(["row_key"]).join(
                canonical_keys, "row_key", "left_semi"
            )
        )
    return deduped.select("row.*")
