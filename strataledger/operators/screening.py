"""Shared ingestion steps: parsing raw lines, assigning reject reasons and separating rejects.

A *validated* (screened) DataFrame has one row per raw line, with the line's typed values, the
original line in ``raw``, and a ``reason`` that is null if the line is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_set,
    isnotnull,
    isnull,
    struct,
)

from strataledger.operators.keyed import (
    MAX_BROADCAST_KEYS,
    with_optimizer_barrier,
    join_where,
)
from strataledger.session import materialize

FILE_ORDER = ("received_at", "line_no")
# Maximum number of duplicate lines to broadcast. Each takes two bytes in its block's offset array.
MAX_BROADCAST_REPEATS = 16_000_000


def parse_lines(raw_df: DataFrame, **column_exprs: Column) -> DataFrame:
    """Compute each line's typed values once, keeping its file order columns and raw fields."""
    return raw_df.select(
        *(name for name in FILE_ORDER if name in raw_df.columns),
        struct("*").alias("raw"),
        with_optimizer_barrier(
            *(expr.alias(name) for name, expr in column_exprs.items())
        ),
    )


def with_reject_reason(lines: DataFrame, **rules: str) -> DataFrame:
    """Add ``reason``: the name of the first reject rule whose SQL condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return lines.withColumn("reason", F.expr(f"CASE {cases} END"))


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the typed values of the lines that passed validation."""
    return validated.filter("reason IS NULL").drop("raw", "reason")


def invalid_lines(validated: DataFrame) -> DataFrame:
    """Return the raw fields and reject reason of the lines that failed validation."""
    return validated.filter("reason IS NOT NULL").select("raw.*", "reason")


def get_rejected_lines(
    validated: DataFrame, accepted: DataFrame, line_no: str = "line_no"
) -> DataFrame:
    """Return the lines with no row in ``accepted``: invalid ones and duplicates of an earlier key.

    The join key is the line number, so a heavily duplicated key cannot cause skew.
    """
    accepted_lines = accepted.selectExpr(f"{line_no} AS line_no")
    rejected = join_where(
        validated, accepted_lines, ["line_no"], "reason IS NULL", "left_anti"
    )
    return rejected.selectExpr("raw.*", "coalesce(reason, 'repeat') AS reason")


def get_rejected_lines_bulk(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Like ``get_rejected_lines``, for a feed that is cheaper to read twice than to shuffle.

    Duplicates are identified by line number alone and collected as offsets per block of 1,024
    lines. The raw lines are shuffled only if the offset arrays are too large to broadcast.
    """
    block = F.expr("shiftright(line_no, 10)")
    offset = F.expr("smallint(line_no & 1023)")
    duplicates = filter_valid_lines(validated).join(
        accepted.select("line_no"), "line_no", "left_anti"
    )
    duplicate_offsets = materialize(
        duplicates.groupBy(block.alias("block")).agg(
            collect_set(offset).alias("offsets")
        )
    )
    num_blocks, num_duplicates = duplicate_offsets.selectExpr(
        "count(*)", "coalesce(sum(size(offsets)), 0)"
    ).first()
    if num_blocks <= MAX_BROADCAST_KEYS and num_duplicates <= MAX_BROADCAST_REPEATS:
        duplicate_offsets = broadcast(duplicate_offsets)
    return (
        validated.withColumn("block", block)
        .join(duplicate_offsets, "block", "left")
        .filter(
            isnotnull("reason") | isnull("line_no") | array_contains("offsets", offset)
        )
        .selectExpr("raw.*", "coalesce(reason, 'repeat') AS reason")
    )
