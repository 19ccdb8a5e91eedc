"""Running totals and lag values within groups of any size.

A window processes each group in a single task, which fails when a group is a whole table or a
collection agent's payments. Here the rows are first range-partitioned by (group, order). Windows
then run within each partition, and only boundary values are carried over. A boundary splits at
most one group, so the carryover is one row per partition regardless of data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    spark_partition_id,
    struct,
)

from strataledger.functions.numbers import zero_if_null
from strataledger.session import materialize

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add an inclusive running total per group for each measure, named after its keyword.

    ``order_by`` must be unique within a group. ``group_by`` may be empty, but its columns must not
    contain nulls.
    """
    df = _partition_by_range(df, [*group_by, *order_by])
    partition_cols = [*group_by, _RANGE_COLUMN]
    subtotals = df.groupBy(*partition_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = subtotals.select(
        *partition_cols,
        count("*").over(preceding_window).alias("_earlier_pieces"),
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in measures)
        ).alias("_handed_on"),
    ).filter("_earlier_pieces > 0")

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in measures.items()}
        )
        .join(broadcast(carryover), partition_cols, "left")
        .withColumns(
            {name: col(name) + zero_if_null(f"_handed_on.{name}") for name in measures}
        )
        .drop(_RANGE_COLUMN, "_earlier_pieces", "_handed_on")
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the ``order_by`` columns of the preceding row in the group, or null.

    ``order_by`` must be unique within a group, and ``group_by`` columns must not contain nulls.
    """
    df = _partition_by_range(df, [*group_by, *order_by])
    partition_cols = [*group_by, _RANGE_COLUMN]
    sort_key = struct(*order_by)
    last_rows = df.groupBy(_RANGE_COLUMN).agg(
        F.max(struct(*group_by, sort_key.alias("_handed_on"))).alias("_end")
    )
    carryover = last_rows.withColumn(
        "_end", lag("_end").over(Window.orderBy(_RANGE_COLUMN))
    ).select(_RANGE_COLUMN, "_end.*")

    partition_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    return (
        df.withColumn("previous", lag(sort_key).over(partition_window))
        .join(broadcast(carryover), partition_cols, "left")
        .withColumn("previous", coalesce("previous", "_handed_on"))
        .drop(_RANGE_COLUMN, "_handed_on")
    )


def _partition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and add the partition id.

    The checkpoint keeps the boundaries stable, since Spark chooses them by random sampling.
    """
    return materialize(
        df.repartitionByRange(*keys).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
