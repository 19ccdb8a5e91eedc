"""Content-based deduplication of delivered files and line number assignment.

Lines are never sorted: each task numbers the rows in the file blocks it reads, and offsets are
derived from block row counts. Windows process one row per file or block, like Spark's file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from strataledger.functions.numbers import zero_if_null
from strataledger.session import materialize
from strataledger.sources.feeds import Feed

_FILE_KEY = ["file", "received_at", "digest"]


def number_lines(
    feed: Feed, df: DataFrame, known_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of loaded files with ``line_no``, and the files not yet in ``known_df``."""
    df = materialize(df.withColumn("counter", monotonically_increasing_id()))
    content_cols = [
        name for name in feed.columns if name not in ("line_no", "received_at")
    ]
    line_hash = xxhash64(*content_cols, *map(isnull, content_cols)).cast(
        "decimal(28,0)"
    )
    blocks_df = df.groupBy("file", "received_at", "states_time", "block").agg(
        count("*").alias("block_lines"),
        F.max("counter").alias("last_counter"),
        F.sum(line_hash).alias("hashes"),
        count("damaged").alias("damaged"),
    )
    files_df = blocks_df.groupBy("file", "received_at", "states_time").agg(
        F.sum("block_lines").alias("lines"),
        F.sum("hashes").cast("string").alias("digest"),
        (F.sum("damaged") > 0).alias("is_damaged"),
    )
    files_df = materialize(_register_files(feed, files_df, known_df))

    reverse_block_window = Window.partitionBy("file").orderBy(desc("block"))
    lines_after = F.sum("block_lines").over(reverse_block_window) - col("block_lines")
    offsets_df = blocks_df.join(files_df.filter("status = 'loaded'"), "file").select(
        "file",
        "block",
        (expr("last_line - last_counter") - lines_after).alias("offset"),
    )
    loaded_df = df.join(offsets_df, ["file", "block"])
    return loaded_df.withColumn(
        "line_no", col("counter") + col("offset")
    ), files_df.filter("is_new")


def _register_files(feed: Feed, files_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Assign ``status`` and ``last_line`` to each file, preserving the values of known files.

    Files with identical content are duplicates. If a file's delivery time is explicit or is
    significant for the feed, ``received_at`` must also match.
    """
    files_df = files_df.join(known_df.drop("lines"), _FILE_KEY, "full").withColumn(
        "is_new", isnull("status")
    )
    dedup_order = ["is_new", desc("states_time"), "received_at", length("file"), "file"]
    same_content, same_delivery = (
        row_number().over(Window.partitionBy(*dedup_key).orderBy(*dedup_order)) > 1
        for dedup_key in (["digest"], ["digest", "received_at"])
    )
    is_time_sensitive = col("states_time") | lit(feed.counts_when_resent)
    is_duplicate = when(is_time_sensitive, same_delivery).otherwise(same_content)
    status = (
        when(col("is_damaged"), "damaged")
        .when(is_duplicate, "copy")
        .otherwise("loaded")
    )

    load_window = Window.orderBy("is_new", "received_at", "file")
    new_lines = expr("if(is_new AND status = 'loaded', lines, 0)")
    last_line = zero_if_null(F.max("last_line").over(load_window)) + F.sum(
        new_lines
    ).over(load_window)
    return (
        files_df.withColumn("status", coalesce("status", status))
        .withColumn("last_line", coalesce("last_line", last_line))
        .filter("lines IS NOT NULL")
        .withColumn("lines", expr("if(status = 'loaded', lines, 0)"))
    )
