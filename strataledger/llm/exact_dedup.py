"""Exact deduplication by merging sorted runs of text hashes in a binomial tree.

Each input partition sorts its text hashes into a run. In each round, a run is sent to the parent
partition, whose id is obtained by clearing the next low-order bits. The parent merges the incoming
runs and keeps one entry per text: the preferred row key and the number of copies.

As the number of parent partitions shrinks, their runs are split into proportionally more hash
ranges. Every round therefore has the same number of equally sized merges, and the final merge is
not a single task. Each text adds one entry to a run, regardless of how many duplicates it has.
The texts themselves are never shuffled.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    spark_partition_id,
    unhex,
    xxhash64,
)

from strataledger.llm.documents import deduplicate_by_group, row_key, text
from strataledger.operators.keyed import skew_aware_join
from strataledger.session import materialize, get_shuffle_partitions

Keep = Literal["smallest", "largest"]

# Runs are sorted by the 64-bit hash. Length and SHA-256 must also match to guard against collisions.
_DEDUP_KEY = ["digest", "n_bytes", "sha256"]
_MERGES_PER_TASK = 8


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 8
) -> DataFrame:
    """Map each row to the document retained for its text: the smallest or largest id, per ``keep``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, with one row per input row.
    ``fan_in`` is the number of runs per merge. It must be a power of two; 2 gives a binomial tree.

    Texts are compared without truncation or normalization, and null text equals empty text.
    A row with a null id is kept only if all ids in its group are null. Duplicate rows all count
    toward ``group_size`` and get the same result. Empty input produces empty output.
    """
    return _with_representatives(docs, keep, fan_in).select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        expr("row_key = keeper AS kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return one row per distinct text, as selected by ``find_exact_duplicates``."""
    return deduplicate_by_group(
        docs, _with_representatives(docs, keep, fan_in).filter("group_size > 1")
    )


def _with_representatives(docs: DataFrame, keep: Keep, fan_in: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, and at least 2.")
    digests = materialize(
        docs.select(
            row_key(),
            spark_partition_id().alias("holder"),
            xxhash64(text()).alias("digest"),
            octet_length(text()).alias("n_bytes"),
            unhex(sha2(text(), 256)).alias("sha256"),
        )
    )
    # Merges keep the minimum rank, so use bitwise NOT to reverse the id order for "largest".
    rank_expr = "row_key.doc_id" if keep == "smallest" else "~row_key.doc_id"
    entries = digests.selectExpr(
        "*",
        f"struct(row_key.nameless, {rank_expr} AS rank, row_key) AS best",
        "1L AS copies",
    )
    leaf_runs = _merge_entries(entries, "holder")
    merged_run = _tree_merge_runs(
        leaf_runs, digests.agg(F.max("holder")).first()[0] or 0, fan_in
    )

    # Join back to the per-partition runs first, so large groups stay spread out and avoid skew.
    duplicate_groups = skew_aware_join(
        leaf_runs.select("holder", *_DEDUP_KEY),
        merged_run.filter("copies > 1"),
        _DEDUP_KEY,
    )
    return digests.join(duplicate_groups, ["holder", *_DEDUP_KEY], "left").selectExpr(
        "row_key",
        "coalesce(best.row_key, row_key) AS keeper",
        "coalesce(copies, 1) AS group_size",
        "sha256",
    )


def _tree_merge_runs(runs: DataFrame, max_partition_id: int, fan_in: int) -> DataFrame:
    """Shuffle and merge runs in rounds until they all belong to logical partition 0."""
    partition_bits = max(max_partition_id.bit_length(), 1)
    bits_per_round = fan_in.bit_length() - 1
    target_merges = _MERGES_PER_TASK * get_shuffle_partitions(runs.sparkSession)
    extra_range_bits = max(target_merges.bit_length() - partition_bits, 0)
    for cumulative_bits in range(
        bits_per_round, partition_bits + bits_per_round, bits_per_round
    ):
        cleared_bits = min(cumulative_bits, partition_bits)
        reassigned_runs = runs.withColumns(
            {
                "holder": shiftleft(shiftright("holder", cleared_bits), cleared_bits),
                "digest_range": shiftright(
                    "digest", 64 - cleared_bits - extra_range_bits
                ),
            }
        )
        runs = _merge_entries(
            reassigned_runs.repartition("holder", "digest_range"),
            "holder",
            "digest_range",
        )
    return runs.drop("holder", "digest_range")


def _merge_entries(entries: DataFrame, *run_keys: str) -> DataFrame:
    """Aggregate entries into a sorted run per ``run_keys`` group, with one entry per text.

    Spark computes the minimum of a struct with a sort-based aggregation: it sorts by key, combines
    adjacent rows with equal keys, and uses a multiway merge for any spilled data.
    """
    return entries.groupBy(*run_keys, *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )
