"""Tests that shards respect the size limit and only overflowing buckets are split."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import octet_length, shiftrightunsigned, xxhash64

from strataledger.llm import sharding
from strataledger.llm.sharding import (
    HASH_BITS,
    build_shard_directory,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

COLUMNS = ("depth", "prefix", "n_docs", "n_bytes")


def split_recursively(
    items: list[tuple], max_bytes: int, depth: int = 0, prefix: int = 0
) -> list:
    total_bytes = sum(n_bytes for _, n_bytes in items)
    if total_bytes <= max_bytes or len(items) == 1:
        return [(depth, prefix, len(items), total_bytes)] * bool(items)
    children = {2 * prefix: [], 2 * prefix + 1: []}
    for item in items:
        children[item[0] >> (HASH_BITS - depth - 1)].append(item)
    return sum(
        (
            split_recursively(children[bits], max_bytes, depth + 1, bits)
            for bits in children
        ),
        [],
    )


def make_corpus(n_docs: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, "é" * rng.randrange(100) if doc_id % 3 else "copy")
        for doc_id in range(n_docs)
    ]


@pytest.mark.parametrize("limit", [150, 5_000, 10**9])
def test_shard_directory_matches_recursive_split(spark, limit):
    docs_df = documents(spark, make_corpus(1_500))
    hash_key = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS)
    expected = split_recursively(
        collect_sorted_rows(docs_df.select(hash_key, octet_length("text"))), limit
    )
    directory_df = build_shard_directory(docs_df, limit)
    assert collect_sorted_rows(directory_df, *COLUMNS) == sorted(expected)
    assert collect_sorted_rows(
        assign_shards(docs_df, directory_df).groupBy("shard").count()
    ) == collect_sorted_rows(directory_df, "shard", "n_docs")


def test_writes_all_edge_case_rows_with_one_file_per_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_ROWS", 0)
    edge_case_rows = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "long " * 10**6),
        *[(-4, "x" * 1_500)] * 2,
    ]
    docs_df = documents(spark, make_corpus(100) + edge_case_rows)
    directory_df = write_shards(docs_df, str(tmp_path), max_bytes=2_000)
    written_df = spark.read.parquet(str(tmp_path / "data"))
    assert collect_sorted_rows(written_df.select("doc.*")) == collect_sorted_rows(
        docs_df
    )
    oversized_df = directory_df.filter("n_bytes > 2000")
    assert collect_sorted_rows(oversized_df, "n_docs", "oversized") == [
        (1, True),
        (2, True),
    ]
    files_per_shard = Counter(
        path.parent.name for path in tmp_path.glob("data/*/*.parquet")
    )
    assert files_per_shard == {
        f"shard={row.shard}": 1 for row in directory_df.collect()
    }


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "data")).select("shard").count() == 0
