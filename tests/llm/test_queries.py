"""Tests for the predefined queries, run against the sample tables."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pytest

from strataledger.llm import queries
from tests.llm.corpus import sha256
from tests.llm.test_bpe import TIKTOKEN
from tests.llm.test_license_scan import reference_license_scan
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, small_tables) -> list[tuple]:
    return collect_sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name",
    ["near_duplicates", "exact_duplicates", "nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(queries.get_reference_sql(name))).to_pylist()
    assert_same_rows(getattr(queries, name)(spark, medium_tables), expected)


def test_token_digests(spark, small_tables, texts):
    encoded = [(doc_id, TIKTOKEN.encode_ordinary(text), text) for doc_id, text in texts]
    assert collect_sorted_rows(queries.token_round_trip(spark, small_tables)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]


def test_license_mentions(spark, small_tables, texts):
    mentions_df = queries.license_mentions(spark, small_tables)
    assert collect_sorted_rows(mentions_df) == [
        reference_license_scan(*row) for row in texts
    ]


def test_each_document_is_assigned_to_one_shard(spark, small_tables, texts):
    assignments = collect_sorted_rows(
        queries.document_shards(spark, small_tables), "doc_id", "n_bytes"
    )
    assert assignments == [(doc_id, len(text.encode())) for doc_id, text in texts]


def test_toxicity_per_class_recall_on_held_out_documents(spark, medium_tables):
    scores = queries.toxicity_scores(spark, medium_tables).collect()
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium_tables, "labels"), "doc_id", "toxic"
        )
    )
    assert len(scores) == 1_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label, min_recall in [(0, 0.95), (1, 0.8)]:
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in held_out_rows) >= min_recall * len(
            held_out_rows
        )
