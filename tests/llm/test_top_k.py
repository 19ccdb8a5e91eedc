"""Tests that block-max search matches brute-force ranking and prunes blocks where possible."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strataledger.llm.top_k import BlockIndex, quantize, top_k_search
from tests.llm.corpus import with_clashing_columns
from tests.support import frame, collect_sorted_rows


def create_quantized_embeddings(spark, rows):
    embeddings_df = frame(spark, "vec_id long, embedding array<double>", rows)
    return quantize(with_clashing_columns(embeddings_df))


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    ranking = []
    for query_id, query in (row for row in quantized if row[0] % 20 == 0):
        scores = [
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in quantized
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        ranking += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(ranking)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_rows": 4, "segment_rows": 130, "batch_rows": 9}]
)
def test_clustered_vectors_with_duplicates_match_brute_force(spark, sizes):
    rng = np.random.default_rng(0)
    points = (
        np.repeat(rng.normal(size=(12, 6)), 50, axis=0) + rng.normal(size=(600, 6)) / 30
    )
    points[::3] = points[0]
    rows = list(zip(range(-200, 400), points.tolist()))
    items_df = create_quantized_embeddings(spark, rows)
    result_df = top_k_search(items_df.filter("vec_id % 20 = 0"), items_df, k=7, **sizes)
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, 7)


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (0, [2.0**24, 1 / 64]),
        (1, [2.0**24, 1 / 64]),
        (2, [2.0**24, 2 / 64]),
        (3, [-0.001]),
        (3, [-0.001]),
        (4, [0.5] * 50_000),
        (20, []),
        (40, [1.0, 2.0, 3.0]),
        (40, [-1.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    items_df = create_quantized_embeddings(
        spark,
        [*valid_rows, (None, [1.0]), *((60, vector) for vector in invalid_vectors)],
    )
    result_df = top_k_search(items_df.filter("vec_id % 20 = 0"), items_df)
    assert collect_sorted_rows(result_df) == brute_force_top_k(valid_rows, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    items_df = create_quantized_embeddings(spark, rows)
    assert top_k_search(items_df.filter("vec_id % 20 = 0"), items_df).count() == 0


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(-60, 60, (40, 16)), 128, axis=0)
    vectors = centroids + rng.integers(-3, 4, centroids.shape)
    ids = np.arange(len(centroids))
    index = BlockIndex(ids, vectors, block_rows=32)
    _, scores = index.search(-1 - ids[::100], vectors[::100], k=10)
    assert (scores == -np.sort(-vectors[::100] @ vectors.T)[:, :10]).all()
    assert index.blocks_scored < 0.1 * len(scores) * len(ids) / 32
