"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Items are sorted by id and split into small blocks. Each block stores the maximum and minimum weight
of every term, which give an upper bound on its items' scores. Each query visits the blocks in
descending order of bound, scores them using their forward index, and stops at the first bound
below its k-th best score. Pruning is most effective when neighbouring items are similar.

Neither side is broadcast. Each task searches one segment of items for one batch of queries, and
the per-segment top-k results are then merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    transform,
)

from strataledger.llm.arrays import parent_indices, concat_ranges, run_starts
from strataledger.llm.tasks import prepare_session
from strataledger.operators.keyed import with_optimizer_barrier
from strataledger.operators.ordered import with_running_totals
from strataledger.session import materialize

# Long vectors get smaller segments and batches, so that a task holds at most this many weights.
MAX_TILE_WEIGHTS = 1 << 23
_MAX_BLOCKS_PER_WAVE = 32
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Convert ``vec_id, embedding`` to ``vec_id, weights`` using ``floor(scale * x)`` per component.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose squared norm would overflow a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale).alias("scaled")
    scaled_df = embeddings.select(
        with_optimizer_barrier(col("vec_id").cast("long").alias("vec_id"), scaled)
    )
    squared_norm_bound = aggregate(
        "scaled", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_df.selectExpr("vec_id", "transform(scaled, x -> floor(x)) AS weights")


def top_k_search(
    queries: DataFrame,
    items: DataFrame,
    k: int = 20,
    block_rows: int = 32,
    segment_rows: int = 16_384,
    batch_rows: int = 2_048,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring items per query.

    Both inputs must be in the format returned by ``quantize``. An item never matches a query with
    the same id. Ties go to the smaller id. Shorter or empty vectors are treated as zero-padded.
    Rows with duplicate ids are ranked separately. The result is empty if either input is empty.
    """
    if min(k, block_rows, segment_rows, batch_rows) < 1:
        raise ValueError("k and all sizes must be at least 1.")
    items, num_segments = _partition_vectors(items, segment_rows, "segment")
    queries, num_batches = _partition_vectors(queries, batch_rows, "batch")
    tile_keys = ["segment", "batch"]
    tiled_queries = queries.withColumn(
        "segment", explode(sequence(lit(0), lit(num_segments - 1)))
    )
    tiled_items = items.withColumn(
        "batch", explode(sequence(lit(0), lit(num_batches - 1)))
    )

    prepare_session(items.sparkSession)
    candidates = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_items.groupBy(*tile_keys))
        .applyInArrow(
            partial(_search_tile, k=k, block_rows=block_rows),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class BlockIndex:
    """Block-max index with a forward index and min/max term weights for each block of items."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_rows: int):
        self.blocks_scored = 0
        self._ids = ids
        self._weights = weights
        self._block_rows = block_rows
        block_starts = np.arange(0, len(ids), block_rows)
        self._highest = np.maximum.reduceat(weights, block_starts).astype(float)
        self._lowest = np.minimum.reduceat(weights, block_starts).astype(float)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k item ids and scores per query; unfilled slots have ``_NO_SCORE``."""
        bounds, exact_in_floats = self._bounds(queries)
        dtype = float if exact_in_floats else np.int64
        queries = queries.astype(dtype)
        forward_index = self._weights.astype(dtype)
        block_order = np.argsort(-bounds, axis=1)
        best_ids = np.zeros((len(ids), k), np.int64)
        best_scores = np.full((len(ids), k), _NO_SCORE)

        # Advance all queries in lockstep so one matrix product scores a block for many queries.
        num_visited = 0
        while num_visited < block_order.shape[1]:
            next_blocks = block_order[
                :,
                num_visited : num_visited
                + min(max(num_visited, 1), _MAX_BLOCKS_PER_WAVE),
            ]
            thresholds = best_scores[:, -1]
            active_queries, block_pos = np.nonzero(
                np.take_along_axis(bounds, next_blocks, 1) >= thresholds[:, None]
            )
            if not len(active_queries):
                break
            query_idx, item_ids, scores = self._score(
                queries,
                forward_index,
                active_queries,
                next_blocks[active_queries, block_pos],
                thresholds,
            )
            not_self = ids[query_idx] != item_ids
            best_ids, best_scores = _merge_best(
                best_ids,
                best_scores,
                query_idx[not_self],
                item_ids[not_self],
                scores[not_self],
            )
            num_visited += next_blocks.shape[1]
        return best_ids, best_scores

    def _bounds(self, queries: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return score upper bounds per (query, block) and whether scores are exact as doubles."""
        queries = queries.astype(float)
        bounds = (
            np.maximum(queries, 0) @ self._highest.T
            + np.minimum(queries, 0) @ self._lowest.T
        )
        max_abs_score = np.abs(queries).sum(axis=1).max() * np.abs(self._weights).max(
            initial=0
        )
        if max_abs_score < 2.0**53:
            return bounds, True
        return (
            bounds + max_abs_score * (queries.shape[1] + 2) * np.finfo(float).eps,
            False,
        )

    def _score(
        self,
        queries: np.ndarray,
        forward_index: np.ndarray,
        active_queries: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> list[np.ndarray]:
        """Score (query, block) pairs; return query index, item id and score where the threshold is met."""
        self.blocks_scored += len(blocks)
        by_block = np.argsort(blocks)
        starts = run_starts(blocks[by_block])
        candidates = []
        for block, query_idx in zip(
            blocks[by_block][starts], np.split(active_queries[by_block], starts[1:])
        ):
            block_start = block * self._block_rows
            scores = (
                queries[query_idx]
                @ forward_index[block_start : block_start + self._block_rows].T
            )
            row, column = np.nonzero(scores >= thresholds[query_idx, None])
            candidate_scores = scores[row, column].astype(np.int64)
            candidates.append(
                (query_idx[row], self._ids[block_start + column], candidate_scores)
            )
        return [np.concatenate(column) for column in zip(*candidates)]


def _merge_best(
    ids: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = ids.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    candidate_ids = np.concatenate([ids.ravel(), candidate_ids])
    candidate_scores = np.concatenate([scores.ravel(), candidate_scores])
    order = np.lexsort((candidate_ids, -candidate_scores, query_idx))
    top_k_idx = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
    return candidate_ids[top_k_idx], candidate_scores[top_k_idx]


def _partition_vectors(
    vectors: DataFrame, max_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Number the vectors in id order and split them into evenly sized, contiguous partitions."""
    vectors = materialize(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(weights AS array<long>) AS weights"
        )
    )
    num_vectors, num_terms = vectors.agg(count("*"), F.max(size("weights"))).first()
    max_rows = max(min(max_rows, MAX_TILE_WEIGHTS // (num_terms or 1)), 1)
    num_partitions = max(-(-num_vectors // max_rows), 1)
    numbered = with_running_totals(vectors, [], ["vec_id"], number=lit(1))
    partition_id = expr(
        f"int((number - 1) div {max(-(-num_vectors // num_partitions), 1)})"
    )
    return numbered.withColumn(partition_col, partition_id), num_partitions


def _search_tile(
    queries: pa.Table, items: pa.Table, *, k: int, block_rows: int
) -> pa.Table:
    column_names = ["query", "query_id", "vec_id", "score"]
    if not queries.num_rows or not items.num_rows:
        return pa.table([np.zeros(0, np.int64)] * len(column_names), column_names)
    items = items.sort_by("number")
    num_terms = min(
        pc.max(pc.list_value_length(table["weights"])).as_py()
        for table in (queries, items)
    )
    index = BlockIndex(
        items["vec_id"].to_numpy(),
        _to_weight_matrix(items["weights"], num_terms),
        block_rows,
    )
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = index.search(
        query_ids, _to_weight_matrix(queries["weights"], num_terms), min(k, len(items))
    )
    query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
    row_numbers = queries["number"].to_numpy()[query_idx]
    return pa.table(
        [
            row_numbers,
            query_ids[query_idx],
            ids[query_idx, rank_idx],
            scores[query_idx, rank_idx],
        ],
        column_names,
    )


def _to_weight_matrix(vectors: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    """Build a dense matrix of the first ``num_terms`` weights; the rest would be multiplied by 0."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row_idx = parent_indices(lengths)
    term_idx = concat_ranges(0, lengths)
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    in_range = term_idx < num_terms
    matrix[row_idx[in_range], term_idx[in_range]] = pc.list_flatten(vectors).to_numpy()[
        in_range
    ]
    return matrix
