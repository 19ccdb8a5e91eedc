"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes whose sketches match in enough blocks form candidate groups (``block_join``).
3. Candidates are bucketed into cells of bounded size. Each cell is compared with itself and with
   the cells it shares a group with, in batches called tiles. This distributes a large group of
   near-duplicates across many tasks without materializing its pairs as rows.
4. Each tile filters pairs by sketch Hamming distance, then verifies them against the shingle sets.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Shingles are identified by
64-bit hashes, and shingle sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataledger.llm.arrays import run_starts
from strataledger.llm.block_join import find_candidate_groups
from strataledger.llm.documents import (
    broadcast_if_small,
    deduplicate_by_group,
    row_key,
    text,
)
from strataledger.llm.parity_sketch import ShingleSets, SimilarityConfig
from strataledger.llm.tasks import map_slices
from strataledger.operators.components import find_connected_components
from strataledger.operators.keyed import skew_aware_join
from strataledger.operators.ordered import with_running_totals
from strataledger.session import materialize, get_shuffle_partitions

# Target number of shingles per cell, and approximate maximum number of texts per cell.
CELL_SHINGLES = 1 << 17
CELL_TEXTS = 256

_NODE_TYPE = "struct<nameless: boolean, doc_id: long, text_hash: long>"
_SET_KEY_COLUMNS = ["set_key", "set_check"]
_SKETCH_COLUMNS = ["n_shingles", "own_band", "needed", "needed_below"]


def find_jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number
    of other rows directly linked to the row, including duplicates. The threshold is inclusive.

    A text shorter than the shingle size produces one shingle of all its words. Null or blank text
    has no shingles or links. Texts are never truncated. Each row is a separate document, even if
    its id is null or duplicated; null ids sort last. Empty input produces empty output.
    """
    return _assign_components(docs, similarity).selectExpr(
        "row_key.doc_id", "n_shingles", "keeper.doc_id AS component_id", "n_links"
    )


def find_jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, other_id, n_common, n_union`` for each link between distinct shingle sets.

    Each set is represented by its smallest document id, and ``doc_id`` is the smaller of the pair.
    """
    distinct_sets = _deduplicate_sets(_profile_documents(docs, similarity))
    schema = f"one {_NODE_TYPE}, other {_NODE_TYPE}, n_common long, n_union long"
    return _verify_candidates(
        docs, distinct_sets, similarity, _list_links, schema
    ).selectExpr(
        "least(one, other).doc_id AS doc_id",
        "greatest(one, other).doc_id AS other_id",
        "n_common",
        "n_union",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each component from ``find_jaccard_components``."""
    return deduplicate_by_group(
        docs, _assign_components(docs, similarity).where("n_links > 0")
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles = _profile_documents(docs, similarity)
    distinct_sets = _deduplicate_sets(profiles)
    schema = f"node {_NODE_TYPE}, tied_to {_NODE_TYPE}, links long"
    edges = materialize(
        _verify_candidates(docs, distinct_sets, similarity, _aggregate_links, schema)
    )
    components = find_connected_components(edges, "node", ["tied_to"])
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = (
        distinct_sets.join(components.join(link_counts, "node"), "node", "left")
        .selectExpr(
            *_SET_KEY_COLUMNS,
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
        .where("links > 0")
    )
    return skew_aware_join(profiles, linked_sets, _SET_KEY_COLUMNS, "left").selectExpr(
        "row_key",
        "n_shingles",
        "coalesce(root, row_key) AS keeper",
        "coalesce(links, 0) AS n_links",
    )


def _profile_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets(batch["text"], similarity)
        required_blocks = (blocks.needed for blocks in shingle_sets.blocks())
        values = [
            shingle_sets.digests(),
            shingle_sets.digests(seed=1),
            shingle_sets.sizes,
            shingle_sets.bands,
            *required_blocks,
        ]
        return {
            "row_key": batch["row_key"],
            **dict(zip(_SET_KEY_COLUMNS + _SKETCH_COLUMNS, values)),
        }

    schema = ", ".join(
        [
            f"row_key {_NODE_TYPE}",
            *(f"{name} long" for name in _SET_KEY_COLUMNS + _SKETCH_COLUMNS),
        ]
    )
    return materialize(
        map_slices(docs.select(row_key(), text()), profile_batch, schema)
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    grouped = profiles.where("n_shingles > 0").groupBy(
        *_SET_KEY_COLUMNS, *_SKETCH_COLUMNS
    )
    return materialize(
        grouped.agg(F.min("row_key").alias("node"), count("*").alias("copies"))
    )


def _verify_candidates(
    docs: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    """Group candidate texts into tiles, verify their pairs, and apply ``build_output`` per tile."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def verify_tile(rows: pa.Table) -> pa.Table:
        return build_output(_Tile(rows, similarity)).cast(arrow_schema)

    group_members = materialize(
        find_candidate_groups(docs.select(text()), distinct_sets, similarity)
    )
    cells = _assign_cells(group_members)
    candidates = materialize(
        cells.join(distinct_sets, "set_key").select(
            "node", "copies", "cell", "set_check"
        )
    )
    candidate_texts = docs.select(row_key().alias("node"), text()).join(
        broadcast_if_small(candidates), "node"
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    return (
        skew_aware_join(candidate_texts, _assign_tiles(cells), ["cell"])
        .selectExpr(
            "* EXCEPT (cell)",
            "cell != host AS is_guest",
            f"int(turn % {num_partitions}) AS task",
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "turn", "host")
        .applyInArrow(verify_tile, schema)
    )


def _assign_cells(group_members: DataFrame) -> DataFrame:
    """Bucket candidates by the minimum set key across their groups, and split buckets into cells."""
    group_stats = group_members.groupBy("group").agg(
        F.min("set_key").alias("low"), count("*").alias("size")
    )
    candidates = (
        skew_aware_join(group_members, group_stats.where("size > 1"), ["group"])
        .groupBy("set_key")
        .agg(
            F.min("low").alias("leader"),
            collect_set("group").alias("groups"),
            greatest(F.max("n_shingles"), lit(CELL_SHINGLES // CELL_TEXTS)).alias(
                "load"
            ),
        )
    )
    candidates = materialize(candidates)
    cell_counts = candidates.groupBy("leader").agg(
        ceil(F.sum("load") / CELL_SHINGLES).alias("parts")
    )
    with_cell_counts = skew_aware_join(candidates, cell_counts, ["leader"])
    cell_expr = "struct(leader, pmod(set_key, parts) AS part) AS cell"
    return materialize(
        with_cell_counts.selectExpr("set_key", "groups", "load", cell_expr)
    )


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Return each cell's tile assignments as ``cell, host, turn, at_home``.

    Cells that share a group are paired, with the lower one as ``host``. Each cell is also paired
    with itself (``at_home``). Pairs are sorted by host and split into batches (``turn``) of about
    one cell's load. A tile is a host and its paired cells within one batch, so each candidate pair
    is compared in exactly one tile, and no batch holds more than about three cells.
    """
    cell_groups = cells.selectExpr("cell", "explode(groups) AS group").distinct()
    host_groups = cell_groups.withColumnRenamed("cell", "host")
    cell_pairs = (
        skew_aware_join(cell_groups, host_groups, ["group"])
        .where("host <= cell")
        .drop("group")
        .distinct()
    )
    cell_loads = cells.groupBy("cell").agg(F.sum("load").alias("load"))
    cumulative_loads = with_running_totals(
        skew_aware_join(cell_pairs, cell_loads, ["cell"]),
        [],
        ["host", "cell"],
        so_far=col("load"),
    )
    batched_pairs = cumulative_loads.selectExpr(
        "cell",
        "host",
        f"(so_far - load) div {CELL_SHINGLES} AS turn",
        "cell = host AS at_home",
    )
    assignments = batched_pairs.withColumn("cell", explode(array("cell", "host")))
    return assignments.groupBy("cell", "host", "turn").agg(
        bool_or("at_home").alias("at_home")
    )


class _Tile:
    """Verified links between a host cell and its paired cells, including itself if self-paired."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        is_non_host = rows["is_guest"].to_numpy()
        set_hashes = rows["set_check"].to_numpy()
        indices = np.lexsort((set_hashes, is_non_host))
        indices = indices[run_starts(set_hashes[indices])]
        self.rows = rows.take(indices)
        num_host_rows = np.count_nonzero(~is_non_host[indices])
        start_indices = (
            np.arange(num_host_rows) + 1
            if rows["at_home"].to_numpy().any()
            else np.full(num_host_rows, num_host_rows)
        )
        shingle_sets = ShingleSets(self.rows["text"].combine_chunks(), similarity)
        links = [
            (np.full(len(dst), src), dst, n_common)
            for src, dst, n_common in shingle_sets.links(start_indices)
        ]
        self.one, self.other, self.common = map(np.concatenate, zip(*links))
        self.sizes = shingle_sets.sizes


def _list_links(tile: _Tile) -> pa.Table:
    return pa.table(
        {
            "one": tile.rows["node"].take(tile.one),
            "other": tile.rows["node"].take(tile.other),
            "n_common": tile.common,
            "n_union": tile.sizes[tile.one] + tile.sizes[tile.other] - tile.common,
        }
    )


def _aggregate_links(tile: _Tile) -> pa.Table:
    """Return one row per linked node, with its connected component and link count in the tile."""
    src = np.append(tile.one, tile.other)
    dst = np.append(tile.other, tile.one)
    labels = np.arange(len(tile.rows))
    link_counts = np.zeros(len(tile.rows), np.int64)
    np.add.at(link_counts, src, tile.rows["copies"].to_numpy()[dst])
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    nodes = tile.rows["node"]
    return pa.table(
        {"node": nodes, "tied_to": nodes.take(labels), "links": link_counts}
    ).filter(link_counts > 0)
