"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are ordered by a seeded hash and treated as a single word stream, which
repeats each epoch and is split into fixed-size blocks. Each position in the mix is assigned in turn
to the source with the highest quotient ``target / (2 * allocated blocks + 1)``. Consecutive
positions form a shard, so every shard has integer quotas that approximate the weights.

All sorts are range-partitioned, so neither a large source nor a large number of sources ends up in
a single task. Document text is never shuffled if the sources table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    struct,
    try_element_at,
    xxhash64,
)

from strataledger.llm.documents import WORD_PATTERN, doc_id, text
from strataledger.operators.keyed import salted_join
from strataledger.operators.ordered import with_running_totals
from strataledger.session import materialize, get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

MAX_BLOCK_WORDS = 2_048
MIN_BLOCKS_PER_SOURCE = 1_000
MAX_BROADCAST_BYTES = 32 << 20
_SOURCE_ROW_BYTES = 64
_BLOCKS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that exposes per-document and per-shard allocations and the sampled rows."""

    docs: DataFrame
    seed: int
    block_words: int
    streams: DataFrame
    sources: DataFrame
    blocks: DataFrame

    def shares(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for each input row.

        ``taken`` is the number of words sampled from the document across all epochs.
        """
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", _decode_source_key()
        )

    def quotas(self) -> DataFrame:
        """Return the block count per shard and source as ``shard, source, blocks``."""
        return self.blocks.groupBy("shard", _decode_source_key()).agg(
            count("*").alias("blocks")
        )

    def spans(self) -> DataFrame:
        """Return each block's document spans as ``shard, place, doc_id, first_word, n_words``."""
        block_words = self.block_words
        doc_epochs = (
            self._taken()
            .filter("taken > 0")
            .selectExpr("*", "explode(sequence(0, (taken - 1) div size)) AS epoch")
        )
        doc_spans = doc_epochs.selectExpr(
            "source_key",
            "doc_id",
            "epoch * source_size + start AS low",
            "low + least(size, taken - epoch * size) AS high",
        ).selectExpr(
            "*",
            f"explode(sequence(low div {block_words}, (high - 1) div {block_words})) AS block",
        )
        return doc_spans.join(self.blocks, ["source_key", "block"]).selectExpr(
            "shard",
            "place",
            "doc_id",
            f"greatest(block * {block_words} - low, 0) AS first_word",
            f"least((block + 1) * {block_words}, high) - low - first_word AS n_words",
        )

    def rows(self) -> DataFrame:
        """Return the input rows with their full text, repeated once for each time they are sampled.

        A document cut off by its source's last block is included if at least half of it is sampled.
        Rows with the same id and text are sampled equally often. Rows with no words are dropped.
        """
        last_epoch_condition = "2 * in_last_epoch >= size AND size > 0"
        cutoffs = (
            self._taken()
            .groupBy("source_key", "epochs")
            .agg(expr(f"max(draw) FILTER (WHERE {last_epoch_condition}) AS last_draw"))
        )
        keyed_docs = self.docs.filter(text().rlike(WORD_PATTERN)).select(
            _encode_source_key(), _sampling_hash(self.seed), struct("*").alias("row")
        )
        repeat_count_expr = "int(epochs) + if(draw <= last_draw, 1, 0)"
        return (
            _join_sources(keyed_docs, materialize(cutoffs))
            .selectExpr("row", f"explode(array_repeat(0, {repeat_count_expr}))")
            .select("row.*")
        )

    def _taken(self) -> DataFrame:
        return _join_sources(self.streams, self.sources).selectExpr(
            "*",
            "words div greatest(source_size, 1) AS epochs",
            "least(greatest(words - epochs * source_size - start, 0), size) AS in_last_epoch",
            "epochs * size + in_last_epoch AS taken",
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned round-robin to sources in code point order. Each source is capped at
    ``max_epochs`` times its word count; any shortfall is redistributed to the others by weight.
    ``block_words`` defaults to the largest size that gives the average source 1,000 blocks, capped
    at 2,048 words. The mix is deterministic for a given input and seed, regardless of partitioning.

    Null is treated as a separate source and sorts last. Null or blank text has size 0 and is never
    sampled; long documents span multiple blocks. Rows with null or duplicate ids are treated like
    any other. Ties between quotients are broken by source order. Empty input yields an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor the budget may be negative."
        )
    if (
        max_epochs < 1
        or shard_blocks < 1
        or (block_words is not None and block_words < 1)
    ):
        raise ValueError("max_epochs, shard_blocks and block_words must be at least 1.")

    word_count = regexp_count(text(), lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(doc_id(), _encode_source_key(), _sampling_hash(seed), word_count)
    )
    targets = _compute_source_targets(
        _assign_source_weights(doc_sizes, weights), budget, max_epochs
    )
    if block_words is None:
        avg_target = targets.filter("target > 0").agg(avg("target")).first()[0] or 0
        block_words = min(
            max(round(avg_target) // MIN_BLOCKS_PER_SOURCE, 1), MAX_BLOCK_WORDS
        )

    blocks = _apportion_blocks(targets, block_words).selectExpr(
        "*", f"place div {shard_blocks} AS shard"
    )
    quotas = blocks.groupBy("source_key", "shard").count()
    block_counts = quotas.groupBy("source_key").agg(F.sum("count").alias("blocks"))
    sources = targets.join(block_counts, "source_key", "left").selectExpr(
        "source_key",
        "source_size",
        "target",
        f"least(coalesce(blocks, 0) * {block_words}, supply) AS words",
    )
    streams = with_running_totals(
        doc_sizes, ["source_key"], ["draw", "doc_id"], reached=col("size")
    ).withColumn("start", expr("reached - size"))
    return MixPlan(docs, seed, block_words, streams, materialize(sources), blocks)


def _encode_source_key() -> Column:
    """Encode ``source`` as a non-null join key that preserves sort order, with nulls last."""
    prefixed_source = concat(lit("+"), col("source").cast("string"))
    return coalesce(prefixed_source, lit("-")).alias("source_key")


def _decode_source_key() -> Column:
    return expr("if(source_key = '-', NULL, substring(source_key, 2))").alias("source")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), doc_id(), text()).alias("draw")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        keys = lit(["-" if name is None else f"+{name}" for name in weights])
        weight_map = map_from_arrays(
            keys, lit([float(value) for value in weights.values()])
        )
        weight = coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
    else:
        sources = with_running_totals(sources, [], ["source_key"], number=lit(1))
        weight_index = ((col("number") - 1) % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_index)
    return materialize(
        sources.select("source_key", "source_size", weight.alias("weight"))
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each target is ``min(supply, level * weight)``.

    Sources saturate in order of ``supply / weight``. Assuming the wrong prefix of that order is
    saturated underestimates the level, so the correct level is the maximum over all prefixes.
    """
    sources = sources.withColumn("supply", col("source_size") * max_epochs)
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_totals(
        sources.filter("weight > 0").withColumn("dry_at", expr("supply / weight")),
        [],
        ["dry_at", "source_key"],
        supply_so_far=col("supply"),
        weight_so_far=col("weight"),
    )
    remaining_words = lit(float(budget) * (total_words or 0)) - expr(
        "supply_so_far - supply"
    )
    remaining_weight = greatest(
        lit(total_weight) - expr("weight_so_far - weight"), "weight"
    )
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", least(col("weight") * level, "supply"))


def _apportion_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Return ``source_key, block, place`` for the blocks with the highest quotients.

    A saturated source's quota (``claim``) includes its final partial block. Quotients are generated
    only for blocks that could be selected: rounding costs each source at most half a block, which
    bounds how far any other source can exceed its quota.
    """
    quotas = targets.filter("target > 0").selectExpr(
        "source_key",
        f"ceil(supply / {block_words}) AS available",
        f"if(target = supply, available, target / {block_words}) AS claim",
    )
    total_quota, num_sources = quotas.agg(F.sum("claim"), count("*")).first()
    unsaturated_quota = (
        quotas.filter("claim < available").agg(F.sum("claim")).first()[0] or 1.0
    )
    upper_bound = ceil(col("claim") * (1 + (num_sources + 1) / unsaturated_quota))
    chunk_size = _BLOCKS_PER_ROW
    quotients = (
        quotas.withColumn("last", least(upper_bound, col("available") - 1))
        .selectExpr("*", f"explode(sequence(0L, last, {chunk_size}L)) AS first")
        .repartition(
            get_shuffle_partitions(targets.sparkSession), "source_key", "first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size - 1}, last))) AS block",
        )
        .selectExpr("source_key", "block", "-claim / (2 * block + 1) AS minus_quotient")
    )
    ranked = with_running_totals(
        quotients, [], ["minus_quotient", "source_key", "block"], rank=lit(1)
    )
    selected_blocks = ranked.filter(col("rank") <= round(round(total_quota or 0, 3)))
    return selected_blocks.selectExpr("source_key", "block", "rank - 1 AS place")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a materialised sources table, broadcasting it if small and otherwise salting for skew."""
    estimated_bytes = sources.agg(
        F.sum(octet_length("source_key") + _SOURCE_ROW_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(sources), "source_key")
    return salted_join(df, sources, ["source_key"], "draw")
