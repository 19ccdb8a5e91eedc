"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hashes start with its prefix. Starting from a single bucket, only
buckets over the byte limit are split on the next bit. As the corpus grows, only the shards that
overflow get new ids.

Each pass over the hashes resolves twelve bits: it sums bytes by prefix within each pending bucket
and derives the splits from those totals. Document text is shuffled only for the final write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from strataledger.llm.documents import MAX_BROADCAST_ROWS, doc_id, text
from strataledger.operators.keyed import skew_aware_join, union_all
from strataledger.session import materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 60
_BITS_PER_PASS = 12


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the non-empty shards as ``shard, depth, prefix, n_docs, n_bytes, oversized``.

    ``prefix`` is the first ``depth`` bits of the hash of id and text, and ``shard`` is the prefix
    with a leading 1 bit. Document size is the UTF-8 byte length of the text; null counts as 0.
    Duplicate texts are distributed by id, and rows with a null id by text.

    A single document, or rows with identical id and text, cannot be split. If they exceed
    ``max_bytes``, they get their own shard, flagged ``oversized``. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1.")
    unassigned = materialize(
        docs.select(_document_hash(), octet_length(text()).alias("n_bytes"))
    )
    leaf_buckets = []
    for depth in range(0, HASH_BITS, _BITS_PER_PASS):
        buckets = materialize(_split_buckets(unassigned, depth, max_bytes))
        leaf_buckets.append(buckets.filter("NOT splits"))
        pending_buckets = buckets.filter("splits").select("prefix")
        if pending_buckets.isEmpty():
            break
        prefixed = unassigned.withColumn("prefix", _hash_prefix(depth + _BITS_PER_PASS))
        unassigned = materialize(
            skew_aware_join(prefixed, pending_buckets, ["prefix"]).drop("prefix")
        )
    return union_all(leaf_buckets).selectExpr(
        "shiftleft(1L, depth) + prefix AS shard",
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        f"n_bytes > {max_bytes} AS oversized",
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each document's shard. Returns ``shard`` and the input row as the struct ``doc``.

    The join key is the hash prefix at the directory's minimum depth, and each slot lists the few
    shards under that prefix. Documents with no matching shard get a null ``shard``.
    """
    min_depth, n_shards = directory.agg(F.min("depth"), count("*")).first()
    min_depth = min_depth or 0
    slots = directory.groupBy(
        expr(f"shiftright(prefix, depth - {min_depth}) AS slot")
    ).agg(collect_list(struct("shard", "depth", "prefix")).alias("entries"))
    if n_shards <= MAX_BROADCAST_ROWS:
        slots = broadcast(slots)
    hashed_docs = docs.select(_document_hash(), struct("*").alias("doc")).withColumn(
        "slot", _hash_prefix(min_depth)
    )
    match_expr = f"filter(entries, entry -> shiftright(hash, {HASH_BITS} - entry.depth) = entry.prefix)"
    return hashed_docs.join(slots, "slot", "left").selectExpr(
        f"get({match_expr}, 0).shard AS shard", "doc"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to a new folder and return the shard directory.

    Files are written to ``data/shard=N/``, with each row as the struct ``doc``; the ``directory``
    table is written last. See ``build_shard_directory`` for edge cases.
    """
    directory = build_shard_directory(docs, max_bytes)
    sharded_docs = assign_shards(docs, directory)
    if directory.isEmpty():
        sharded_docs.write.parquet(f"{path}/data")
    else:
        sharded_docs.repartition("shard").write.partitionBy("shard").parquet(
            f"{path}/data"
        )
    directory.write.parquet(f"{path}/directory")
    return directory


def _document_hash() -> Column:
    return shiftrightunsigned(xxhash64(doc_id(), text()), 64 - HASH_BITS).alias("hash")


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _split_buckets(hashed_docs: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Run one pass of bucket splits from ``depth``; ``splits`` flags those needing another pass."""
    max_depth = depth + _BITS_PER_PASS
    cell_stats = hashed_docs.groupBy(_hash_prefix(max_depth).alias("cell")).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    cell_prefixes = cell_stats.selectExpr(
        "*", f"explode(sequence({depth}, {max_depth})) AS depth"
    ).withColumn("prefix", expr(f"shiftright(cell, {max_depth} - depth)"))
    buckets = materialize(
        cell_prefixes.groupBy("depth", "prefix").agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            expr(
                f"sum(n_bytes) > {max_bytes} AND min(lowest) < max(highest) AS splits"
            ),
        )
    )
    # A bucket exists if its parent split, which implies that all its other ancestors split too.
    children = buckets.filter("splits").selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    reachable = buckets.filter(col("depth") == depth).unionByName(
        buckets.join(children, ["depth", "prefix"])
    )
    return reachable.filter(f"NOT splits OR depth = {max_depth}")
