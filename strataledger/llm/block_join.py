"""Pigeonhole join on parity sketches: find shingle sets that share enough blocks to be candidates.

Nearly all blocks in a corpus are unique, so they are shuffled as packed arrays, and only shared
blocks are expanded into rows. Blocks that occur in exactly the same sets form one group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from strataledger.llm.arrays import list_array, run_starts, mix64
from strataledger.llm.parity_sketch import BAND_MASK, ShingleSets, SimilarityConfig
from strataledger.llm.tasks import map_slices
from strataledger.session import get_shuffle_partitions

# Each task joins one bucket at a time, which bounds its memory usage.
SHINGLES_PER_BUCKET = 3_000_000
# Frequent blocks (hot keys) are detected by sampling and then salted. Sampling affects task skew
# but not the result. Blocks beyond the MAX_FREQUENT_BLOCKS limit are joined without salting.
SAMPLE_SHARE = 0.02
FREQUENT_IN_SAMPLE = 40
MAX_FREQUENT_BLOCKS = 100_000
_INT64_MAX = np.iinfo(np.int64).max


def find_candidate_groups(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_key, group, n_shingles`` such that any two similar sets share a group.

    ``sets`` gives the minimum number of blocks, k, that each set shares with any match. Prefix
    filtering orders blocks globally by descending frequency and skips each set's first k - 1;
    similar sets still share a block afterwards. This skips boilerplate and prunes most sets.
    """
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    buckets = n_partitions * (n_shingles // (n_partitions * SHINGLES_PER_BUCKET) + 1)
    frequent = _find_frequent_blocks(texts, similarity)
    pack_blocks = partial(
        _bucket_blocks, similarity=similarity, frequent=frequent, buckets=buckets
    )

    def join_bucket(bucket: pa.Table) -> pa.Table:
        return _count_shared_blocks(bucket, frequent)

    shared_blocks = (
        map_slices(
            texts, pack_blocks, "bucket int, keys array<long>, set_keys array<long>"
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            join_bucket, "set_key long, band int, group long, holders long, blocks long"
        )
        .repartition("set_key")
        .groupBy("set_key", "band", "holders", "group")
        .agg(F.sum("blocks").alias("blocks"))
    )
    frequency_window = Window.partitionBy("set_key", "band").orderBy(
        desc("holders"), "group"
    )
    return (
        shared_blocks.withColumn("so_far", F.sum("blocks").over(frequency_window))
        .join(sets, "set_key")
        .filter("so_far >= if(band = own_band, needed, needed_below)")
        .select("set_key", "group", "n_shingles")
    )


def _find_frequent_blocks(texts: DataFrame, similarity: SimilarityConfig) -> pa.Array:
    def extract_block_keys(batch: pa.RecordBatch) -> dict:
        return {"key": _blocks_of_distinct_sets(batch["text"], similarity)[0]}

    sampled = map_slices(
        texts.sample(SAMPLE_SHARE, seed=0), extract_block_keys, "key long"
    )
    frequent = sampled.groupBy("key").count().filter(col("count") >= FREQUENT_IN_SAMPLE)
    top_blocks = frequent.orderBy(desc("count"), "key").limit(MAX_FREQUENT_BLOCKS)
    return top_blocks.toArrow()["key"].combine_chunks()


def _blocks_of_distinct_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    sets = ShingleSets(texts, similarity)
    keys, set_indices, _ = map(np.concatenate, zip(*sets.blocks()))
    set_keys = sets.digests()
    is_first = np.zeros(len(texts), bool)
    is_first[np.unique(set_keys, return_index=True)[1]] = True
    mask = is_first[set_indices]
    return [keys[mask], set_keys[set_indices[mask]]]


def _is_frequent(keys: np.ndarray, frequent: pa.Array) -> np.ndarray:
    return pc.is_in(keys, frequent).to_numpy(zero_copy_only=False)


def _bucket_blocks(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    frequent: pa.Array,
    buckets: int,
) -> dict:
    """Partition blocks into buckets by block key; frequent blocks use the set key to avoid skew."""
    keys, set_keys = _blocks_of_distinct_sets(batch["text"], similarity)
    partition_keys = np.where(_is_frequent(keys, frequent), set_keys, keys).view(
        np.uint64
    )
    bucket_ids = ((partition_keys >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(keys))
    return {
        "bucket": bucket_ids[order[starts]].astype(np.int32),
        "keys": list_array(offsets, keys[order]),
        "set_keys": list_array(offsets, set_keys[order]),
    }


def _count_shared_blocks(bucket: pa.Table, frequent: pa.Array) -> pa.Table:
    """Match a bucket's blocks by key and count the shared blocks per set and group."""
    keys, set_keys = _find_repeated_blocks(bucket, frequent)
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    band = keys[starts] & BAND_MASK
    is_frequent = _is_frequent(keys[starts], frequent)
    membership_hash = np.add.reduceat(mix64(set_keys.view(np.uint64)), starts).view(
        np.int64
    )
    group = np.where(is_frequent, keys[starts], membership_hash & ~BAND_MASK | band)
    frequencies = np.where(is_frequent, _INT64_MAX, counts)
    shared = pa.table(
        {
            "set_key": set_keys,
            "band": np.repeat(band.astype(np.int32), counts),
            "group": np.repeat(group, counts),
            "holders": np.repeat(frequencies, counts),
        }
    ).filter(pc.field("holders") > 1)
    totals = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return totals.rename_columns({"count_all": "blocks"})


def _find_repeated_blocks(bucket: pa.Table, frequent: pa.Array) -> list[np.ndarray]:
    """Return sorted, distinct (block key, set key) pairs for repeated or frequent blocks."""
    keys, set_keys = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("keys", "set_keys")
    )
    sorted_keys = np.sort(keys)
    repeated_keys = np.append(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], frequent
    )
    mask = pc.is_in(keys, pa.array(repeated_keys)).to_numpy(zero_copy_only=False)
    keys, set_keys = keys[mask], set_keys[mask]
    order = np.lexsort((set_keys, keys))
    distinct_indices = order[run_starts(keys[order], set_keys[order])]
    return [keys[distinct_indices], set_keys[distinct_indices]]
