"""Key-based deduplication and join helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, expr, inline, lit, struct

from strataledger.session import materialize, get_shuffle_partitions

ROWS_PER_SALT = 20_000
MAX_SALTS = 2_048
# Caps the size of the hot key broadcast. Any key past this limit has under 1/10,000 of the rows
# and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep the rows whose columns equal the given values; ``None`` filters are ignored."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def build_key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of ``df``, for filtering large tables with a semi-join.

    The keys are counted and, if few enough, broadcast to avoid shuffling the large table.
    """
    key_set = materialize(df.select(*keys).distinct())
    return broadcast(key_set) if key_set.count() <= MAX_BROADCAST_KEYS else key_set


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *value_cols)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def with_optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap columns so that the optimizer cannot inline their expressions downstream.

    Spark otherwise copies a column's expression into every filter on it, which would parse
    the same text several times per row.
    """
    return inline(array(struct(*columns)))


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle, and a table just
    grouped by the join keys does not. The optimizer barrier forces a separate shuffle of ``right``.
    """
    return left.join(right.select(with_optimizer_barrier("*")), list(keys), how)


def join_where(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    """Join on equal ``keys`` and an extra SQL condition, keeping the key columns of ``left``."""
    aliases = {key: f"_their_{key}" for key in keys}
    on = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    return left.join(right.withColumnsRenamed(aliases), expr(on), how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Find ``key`` values with too many rows for one task, with their salt count in ``_salts``."""
    return _compute_salt_counts(df.groupBy(key).count(), key)


def _compute_salt_counts(key_counts: DataFrame, key: str) -> DataFrame:
    return (
        key_counts.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(key, f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    hot_keys: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Join ``left``, which is known to be skewed on the first key, to ``right`` using salting.

    Rows with a hot key are salted by ``row_id``, and only that key's rows in ``right`` are
    replicated per salt. Several joins on the same key can share ``hot_keys``. If ``with_salt`` has
    already salted ``left`` with them, it keeps its salt and is shuffled once for all the joins.
    """
    key = keys[0]
    hot_keys = find_hot_keys(left, key) if hot_keys is None else hot_keys
    is_salted = "_salt" in left.columns
    salted = left if is_salted else with_salt(left, hot_keys, key, row_id)
    joined = join_where(
        salted,
        _replicate_for_salts(right, hot_keys, key),
        [*keys, "_salt"],
        condition,
        how,
    )
    return joined if is_salted else joined.drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Join on a key that may repeat on both sides, salting it based on its output row count.

    AQE only considers a join's input size, so it does not split such a key and must be kept from
    coalescing the salted partitions. Both sides are read twice.
    """
    tagged_keys = left.select(key, lit(True).alias("own")).union(
        right.select(key, lit(False))
    )
    pair_counts = tagged_keys.groupBy(key).agg(
        expr("double(count_if(own)) * count_if(NOT own) AS count")
    )
    hot_keys = _compute_salt_counts(pair_counts, key)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted = with_salt(left, hot_keys, key, row_id).repartition(
        num_partitions, key, "_salt"
    )
    return salted.join(
        _replicate_for_salts(right, hot_keys, key).hint("merge"), [key, "_salt"]
    ).drop("_salt")


def with_salt(df: DataFrame, hot_keys: DataFrame, key: str, row_id: str) -> DataFrame:
    """Add ``_salt``, distributing each hot key's rows across its salts by a hash of ``row_id``."""
    return df.join(broadcast(hot_keys), key, "left").selectExpr(
        "* EXCEPT (_salts)", f"pmod(xxhash64({row_id}), coalesce(_salts, 1)) AS _salt"
    )


def _replicate_for_salts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    return df.join(broadcast(hot_keys), key, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
