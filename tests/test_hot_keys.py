"""Skew-handling operators return exact results and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from strataledger.operators import keyed
from strataledger.operators.components import find_connected_components
from strataledger.operators.ordered import with_previous, with_running_totals
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def shuffling(spark):
    """Return a session without auto-broadcast or partition coalescing to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def entries() -> list[tuple[int, int, int]]:
    """Return sorted (group, position, value) rows, about half of which belong to group 5."""
    rng = random.Random(3)
    groups = [rng.choice([5, rng.randrange(40)]) for _ in range(600)]
    return sorted(
        (group, position, rng.randint(-9, 9)) for position, group in enumerate(groups)
    )


def test_running_totals_span_partition_boundaries(shuffling, entries):
    df = frame(shuffling, "team int, position int, value int", entries)
    result_df = with_running_totals(
        df, ["team"], ["position"], count=lit(1), sum=col("value")
    )
    expected = []
    for _, group_rows in groupby(entries, key=lambda entry: entry[0]):
        group_rows = list(group_rows)
        sums = accumulate(value for *_, value in group_rows)
        expected += [
            (*row, n, total) for n, (row, total) in enumerate(zip(group_rows, sums), 1)
        ]
    assert collect_sorted_rows(result_df, *df.columns, "count", "sum") == expected


def test_global_row_numbering(shuffling):
    numbered_df = with_running_totals(
        shuffling.range(0, 3000, 3), [], ["id"], number=lit(1)
    )
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (3 * n, n + 1) for n in range(1000)
    ]


def test_with_previous_spans_partition_boundaries(shuffling, entries):
    df = frame(shuffling, "team int, position int, value int", entries)
    result_df = with_previous(df, ["team"], ["position"])
    expected = [
        (group, position, previous[1] if previous[0] == group else None)
        for previous, (group, position, _) in zip([(None, None), *entries], entries)
    ]
    assert (
        collect_sorted_rows(result_df, "team", "position", "previous.position")
        == expected
    )


def test_ordered_operators_handle_empty_input(spark):
    empty_df = frame(spark, "team int, position int", [])
    assert with_running_totals(empty_df, ["team"], ["position"], n=lit(1)).isEmpty()
    assert with_previous(empty_df, ["team"], ["position"]).isEmpty()


def test_salted_join_distributes_hot_key_and_preserves_rows(shuffling):
    num_rows = 60 * keyed.ROWS_PER_SALT
    skewed_df = shuffling.range(num_rows).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    lookup_df = shuffling.range(500).selectExpr("id AS key", "id + 1 AS value")
    joined_df = keyed.salted_join(skewed_df, lookup_df, ["key"], "id", "left")

    summary_exprs = ("count(*)", "count(value)", "bit_xor(xxhash64(id, value))")
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert (
        joined_df.selectExpr(*summary_exprs).first()
        == expected_df.selectExpr(*summary_exprs).first()
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < num_rows / 5


def test_many_to_many_join_distributes_hot_key_despite_small_input(spark):
    left_df = spark.range(1_100).selectExpr("id", "if(id < 1000, 0, id) AS key")
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = keyed.join_many_to_many(left_df, right_df, "key", "id")
    partition_sizes = dict(
        joined_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 1_000_100 and max(partition_sizes) < 300_000


def test_skew_aware_join_lets_aqe_split_skewed_partitions(shuffling):
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = shuffling.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = shuffling.range(90_000).groupBy(col("id").alias("key")).count()
    joined_df = keyed.skew_aware_join(skewed_df, lookup_df, ["key"], "left")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        (node, f"chain {n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [
        (rng.randrange(-50, 200), f"pool {rng.randrange(220)}") for _ in range(260)
    ]
    edges += [(node, "crowd") for node in range(2000, 2300)] + [(9000, "alone")] * 2

    components = {node: {node} for node, _ in edges}
    for _, key_edges in groupby(
        sorted(edges, key=lambda edge: edge[1]), key=lambda edge: edge[1]
    ):
        merged = set().union(*(components[node] for node, _ in key_edges))
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )

    result_df = find_connected_components(
        frame(spark, "member bigint, tie string", edges), "member", ["tie"]
    )
    assert collect_sorted_rows(result_df) == expected
    assert Counter(root for _, root in expected)[1000] == 300
