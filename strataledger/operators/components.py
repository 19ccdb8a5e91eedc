"""Connected components by alternating large-star and small-star steps.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strataledger.operators.keyed import skew_aware_join
from strataledger.session import materialize


def find_connected_components(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Group nodes that are transitively connected by matching ``key_cols`` values.

    Returns each node in a component of at least two, with the component's minimum node as
    ``root``. Nodes that share a key are linked to that key's minimum node rather than pairwise,
    so the edge count stays linear even for hot keys.
    """
    node_bounds = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("highest")
    )
    linked_nodes = skew_aware_join(df, node_bounds.filter("low < highest"), key_cols)
    edges = materialize(
        linked_nodes.selectExpr(f"{node_col} AS high", "low")
        .filter("high > low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr(
        f"explode(array(high, low)) AS {node_col}", "low AS root"
    ).distinct()


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(edges, _lowest_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = skew_aware_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violation_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
