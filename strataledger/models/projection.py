"""Project arrears using a per-building Markov chain over payment statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, struct

from strataledger.operators.arrears import with_previous_status
from strataledger.operators.settlement import STATUSES

MONTHS_AHEAD = 12


def project_arrears(settled_bills: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Project each building's latest status counts forward using its historical transitions.

    Each building's bills are aggregated into a single row with a small transition matrix,
    regardless of their number, and all months are then computed within that row.
    """
    transitions = (
        with_previous_status(settled_bills)
        .groupBy("building_id", "period", "from_status", "status")
        .count()
        .groupBy("building_id")
        .agg(
            F.max("period").alias("latest"),
            collect_list(struct("period", "from_status", "status", "count")).alias(
                "moves"
            ),
        )
        .withColumn("statuses", lit(list(STATUSES)))
    )
    initial_state_sql = f"transform(statuses, s -> {_count_transitions_sql('move.period = latest AND move.status = s')})"
    counts_sql = f"""transform(statuses, origin -> transform(statuses, target ->
        {_count_transitions_sql("move.from_status = origin AND move.status = target")}))"""
    transition_matrix_sql = f"""transform(counts, (row, origin) -> transform(row, (moved, target) ->
        coalesce(try_divide(moved, {_array_sum_sql("row")}), double(origin = target))))"""
    next_count_sql = _array_sum_sql(
        "zip_with(element_at(path, -1), chances, (units, row) -> units * row[target])"
    )
    projection_sql = f"""aggregate(sequence(1, {months}), array(start), (path, step) ->
        array_append(path, transform(start, (unused, target) -> {next_count_sql})))"""

    unpaid_sql, partial_sql = (
        f"units[{STATUSES.index(status)}]" for status in ("unpaid", "partial")
    )
    status_terms = [f"units[{position}]" for position in range(len(STATUSES))]
    return (
        transitions.selectExpr(
            "building_id",
            "latest",
            f"{initial_state_sql} AS start",
            f"{counts_sql} AS counts",
        )
        .selectExpr("*", f"explode(array({transition_matrix_sql})) AS chances")
        .selectExpr(
            "building_id",
            "latest",
            f"posexplode({projection_sql}) AS (months_ahead, units)",
        )
        .filter("months_ahead > 0")
        .selectExpr(
            "building_id",
            "months_ahead",
            "add_months(latest, months_ahead) AS period",
            f"{unpaid_sql} AS expected_unpaid",
            f"{partial_sql} AS expected_partial",
            " + ".join(
                term for term in status_terms if term not in (unpaid_sql, partial_sql)
            )
            + " AS expected_other",
        )
    )


def _count_transitions_sql(condition: str) -> str:
    return (
        f"aggregate(moves, 0D, (units, move) -> units + if({condition}, move.count, 0))"
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (so_far, number) -> so_far + number)"
