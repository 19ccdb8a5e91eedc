"""Building cost analysis: totals, supplier spend, benchmarks, spikes, inflation and instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    expr,
    lag,
    lit,
    log,
    lower,
    sort_array,
    when,
)

from strataledger.functions.dates import month_index
from strataledger.functions.numbers import PAYMENT, to_money, zero_if_null, safe_divide
from strataledger.operators.costs import BUILDING_PERIOD_KEY, NO_COMPANY
from strataledger.operators.keyed import with_optimizer_barrier, skew_aware_join
from strataledger.operators.ordered import with_running_totals
from strataledger.session import materialize

# The cost type under which all extraordinary postings are aggregated.
EXTRAORDINARY = "extraordinario"

SPIKE_FACTOR = 2
SPIKE_HISTORY_MONTHS = 6
SPIKE_MIN_HISTORY = 3


def cost_breakdown(cost_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Aggregate all costs into a cube over building, year and cost type.

    Costs are pre-aggregated at the finest grain, so the cube expands totals instead of raw lines.
    """
    dimensions = ("building_id", "cost_year", "cost_type")
    extraordinary = postings.withColumn("cost_type", lit(EXTRAORDINARY))
    return (
        _union_cost_lines(cost_lines, extraordinary, "cost_type")
        .groupBy(*dimensions)
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
        .cube(*dimensions)
        .agg(F.sum("lines").alias("lines"), to_money(F.sum("amount")).alias("amount"))
        .filter("lines > 0")
    )


def rank_supplier_spend(cost_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Rank suppliers by annual spend across all buildings.

    Only the yearly totals are broadcast; no single task has to hold all suppliers for a year.
    """
    spend = materialize(
        _union_cost_lines(cost_lines, postings, "company")
        .filter(col("company") != NO_COMPANY)
        .groupBy("cost_year", lower("company").alias("company"))
        .agg(
            count_distinct("building_id").alias("buildings"),
            count("*").alias("lines"),
            to_money(F.sum("amount")).alias("amount"),
        )
    )
    yearly_totals = spend.groupBy("cost_year").agg(
        F.sum("amount").alias("year_amount"), count("*").alias("companies")
    )
    return (
        skew_aware_join(
            spend,
            _compute_value_ranks(spend, "cost_year", "amount"),
            ["cost_year", "amount"],
        )
        .join(broadcast(yearly_totals), "cost_year")
        .select(
            *spend.columns,
            safe_divide(col("amount"), col("year_amount")).alias("share"),
            expr("int(companies - last_position + 1) AS spend_rank"),
        )
    )


def cost_per_m2_benchmark(periods: DataFrame, buildings: DataFrame) -> DataFrame:
    """Benchmark each building's ordinary cost per square metre against all buildings that month.

    The exact median is derived from the same ranks as ``cheaper_share``, so no single task has to
    hold a whole month. The broadcast tables have one row per period.
    """
    costs = materialize(
        periods.select(*BUILDING_PERIOD_KEY, with_optimizer_barrier("ordinary"))
        .filter("ordinary > 0")
        .join(buildings.select("building_id", "total_m2"), "building_id")
        .selectExpr(
            *BUILDING_PERIOD_KEY,
            "CAST(ordinary / total_m2 AS decimal(18,4)) AS cost_per_m2",
        )
    )
    building_counts = costs.groupBy("period").agg(count("*").alias("size"))
    ranks = _compute_value_ranks(costs, "period", "cost_per_m2").join(
        broadcast(building_counts), "period"
    )
    medians = (
        ranks.filter("2 * rows_below <= size AND 2 * last_position >= size")
        .groupBy("period")
        .agg(expr("double(avg(cost_per_m2)) AS period_median"))
    )
    return (
        skew_aware_join(costs, ranks, ["period", "cost_per_m2"])
        .join(broadcast(medians), "period")
        .selectExpr(
            *costs.columns, "period_median", "rows_below / size AS cheaper_share"
        )
    )


def cost_spikes(cost_lines: DataFrame) -> DataFrame:
    """Return lines above twice the median for their building and slot over the prior six months."""
    trailing_window = (
        Window.partitionBy("building_id", "slot")
        .orderBy(month_index("period"))
        .rangeBetween(-SPIKE_HISTORY_MONTHS, -1)
    )
    median_sql = "(get(history, (size(history) - 1) div 2) + get(history, size(history) div 2)) * 0.5"
    return (
        cost_lines.withColumn(
            "history", sort_array(collect_list("amount").over(trailing_window))
        )
        .selectExpr(
            *BUILDING_PERIOD_KEY,
            "slot",
            "amount",
            "size(history) AS history_months",
            f"CAST({median_sql} AS {PAYMENT}) AS usual",
        )
        .filter(
            f"history_months >= {SPIKE_MIN_HISTORY} AND amount > {SPIKE_FACTOR} * usual"
        )
        .withColumn("ratio", safe_divide(col("amount"), col("usual")))
    )


def with_log_change(cost_lines: DataFrame) -> DataFrame:
    """Add the month-over-month ``log_change`` in amount; null if the previous month has no line."""
    history_window = Window.partitionBy("building_id", "slot").orderBy("period")
    is_consecutive = lag("period").over(history_window) == add_months("period", -1)
    log_change = log(safe_divide(col("amount"), lag("amount").over(history_window)))
    return cost_lines.withColumn("log_change", when(is_consecutive, log_change))


def compute_inflation_index(cost_lines: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) for each slot from its mean monthly log changes."""
    monthly_changes = (
        with_log_change(cost_lines)
        .groupBy("slot", "period")
        .agg(
            count("log_change").alias("pairs"),
            zero_if_null(avg("log_change")).alias("change"),
        )
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("slot").orderBy("period")
    )
    return monthly_changes.select(
        "slot",
        "period",
        "pairs",
        exp("change").alias("monthly_factor"),
        (100 * exp(cumulative_change)).alias("price_index"),
    )


def compute_instalment_progress(postings: DataFrame) -> DataFrame:
    """Count posted, duplicate, skipped and remaining instalments for each extraordinary project."""
    remaining_sql = "bigint(max(instalment_count)) - max(instalment_no)"
    return (
        postings.filter(
            "company IS NOT NULL AND description IS NOT NULL AND instalment_no >= 1"
        )
        .groupBy("building_id", "company", "description")
        .agg(
            count("*").alias("postings"),
            to_money(F.sum("amount")).alias("posted_amount"),
            F.max("instalment_no").alias("last_instalment"),
            expr("count(*) - count(DISTINCT instalment_no) AS repeated"),
            expr("max(instalment_no) - count(DISTINCT instalment_no) AS skipped"),
            expr(f"if({remaining_sql} < 0, 0, {remaining_sql}) AS remaining"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def _union_cost_lines(
    cost_lines: DataFrame, postings: DataFrame, dimension_col: str
) -> DataFrame:
    columns = ("building_id", "year(period) AS cost_year", dimension_col, "amount")
    return cost_lines.selectExpr(*columns).unionByName(postings.selectExpr(*columns))


def _compute_value_ranks(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``rows_below`` and the cumulative count ``last_position`` per group and distinct value."""
    value_counts = df.groupBy(group_col, value_col).count()
    ranked = with_running_totals(
        value_counts, [group_col], [value_col], last_position=col("count")
    )
    return ranked.selectExpr(
        group_col, value_col, "last_position", "last_position - count AS rows_below"
    )
