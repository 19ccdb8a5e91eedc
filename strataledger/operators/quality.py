"""Data quality checks: raw file profiling, suspect amounts and share discrepancies."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from strataledger.functions.numbers import MONEY, cost_amount, to_money
from strataledger.operators.billing import prorated_share_sql
from strataledger.operators.costs import BUILDING_PERIOD_KEY, deduplicate_reports
from strataledger.operators.keyed import with_optimizer_barrier, union_all

# Maximum error from rounding one unit's share to two decimal places.
SHARE_TOLERANCE = Decimal("0.005")
# Matches amounts such as 12.345, which could have either a decimal or a thousands separator.
AMBIGUOUS_AMOUNT_PATTERN = r"\A[0-9]{1,3}[.,][0-9]{3}\z"
# Target number of cells per profiling task, which limits the values each task holds in memory.
CELLS_PER_TASK = 1_000_000
_BUCKETS_PER_TASK = 16


def profile_text_columns(files: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column of the given files, evaluating each distinct value once."""
    value_counts = union_all(_value_counts(source, df) for source, df in files.items())

    def count_rows_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, rows, 0))")

    return value_counts.groupBy("source", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where("value IS NULL").alias("nulls"),
        count_rows_where("trim(value) = ''").alias("blanks"),
        count_rows_where("trim(value) NOT IN ('', value)").alias("padded"),
        count_rows_where("octet_length(value) > length(value)").alias("non_ascii"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def _value_counts(source: str, df: DataFrame) -> DataFrame:
    """Count the ``rows`` per string column and value, scaling the task count with the file size.

    Rows are first hashed into buckets and pre-aggregated, so a frequent value cannot overload a
    single task. A zero-weight placeholder row ensures that an empty file's columns still appear.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, df.count() * len(string_cols) // CELLS_PER_TASK + 1)
    bucket = pmod(xxhash64(*df.columns), lit(num_tasks * _BUCKETS_PER_TASK))
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr("0 AS weight")
    return (
        df.select(*string_cols, bucket.alias("_lane"), lit(1).alias("weight"))
        .unionByName(placeholder, allowMissingColumns=True)
        .repartition(num_tasks, "_lane")
        .select(
            "_lane",
            "weight",
            posexplode(array(*string_cols)).alias("position", "value"),
        )
        .groupBy("_lane", "position", "value")
        .agg(F.sum("weight").alias("rows"))
        .drop("_lane")
        .repartition(num_tasks, "position", "value")
        .groupBy("position", "value")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {"source": lit(source), "column_name": lit(string_cols)[col("position")]}
        )
        .drop("position")
    )


def find_suspect_amounts(validated_costs: DataFrame) -> DataFrame:
    """Find unparseable, negative or ambiguous amounts in accepted cost reports.

    Unparseable and negative amounts produce no cost line; ambiguous ones may be understated.
    """
    finding = (
        when(expr("raw_amount != '' AND amount IS NULL"), "unreadable")
        .when(expr("amount < 0"), "negative")
        .when(col("raw_amount").rlike(AMBIGUOUS_AMOUNT_PATTERN), "ambiguous")
    )
    return (
        deduplicate_reports(validated_costs)
        .selectExpr(*BUILDING_PERIOD_KEY, "posexplode(written) AS (position, text)")
        .selectExpr(
            *BUILDING_PERIOD_KEY, "position + 1 AS slot", "trim(text) AS raw_amount"
        )
        .select("*", with_optimizer_barrier(cost_amount("raw_amount").alias("amount")))
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def audit_shares(buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Check each building's units against its declared count and area, and that shares total 100."""
    unit_totals = units.groupBy("building_id").agg(
        count("*").alias("units"),
        count_if("active").alias("active_units"),
        expr("sum(CAST(unit_m2 AS decimal(20,0))) AS loaded_m2"),
        expr("sum(coefficient) FILTER (WHERE active) AS shares"),
        expr("count_if(active AND coefficient IS NULL) AS missing_coefficients"),
    )
    return (
        buildings.join(unit_totals, "building_id", "left")
        .fillna(0)
        .selectExpr(
            "building_id",
            "units",
            "units - unit_count AS units_gap",
            "try_cast(loaded_m2 - total_m2 AS bigint) AS m2_gap",
            f"CAST(shares AS {MONEY}) AS coefficient_sum",
            "missing_coefficients",
            f"abs(shares - 100) <= {SHARE_TOLERANCE} * active_units AS shares_ok",
        )
    )


def compute_allocation_residual(periods: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each period's unallocated costs after billing, and the portion due to rounding.

    Units with the same share are charged the same amount, so periods are joined to one row per
    building and distinct share.
    """
    share_counts = (
        units.filter("active AND coefficient IS NOT NULL")
        .groupBy("building_id", "coefficient")
        .agg(count("*").alias("units"))
    )
    billed_sql = (
        f"({prorated_share_sql('ordinary')} + {prorated_share_sql('extra')}) * units"
    )
    period_totals = (
        periods.join(share_counts, "building_id", "left")
        .groupBy(*BUILDING_PERIOD_KEY, col("total").alias("costs"))
        .agg(
            to_money(expr(f"sum({billed_sql})")).alias("billed"),
            to_money(expr("sum(coefficient * units)")).alias("shares"),
        )
    )
    residual = to_money(expr("costs - billed"))
    share_gap = to_money(expr("costs * (100 - shares) * 0.01"))
    return period_totals.withColumns(
        {
            "residue": residual,
            "share_gap": share_gap,
            "rounding_gap": to_money(residual - share_gap),
        }
    ).drop("shares")
