"""Arrears analysis: debt aging, arrears streaks, roll rates and dropped balances.

Windows over bills are partitioned by unit, so each partition has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    desc,
    expr,
    first,
    isnull,
    lag,
    lead,
    row_number,
    when,
)

from strataledger.functions.dates import month_index
from strataledger.functions.numbers import to_money

# Inclusive age range of each bucket, in months. Older debt falls into OLDEST_AGING_BUCKET.
AGING_BUCKETS = {
    "age_0": (0, 0),
    "age_1_2": (1, 2),
    "age_3_5": (3, 5),
    "age_6_11": (6, 11),
}
OLDEST_AGING_BUCKET = "age_12_up"
MIN_STREAK_MONTHS = 3


def unit_history_window() -> WindowSpec:
    """Return a window partitioned by unit and ordered by period."""
    return Window.partitionBy("unit_id").orderBy("period")


def debt_aging(bills: DataFrame) -> DataFrame:
    """Allocate each unit's outstanding debt to its charges, newest first, and sum by aging bucket."""
    newest_first = Window.partitionBy("unit_id").orderBy(desc("period"))
    charge = expr("greatest(ordinary + extra + interest, 0)")
    latest_period = first("period").over(newest_first)
    aged_charges = bills.select(
        "unit_id",
        "building_id",
        latest_period.alias("latest_period"),
        (month_index(latest_period) - month_index("period")).alias("age"),
        first("outstanding").over(newest_first).alias("owed"),
        charge.alias("charge"),
        (F.sum(charge).over(newest_first) - charge).alias("newer_charges"),
    ).filter("owed > newer_charges")

    bucket_totals = aged_charges.groupBy(
        "unit_id", "building_id", "latest_period", "owed"
    ).agg(
        *(
            to_money(
                expr(
                    f"sum(least(charge, owed - newer_charges))"
                    f" FILTER (WHERE age BETWEEN {min_age} AND {max_age})"
                )
            ).alias(name)
            for name, (min_age, max_age) in AGING_BUCKETS.items()
        )
    )
    remainder = to_money(expr(" - ".join(["owed", *AGING_BUCKETS])))
    return bucket_totals.withColumn(OLDEST_AGING_BUCKET, remainder).withColumnsRenamed(
        {"latest_period": "period", "owed": "outstanding"}
    )


def arrears_streaks(bills: DataFrame, min_months: int = MIN_STREAK_MONTHS) -> DataFrame:
    """Find each unit's streaks of at least ``min_months`` consecutive months with opening debt."""
    return (
        bills.withColumn(
            "is_latest", isnull(lead("period").over(unit_history_window()))
        )
        .filter("debt > 0")
        .withColumn(
            "streak", month_index("period") - row_number().over(unit_history_window())
        )
        .groupBy("unit_id", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.min("building_id").alias("building_id"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("months"),
            F.max("debt").alias("peak_debt"),
            to_money(F.sum("interest")).alias("interest"),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def with_previous_status(settlements: DataFrame) -> DataFrame:
    """Add ``from_status``: the unit's status in the previous calendar month, or null if unbilled."""
    is_consecutive = lag("period").over(unit_history_window()) == add_months(
        "period", -1
    )
    return settlements.withColumn(
        "from_status", when(is_consecutive, lag("status").over(unit_history_window()))
    )


def compute_roll_rates(settlements: DataFrame) -> DataFrame:
    """Compute the count and share of units for each payment status transition per period."""
    transitions = (
        with_previous_status(settlements)
        .filter("from_status IS NOT NULL")
        .groupBy("period", "from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("units"),
            to_money(F.sum("outstanding")).alias("outstanding"),
        )
    )
    from_status_total = F.sum("units").over(Window.partitionBy("period", "from_status"))
    return transitions.withColumn("share", col("units") / from_status_total)


def dropped_balances(bills: DataFrame) -> DataFrame:
    """Find debts and credits that are not carried forward because of a gap in billing periods."""
    return (
        bills.withColumn("resumed_period", lead("period").over(unit_history_window()))
        .select(
            "unit_id",
            "period",
            "building_id",
            "resumed_period",
            (month_index("resumed_period") - month_index("period") - 1).alias(
                "months_missing"
            ),
            col("outstanding").alias("dropped"),
        )
        .filter("months_missing > 0 AND dropped != 0")
    )
