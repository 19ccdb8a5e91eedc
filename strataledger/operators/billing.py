"""Bills: each unit's share of its building's costs, with debt and interest carried forward.

Each bill depends on the previous bill's rounded total, so a window function cannot compute it.
Instead, a single ``aggregate`` expression folds over the building's months for each unit. This
bills all periods in one pass, and the array size is bounded by the billing calendar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from strataledger.functions.numbers import MONEY
from strataledger.operators.keyed import skew_aware_join
from strataledger.session import get_shuffle_partitions

# Interest rates applied to debt once the previous bill's first or second due date has passed.
RATE_AFTER_FIRST_DUE = Decimal("0.02")
RATE_AFTER_SECOND_DUE = Decimal("0.05")

BILL_KEY = ("unit_id", "period")
BILL_DATES = ("issued_on", "first_due", "second_due")
BILL_AMOUNTS = (
    "previous_balance",
    "received",
    "debt",
    "interest",
    "ordinary",
    "extra",
    "total",
)
BILL_FIELDS = (*BILL_KEY, "building_id", *BILL_DATES, *BILL_AMOUNTS)

_ZERO_SQL = f"CAST(0 AS {MONEY})"

# Recurrence that folds a unit's monthly ``steps`` into an array of bill totals with a leading zero.
_DEBT_SQL = "(if(step.follows, element_at(totals, -1), step.opening) - step.received)"
_INTEREST_SQL = (
    f"if({_DEBT_SQL} > 0, CAST({_DEBT_SQL} * step.late_rate AS {MONEY}), {_ZERO_SQL})"
)
_TOTAL_SQL = (
    f"CAST(step.ordinary + step.extra + {_DEBT_SQL} + {_INTEREST_SQL} AS {MONEY})"
)
_RUNNING_TOTALS_SQL = f"aggregate(steps, array({_ZERO_SQL}), (totals, step) -> concat(totals, array({_TOTAL_SQL})))"


def build_billing_schedule(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Collect each building's periods that appear in the calendar into a sorted ``months`` array.

    The calendar has one row per period, so the unpartitioned window and the broadcast stay small.
    """
    billing_terms = calendar.selectExpr(
        "*",
        "add_months(period, -1) AS month_before",
        f"""CASE
            WHEN issued_on > lag(second_due) OVER (ORDER BY period) THEN {RATE_AFTER_SECOND_DUE}
            WHEN issued_on > lag(first_due) OVER (ORDER BY period) THEN {RATE_AFTER_FIRST_DUE}
            ELSE 0.00 END AS late_rate""",
    )
    month_sql = f"struct(period, month_before, {', '.join(BILL_DATES)}, late_rate, ordinary, extra)"
    return (
        periods.join(broadcast(billing_terms), "period")
        .groupBy("building_id")
        .agg(expr(f"sort_array(collect_list({month_sql})) AS months"))
    )


def scheduled_units(units: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join active units to their building's ``months`` and extract the ``periods`` array."""
    active_units = units.filter("active").select(
        "unit_id", "building_id", "account_no", "coefficient"
    )
    return skew_aware_join(active_units, schedule, ["building_id"]).withColumn(
        "periods", col("months.period")
    )


def compute_charges(unit_schedules: DataFrame) -> DataFrame:
    """Return one row per bill with its new charges, which are independent of payments."""
    return (
        _repartition_by_unit(unit_schedules)
        .selectExpr("*", "inline(months)")
        .selectExpr(
            *BILL_KEY,
            "building_id",
            f"{prorated_share_sql('ordinary')} AS ordinary",
            f"{prorated_share_sql('extra')} AS extra",
        )
    )


def prorated_share_sql(subtotal: str) -> str:
    """Return SQL that prorates a building's subtotal by a unit's ``coefficient``, rounded to cents."""
    share_sql = f"CAST({subtotal} * coefficient * 0.01 AS {MONEY})"
    return (
        f"if({subtotal} = {_ZERO_SQL} OR coefficient IS NULL, {_ZERO_SQL}, {share_sql})"
    )


def roll_forward(
    unit_schedules: DataFrame,
    receipts: DataFrame,
    issued_bills: DataFrame | None = None,
) -> DataFrame:
    """Compute bills for all scheduled months, with the same receipt columns as ``with_receipts``.

    ``receipts`` holds payment totals per unit and period. ``issued_bills`` holds bills from earlier
    runs, whose totals carry forward to the next month. The opening balance is 0 if the previous
    month has no bill.
    """
    receipt_cols = [
        name for name in receipts.columns if name not in (*BILL_KEY, "building_id")
    ]
    units = _with_period_map(
        _repartition_by_unit(unit_schedules), "receipts", receipts, receipt_cols
    )
    opening_balance_sql = _ZERO_SQL
    if issued_bills is not None:
        units = _with_period_map(units, "issued", issued_bills, ["total"])
        opening_balance_sql = f"coalesce(issued[month.month_before].total, {_ZERO_SQL})"

    steps_sql = f"""transform(months, (month, position) -> struct(
        month.period, {", ".join(f"month.{name}" for name in BILL_DATES)}, month.late_rate,
        {prorated_share_sql("month.ordinary")} AS ordinary,
        {prorated_share_sql("month.extra")} AS extra,
        get(months, position - 1).period = month.month_before AS follows,
        {opening_balance_sql} AS opening,
        coalesce(CAST(receipts[month.month_before].amount AS {MONEY}), {_ZERO_SQL}) AS received,
        receipts[month.period] AS receipt))"""
    zipped_steps_sql = "arrays_zip(steps, slice(totals, 1, size(steps)), slice(totals, 2, size(steps)))"
    bills = (
        units.selectExpr("unit_id", "building_id", f"{steps_sql} AS steps")
        .selectExpr("*", f"{_RUNNING_TOTALS_SQL} AS totals")
        .selectExpr(
            "unit_id",
            "building_id",
            f"inline({zipped_steps_sql}) AS (step, last_total, total)",
        )
        .selectExpr(
            "*",
            "step.*",
            "if(step.follows, last_total, step.opening) AS previous_balance",
        )
        .selectExpr(
            "*",
            f"CAST(previous_balance - received AS {MONEY}) AS debt",
            f"CAST(total - ordinary - extra - previous_balance + received AS {MONEY}) AS interest",
        )
    )
    return _with_outstanding(bills.selectExpr(*BILL_FIELDS, "receipt.*"))


def with_receipts(bills: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join bills to their receipts and add the ``paid`` and ``outstanding`` amounts."""
    return _with_outstanding(
        bills.join(receipts.drop("building_id"), list(BILL_KEY), "left")
    )


def _with_outstanding(bills: DataFrame) -> DataFrame:
    paid_sql = f"coalesce(CAST(amount AS {MONEY}), {_ZERO_SQL})"
    return bills.selectExpr(
        "* EXCEPT (payments)",
        "coalesce(payments, 0) AS payments",
        f"{paid_sql} AS paid",
        f"CAST(total - {paid_sql} AS {MONEY}) AS outstanding",
    )


def _repartition_by_unit(unit_schedules: DataFrame) -> DataFrame:
    """Repartition by unit before exploding into bills, so large buildings do not cause skew."""
    return unit_schedules.repartition(
        get_shuffle_partitions(unit_schedules.sparkSession), "unit_id"
    )


def _with_period_map(
    units: DataFrame, output_col: str, df: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Add ``output_col``: a per-unit map from period to a struct of ``value_cols`` from ``df``."""
    entries_sql = f"collect_list(struct(period, struct({', '.join(value_cols)})))"
    period_maps = df.groupBy("unit_id").agg(
        expr(f"map_from_entries({entries_sql}) AS {output_col}")
    )
    return units.join(period_maps, "unit_id", "left")
