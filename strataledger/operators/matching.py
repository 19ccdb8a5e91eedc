"""Matching payments to units and bills by account number.

*Targets* list the ``periods`` in which a unit is credited with its account's payments. *Receipts*
are the payment totals per bill. Receipts are built from per-account totals, so only jobs that need
individual payments incur the salted join required by a collection agent's skewed account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, explode, expr, xxhash64

from strataledger.functions.dates import to_period
from strataledger.operators.accounts import get_account_holders
from strataledger.operators.keyed import first_per_key, skew_aware_join, salted_join
from strataledger.operators.payments import monthly_totals

# Columns that link a payment to its bill.
BILL_COLUMNS = ("unit_id", "building_id", "period")
# Join condition: the payment's ``period`` is one of the target's ``periods``.
PERIOD_MATCH_CONDITION = "array_contains(periods, period)"

# A function that aggregates payments by payer and period, such as ``monthly_totals``.
PaymentAggregator = Callable[[DataFrame, str], DataFrame]


def with_unmatched_defaults(payments: DataFrame) -> DataFrame:
    """Align new payments with the stored schema: ``known`` is false and bill columns are null."""
    return payments.selectExpr(
        "*",
        "false AS known",
        "bigint(NULL) AS unit_id",
        "bigint(NULL) AS building_id",
        "date(NULL) AS period",
    )


def with_known_flag(
    payments: DataFrame, units: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Set ``known`` where an active unit holds the payment's account; the flag is never cleared."""
    holders = get_account_holders(units).selectExpr("account_no", "active AS held")
    flagged = salted_join(
        payments, holders, ["account_no"], "payment_id", "left", hot_keys
    )
    return flagged.withColumn("known", expr("known OR held IS TRUE")).drop("held")


def filter_periods_with_run(periods: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the periods that have a billing run. The broadcast has at most one row per month."""
    return periods.join(broadcast(runs.select("period").distinct()), "period")


def units_due(units: DataFrame, periods: DataFrame, runs: DataFrame) -> DataFrame:
    """Return active units with their billable ``periods``: opened ones that have a billing run."""
    due_by_building = filter_periods_with_run(periods, runs).groupBy("building_id")
    due_periods = due_by_building.agg(
        expr("sort_array(collect_list(period)) AS periods")
    )
    return skew_aware_join(units.filter("active"), due_periods, ["building_id"])


def collect_billed_periods(units: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the units that appear in ``bills``, with a sorted array of their billed ``periods``."""
    billed_periods = bills.groupBy("unit_id").agg(
        expr("sort_array(collect_list(period)) AS periods")
    )
    return units.join(billed_periods, "unit_id")


def resolve_payment_targets(billed_units: DataFrame) -> DataFrame:
    """Restrict each unit's ``periods`` to those where it has its account's lowest billed unit id.

    Units with the same account and periods are first deduplicated to the lowest id, before any
    shuffle. Only accounts that still have several units are exploded by period, so the work scales
    with units rather than bills. No account keeps more units than there are periods.
    """
    units_with_account = billed_units.filter("account_no IS NOT NULL")
    deduplicated = first_per_key(
        units_with_account.select("account_no", "periods", "unit_id", "building_id"),
        ["account_no", "periods"],
        ["unit_id"],
    )
    period_groups_sql = (
        "if(rivals = 1, array(periods), transform(periods, period -> array(period)))"
    )
    candidates = deduplicated.withColumn(
        "rivals", count("*").over(Window.partitionBy("account_no"))
    )
    candidates = candidates.withColumn(
        "periods", explode(expr(period_groups_sql))
    ).drop("rivals")
    return (
        first_per_key(candidates, ["account_no", "periods"], ["unit_id"])
        .groupBy("account_no", "unit_id", "building_id")
        .agg(expr("flatten(collect_list(periods)) AS periods"))
    )


def with_bill(
    payments: DataFrame, targets: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Match each payment to the bill for the month it was paid; bill columns are null if none."""
    with_period = payments.drop(*BILL_COLUMNS).withColumn(
        "period", to_period("paid_on")
    )
    matched = salted_join(
        with_period,
        targets,
        ["account_no"],
        "payment_id",
        "left",
        hot_keys,
        PERIOD_MATCH_CONDITION,
    )
    return matched.withColumn("period", expr("if(unit_id IS NULL, NULL, period)")).drop(
        "periods"
    )


def credit_to_bills(account_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Join totals per account and period to their targets to produce receipts.

    A hash as the leading join key avoids a slow sort on long account numbers with a common prefix.
    """
    totals, targets = (
        df.withColumn("account_hash", xxhash64("account_no"))
        for df in (account_totals, targets)
    )
    matched = totals.join(targets, ["account_hash", "account_no"]).filter(
        PERIOD_MATCH_CONDITION
    )
    return matched.drop("account_hash", "account_no", "periods")


def get_stored_receipts(
    payments: DataFrame, aggregator: PaymentAggregator = monthly_totals
) -> DataFrame:
    """Aggregate payments that are already matched to a bill into receipts."""
    return aggregator(payments.filter("unit_id IS NOT NULL"), "unit_id")
