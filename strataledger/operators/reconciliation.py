"""Reconciling bank lines and tracing payments that were not matched to a unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from strataledger.functions.dates import to_period, to_utc_date
from strataledger.functions.numbers import PAYMENT_SUM, sum_payments
from strataledger.functions.text import account_number
from strataledger.operators.accounts import (
    get_account_holders,
    filter_unmatched_accounts,
)
from strataledger.operators.keyed import join_where, salted_join
from strataledger.operators.matching import PERIOD_MATCH_CONDITION
from strataledger.session import materialize


def reconcile_payments(
    validated: DataFrame, payments: DataFrame, units: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count and sum all bank lines by month received and outcome.

    Duplicates are not detected directly: their totals are derived by subtracting the accepted
    payments from the valid lines.
    """
    received_month = to_period(to_utc_date("received_at")).alias("received_month")
    aggregations = (count("*").alias("lines"), F.sum("amount").alias("amount"))
    received = validated.groupBy(
        received_month, expr("if(reason IS NULL, 'repeat', 'rejected') AS outcome")
    ).agg(*aggregations)

    outcome_sql = """CASE
        WHEN active IS NULL THEN 'unknown_account'
        WHEN NOT active THEN 'closed_unit'
        WHEN period IS NULL THEN 'no_date'
        WHEN unit_id IS NULL THEN 'no_bill'
        ELSE 'matched' END"""
    totals = (
        payments.groupBy(
            received_month, "account_no", to_period("paid_on").alias("period")
        )
        .agg(*aggregations)
        .join(get_account_holders(units).drop("unit_id"), "account_no", "left")
    )
    reclassification_sql = (
        f"stack(2, {outcome_sql}, lines, amount, 'repeat', -lines, -amount)"
    )
    accepted = join_where(
        totals, targets, ["account_no"], PERIOD_MATCH_CONDITION, "left"
    ).selectExpr(
        "received_month", f"{reclassification_sql} AS (outcome, lines, amount)"
    )
    return (
        received.unionByName(accepted)
        .groupBy("received_month", "outcome")
        .agg(
            F.sum("lines").alias("lines"),
            expr(
                f"CAST(if(outcome = 'rejected', NULL, sum(amount)) AS {PAYMENT_SUM}) AS amount"
            ),
        )
        .filter("lines > 0")
    )


def summarize_suspense_accounts(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Summarize the payments of each account that no unit holds."""
    monthly_stats = payments.groupBy(
        "account_no", to_period("paid_on").alias("period")
    ).agg(
        count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.min("paid_on").alias("first_paid_on"),
        F.max("paid_on").alias("last_paid_on"),
    )
    return (
        filter_unmatched_accounts(monthly_stats, units)
        .groupBy("account_no")
        .agg(
            F.sum("payments").alias("payments"),
            sum_payments("amount").alias("amount"),
            F.min("first_paid_on").alias("first_paid_on"),
            F.max("last_paid_on").alias("last_paid_on"),
            count("period").alias("months"),
        )
    )


def with_listed_flag(accounts: DataFrame, account_file: DataFrame) -> DataFrame:
    """Add ``listed``: whether the account appears on any line of the account file."""
    listed = account_file.select(
        account_number("account_no").alias("account_no"), lit(True).alias("listed")
    )
    return accounts.join(listed.distinct(), "account_no", "left").fillna(
        False, "listed"
    )


def match_former_account_payments(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Match payments from accounts with no current holder to their units as of the payment date.

    Payments are first filtered to the few from such accounts. Before the range join, history is
    aggregated per validity interval and payments are deduplicated per day, so an account's rows on
    both sides are bounded by its distinct dates.
    """
    current_accounts = (
        history.filter("valid_to IS NULL").select("account_no").distinct()
    )
    date_bounds = (
        to_utc_date("valid_from").alias("since"),
        to_utc_date("valid_to").alias("until"),
    )
    intervals = materialize(
        history.filter("valid_to IS NOT NULL")
        .groupBy("account_no", *date_bounds)
        .agg(F.min("unit_id").alias("unit_id"), count("*").alias("units"))
        .join(current_accounts, "account_no", "left_anti")
    )
    payment_cols = ("payment_id", "account_no", "paid_on", "amount")
    former_accounts = intervals.select("account_no").distinct()
    candidate_payments = materialize(
        salted_join(
            payments.select(*payment_cols),
            former_accounts,
            ["account_no"],
            "payment_id",
            "left_semi",
        )
    )
    holders_by_day = (
        candidate_payments.select("account_no", "paid_on")
        .distinct()
        .join(intervals, "account_no")
        .filter("since <= paid_on AND paid_on < until")
        .groupBy("account_no", "paid_on")
        .agg(F.min("unit_id").alias("unit_id"), F.sum("units").alias("candidates"))
    )
    matched = salted_join(
        candidate_payments, holders_by_day, ["account_no", "paid_on"], "payment_id"
    )
    return matched.select(*payment_cols, "unit_id", "candidates")
