"""Validation, deduplication and monthly aggregation of payments from bank files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from strataledger.functions.dates import bank_date, to_period
from strataledger.functions.numbers import bank_amount, sum_payments, whole_number
from strataledger.functions.text import account_number
from strataledger.operators.keyed import first_per_key
from strataledger.operators.screening import (
    FILE_ORDER,
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

# A line is late if it is received more than this many days after the payment date.
LATE_AFTER_DAYS = 3


def validate_payments(payment_file: DataFrame) -> DataFrame:
    """Parse and validate bank lines. Id, account and amount are required; the date is optional."""
    lines = parse_lines(
        payment_file,
        payment_id=whole_number("payment_id"),
        account_no=account_number("account_no"),
        amount=bank_amount("amount"),
    )
    return with_reject_reason(
        lines.withColumn("paid_on", bank_date("raw.paid_on")),
        bad_id="payment_id IS NULL",
        bad_account="account_no IS NULL",
        bad_amount="amount IS NULL",
    )


def deduplicate_payments(validated: DataFrame) -> DataFrame:
    """Keep the first valid line for each payment id, even if later lines differ."""
    return first_per_key(filter_valid_lines(validated), ["payment_id"], FILE_ORDER)


def filter_dated_payments(payments: DataFrame) -> DataFrame:
    """Keep the payments that have a date, and add the ``period`` in which they were paid."""
    return payments.filter("paid_on IS NOT NULL").withColumn(
        "period", to_period("paid_on")
    )


def monthly_totals(payments: DataFrame, payer: str) -> DataFrame:
    """Count and sum payments by ``payer`` (an account or unit column) and period.

    This pre-aggregation removes the skew from a collection agent's account: its rows are reduced
    to one per month before they are shuffled or joined.
    """
    by_month = filter_dated_payments(payments).groupBy(payer, "period")
    return by_month.agg(
        count("*").alias("payments"), sum_payments("amount").alias("amount")
    )


def daily_totals(payments: DataFrame, payer: str) -> DataFrame:
    """Like ``monthly_totals``, plus ``days``: an array of up to 31 daily sums in date order."""
    daily_sums = (
        filter_dated_payments(payments)
        .groupBy(payer, "period", "paid_on")
        .agg(count("*").alias("payments"), sum_payments("amount").alias("amount"))
    )
    # Partition by payer alone so the downstream join reuses the shuffle. Spark sorts rows to
    # collect them, and a leading hash sorts much faster than account numbers with a common prefix.
    sort_key = xxhash64(payer, "period").alias("_sort_key")
    by_month = daily_sums.repartition(payer).groupBy(sort_key, payer, "period")
    return by_month.agg(
        F.sum("payments").alias("payments"),
        sum_payments("amount").alias("amount"),
        expr("sort_array(collect_list(struct(paid_on, amount))) AS days"),
    ).drop("_sort_key")
