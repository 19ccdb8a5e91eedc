"""Receivables and payment behavior queries for units and owners."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from strataledger.operators import arrears, restatement, settlement, unit_statements
from strataledger.operators.billing import BILL_KEY
from strataledger.operators.payments import daily_totals
from strataledger.plans.books import open_books, get_bills_with_status
from strataledger.session import materialize

MID_YEAR_CLOSING = datetime(2025, 7, 1, tzinfo=UTC)


def bill_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's paid and outstanding amounts, settlement date and status."""
    return get_bills_with_status(open_books(spark, folder)).select(
        *BILL_KEY, "building_id", "total", "paid", "outstanding", "settled_on", "status"
    )


def unit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build each unit's ledger of charges, interest and payments with a running balance."""
    books = open_books(spark, folder)
    return unit_statements.unit_ledger(books.bills, books.matched_payments)


def debt_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each unit's outstanding balance by the age of the underlying charges."""
    return arrears.debt_aging(open_books(spark, folder).paid_bills())


def allocate_payments_oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each payment to monthly charges, oldest charge first (FIFO)."""
    books = open_books(spark, folder)
    books.keep("units", "schedule", "payments")
    return unit_statements.allocate_oldest_first(books.bills, books.matched_payments)


def collection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collection rates and late collections per building and month."""
    return settlement.collection_rates(
        open_books(spark, folder).paid_bills(daily_totals)
    )


def arrears_streaks(
    spark: SparkSession, folder: str, min_months: int = arrears.MIN_STREAK_MONTHS
) -> DataFrame:
    """Find units in arrears for at least ``min_months`` consecutive months (three by default)."""
    return arrears.arrears_streaks(open_books(spark, folder).bills, min_months)


def arrears_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count units' month-over-month transitions between payment statuses."""
    return arrears.compute_roll_rates(get_bills_with_status(open_books(spark, folder)))


def owner_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each building's owners by current balance, counting carried-forward debt only once."""
    books = open_books(spark, folder)
    return settlement.owner_balances(books.paid_bills(), books.links)


def restate_for_late_payments(
    spark: SparkSession, folder: str, closing: datetime = MID_YEAR_CLOSING
) -> DataFrame:
    """Restate the bills affected by payments that arrived after ``closing``."""
    books = open_books(spark, folder)
    receipts_df = books.receipts(restatement.make_closing_aggregator(closing))
    return restatement.restate_bills(books.scheduled_units, receipts_df, closing)


def dropped_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Find debts and credits that are not carried forward when a building skips a billing month."""
    return arrears.dropped_balances(open_books(spark, folder).paid_bills())
