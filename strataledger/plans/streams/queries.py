"""Queries that stream a folder of raw feeds and return the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataledger.plans.books import RawBooks
from strataledger.plans.imports.queries import PAYMENT_FIELDS
from strataledger.sources import feeds, tables
from strataledger.streaming import commands
from strataledger.streaming import tables as live
from strataledger.streaming.accounts import get_account_state


def stream_import_payments(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bank files into the payment table, deduplicating payments."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    commands.payments(
        ledger, books.path(feeds.PAYMENT_FILE), files_per_batch=files_per_batch
    )
    return ledger.read(tables.PAYMENTS).select(*PAYMENT_FIELDS)


def stream_unit_accounts(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply account changes to the unit table as they arrive."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.BUILDINGS: books.buildings})
    ledger.replace(tables.UNITS, books.bare_units)
    commands.accounts(
        ledger, books.path(feeds.ACCOUNT_FILE), files_per_batch=files_per_batch
    )
    return get_account_state(ledger)


def stream_match_payments(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Match incoming payments to bills and maintain the amount received per bill."""
    books = RawBooks(spark, folder)
    books.keep("units", "opened_periods")
    ledger = books.scratch_ledger(
        {tables.UNITS: books.units, tables.BILLS: books.bill_keys}
    )
    source_path = books.path(feeds.PAYMENT_FILE)
    commands.payments(
        ledger, source_path, "bill_receipts", files_per_batch=files_per_batch
    )
    return ledger.read(live.BILL_RECEIPTS)


def stream_weekly_income(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain weekly and trailing four-week payment totals."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    source_path = books.path(feeds.PAYMENT_FILE)
    commands.payments(
        ledger, source_path, "weekly_income", files_per_batch=files_per_batch
    )
    return ledger.read(live.WEEKLY_INCOME)


def stream_unit_balances(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each unit's balance, recomputing interest for late-arriving payments."""
    books = RawBooks(spark, folder)
    books.keep("units", "periods", "calendar")
    ledger = books.scratch_ledger(
        {
            tables.UNITS: books.units,
            tables.PERIODS: books.periods,
            tables.CALENDAR: books.calendar,
        }
    )
    source_path = books.path(feeds.PAYMENT_FILE)
    commands.payments(
        ledger, source_path, "unit_balances", files_per_batch=files_per_batch
    )
    return ledger.read(live.UNIT_BALANCES)


def stream_payment_reversals(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Match each bank reversal to its original payment, regardless of arrival order."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    source_path = books.path(feeds.PAYMENT_FILE)
    commands.payments(ledger, source_path, "reversals", files_per_batch=files_per_batch)
    return ledger.read(live.REVERSALS)


def stream_financial_statement(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the buildings' financial statement from the cost and payment feeds."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger(
        {tables.BUILDINGS: books.buildings, tables.UNITS: books.units}
    )
    source_paths = map(
        books.path, (feeds.PAYMENT_FILE, feeds.COST_FILE, feeds.EXTRA_COSTS)
    )
    commands.statement(ledger, *source_paths, files_per_batch=files_per_batch)
    return ledger.read(tables.STATEMENT)


def stream_delivery_health(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Monitor the daily data quality of bank files and alert on days with poor quality."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    source_path = books.path(feeds.PAYMENT_FILE)
    commands.delivery_health(ledger, source_path, files_per_batch=files_per_batch)
    return ledger.read(live.DELIVERY_HEALTH)
