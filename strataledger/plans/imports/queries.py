"""Queries that compute import job results from a folder of raw feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strataledger.jobs import imports
from strataledger.jobs.loading import quarantine
from strataledger.operators.accounts import get_rejected_accounts
from strataledger.operators.fx import with_current_flag
from strataledger.operators.keyed import union_all
from strataledger.operators.screening import invalid_lines, get_rejected_lines
from strataledger.plans.books import RawBooks, open_books
from strataledger.session import run_concurrently
from strataledger.sources import feeds, tables

PAYMENT_FIELDS = ("payment_id", "paid_on", "account_no", "amount", "received_at")


def import_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Load buildings, keeping the first valid line per building number."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    imports.import_buildings(ledger, books.path(feeds.BUILDING_SHEET))
    return ledger.read(tables.BUILDINGS).drop("line_no")


def import_units(spark: SparkSession, folder: str) -> DataFrame:
    """Load each known building's units, keeping the first valid line per unit number."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.BUILDINGS: books.buildings})
    imports.import_units(ledger, books.path(feeds.UNIT_FILE))
    return ledger.read(tables.UNITS).drop("account_no")


def split_unit_annexes(spark: SparkSession, folder: str) -> DataFrame:
    """List the parking spaces and storage rooms that belong to each unit."""
    return open_books(spark, folder).annexes


def import_unit_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming bank accounts into the units, keeping the latest account per unit."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.BUILDINGS: books.buildings})
    ledger.replace(tables.UNITS, books.bare_units)
    imports.import_unit_accounts(ledger, books.path(feeds.ACCOUNT_FILE))
    return ledger.read(tables.UNITS).select("unit_id", "building_id", "account_no")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each unit's bank account history with validity intervals (SCD Type 2)."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger(
        {tables.BUILDINGS: books.buildings, tables.UNITS: books.bare_units}
    )
    imports.update_account_history(ledger, books.path(feeds.ACCOUNT_FILE))
    return ledger.read(tables.ACCOUNT_HISTORY)


def import_residents(spark: SparkSession, folder: str) -> DataFrame:
    """Load owners and tenants with cleaned text fields, deduplicated by identity number."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    imports.import_residents(ledger, books.path(feeds.RESIDENT_FILE))
    return ledger.read(tables.PERSONS)


def link_residents_units(spark: SparkSession, folder: str) -> DataFrame:
    """Link persons to units, as owners or tenants, through their bank account."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.UNITS: books.units})
    imports.import_residents(ledger, books.path(feeds.RESIDENT_FILE))
    return ledger.read(tables.LINKS)


def import_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bank files as typed payments, deduplicated by payment id."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    imports.import_payments(ledger, books.path(feeds.PAYMENT_FILE))
    return ledger.read(tables.PAYMENTS).select(*PAYMENT_FIELDS)


def import_monthly_costs(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Load the monthly cost reports, producing one cost line per positive amount."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.BUILDINGS: books.buildings})
    imports.import_monthly_costs(ledger, books.path(feeds.COST_FILE), year)
    return ledger.read(tables.COST_LINES).drop("supplier_id", "invoice_no")


def import_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the suppliers of known buildings."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger({tables.BUILDINGS: books.buildings})
    imports.import_suppliers(ledger, books.path(feeds.SUPPLIER_SHEET))
    return ledger.read(tables.SUPPLIERS)


def import_fx_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse exchange-rate service responses and flag the current rate used by reports."""
    books = RawBooks(spark, folder)
    ledger = books.scratch_ledger()
    imports.import_fx_quotes(ledger, books.path(feeds.FX_QUOTES))
    return with_current_flag(ledger.read(tables.FX_RATES))


def import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw lines that imports would reject, and list them with the reject reason."""
    books = RawBooks(spark, folder)
    rejects_by_feed = {
        feeds.BUILDING_SHEET: get_rejected_lines(
            books.screened_buildings, books.buildings
        ),
        feeds.UNIT_FILE: get_rejected_lines(
            books.screened_units, books.bare_units, "unit_id"
        ),
        feeds.ACCOUNT_FILE: get_rejected_accounts(
            books.screened_accounts, books.bare_units
        ),
        feeds.RESIDENT_FILE: invalid_lines(books.screened_residents),
        feeds.PAYMENT_FILE: get_rejected_lines(books.screened_payments, books.payments),
        feeds.COST_FILE: get_rejected_lines(books.screened_costs, books.reports),
        feeds.SUPPLIER_SHEET: invalid_lines(books.screened_suppliers),
    }
    ledger = books.scratch_ledger()
    writes = [
        partial(quarantine, ledger, feed, lines)
        for feed, lines in rejects_by_feed.items()
    ]
    with ledger.transaction():
        run_concurrently(spark, writes)
    return union_all(
        ledger.read(tables.quarantine_table(feed)).select(
            lit(feed.name).alias("source"), "line_no", "reason"
        )
        for feed in rejects_by_feed
    )
