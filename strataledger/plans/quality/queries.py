"""Checks for data quality issues that imports and billing would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataledger.operators import book_checks, corrections, quality, typos
from strataledger.operators.matching import filter_periods_with_run
from strataledger.plans.books import RawBooks, open_books
from strataledger.sources import feeds

# Feeds that reference buildings by name.
_FEEDS_WITH_BUILDING_NAME = (
    feeds.UNIT_FILE,
    feeds.ACCOUNT_FILE,
    feeds.COST_FILE,
    feeds.SUPPLIER_SHEET,
    feeds.EXTRA_COSTS,
)


def profile_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every text column of the raw files before loading them."""
    books = RawBooks(spark, folder)
    return quality.profile_text_columns(
        {feed.name: books.raw(feed) for feed in feeds.TEXT_FEEDS}
    )


def suggest_building_names(spark: SparkSession, folder: str) -> DataFrame:
    """List unmatched building names with the most likely match for each."""
    books = RawBooks(spark, folder)
    return typos.suggest_buildings(
        map(books.raw, _FEEDS_WITH_BUILDING_NAME), books.buildings
    )


def doubtful_cost_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """List cost amounts that the import drops or may understate by a factor of 1,000."""
    return quality.find_suspect_amounts(RawBooks(spark, folder).screened_costs)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """List changed values that imports ignore because an earlier line has the same key."""
    books = RawBooks(spark, folder)
    books.keep("buildings")
    return corrections.ignored_corrections(
        books.screened_buildings,
        books.screened_units,
        books.screened_residents,
        books.screened_payments,
        books.screened_costs,
    )


def building_share_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each building's units against its declared count and area, and audit shares."""
    books = open_books(spark, folder)
    return quality.audit_shares(books.buildings, books.bare_units)


def allocation_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unallocated costs and rounding residual for each period."""
    books = open_books(spark, folder)
    return quality.compute_allocation_residual(
        filter_periods_with_run(books.periods, books.runs), books.bare_units
    )


def billing_obstacles(spark: SparkSession, folder: str) -> DataFrame:
    """List issues to fix before a billing run: units missing a share, account, owner or email."""
    books = open_books(spark, folder)
    books.keep("units", "persons")
    return book_checks.billing_obstacles(
        books.buildings, books.units, books.links, books.persons
    )


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """List accounts shared by multiple units and how much each inflates reported income."""
    books = open_books(spark, folder)
    return book_checks.find_shared_accounts(
        books.payments, books.units, books.opened_periods
    )


def income_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each building's statement income with the payments applied to its bills."""
    books = open_books(spark, folder)
    books.keep("units", "periods", "payments")
    return book_checks.income_reconciliation(
        books.periods, books.payments, books.units, books.receipts()
    )
