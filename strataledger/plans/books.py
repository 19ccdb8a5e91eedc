"""Source tables for reports, read from a stored ledger or derived from the raw feeds."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strataledger.functions.dates import in_date_range
from strataledger.operators import (
    accounts,
    billing,
    buildings,
    business_days,
    costs,
    extra_costs,
    fx,
    matching,
    payments,
    residents,
    suppliers,
    units,
)
from strataledger.operators.keyed import filter_by_values
from strataledger.operators.matching import PaymentAggregator
from strataledger.operators.payments import daily_totals, monthly_totals
from strataledger.operators.screening import filter_valid_lines
from strataledger.operators.settlement import with_status
from strataledger.session import run_concurrently, materialize
from strataledger.sources import feeds, tables
from strataledger.sources.files import create_temp_folder
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import require_feed_path, read_feed
from strataledger.sources.tables import Table

log = logging.getLogger(__name__)


class RawBooks:
    """Ledger tables expressed as query plans over a folder of raw feeds.

    Tables are derived lazily on first access, so a report reads only the feeds it needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._raw: dict[feeds.Feed, DataFrame] = {}
        self._kept: set[str] = set()

    def path(self, feed: feeds.Feed) -> str:
        """Return a feed's path."""
        return require_feed_path(self.spark, self.folder, feed)

    def raw(self, feed: feeds.Feed) -> DataFrame:
        """Return a feed's raw lines."""
        if feed not in self._raw:
            self._raw[feed] = read_feed(self.spark, feed, self.path(feed))
        return self._raw[feed]

    def keep(self, *names: str) -> None:
        """Checkpoint the named tables to avoid recomputing them when a plan reuses them."""

        def checkpoint(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name)))
            self._kept.add(name)

        run_concurrently(
            self.spark, [partial(checkpoint, name) for name in set(names) - self._kept]
        )

    def scratch_ledger(
        self, initial_tables: Mapping[Table, DataFrame] | None = None
    ) -> Ledger:
        """Open a temporary ledger in the shared scratch folder, seeded with the given tables."""
        return Ledger(
            self.spark, create_temp_folder(self.spark, "ledger"), initial_tables
        )

    @cached_property
    def screened_buildings(self) -> DataFrame:
        return buildings.validate_buildings(self.raw(feeds.BUILDING_SHEET))

    @cached_property
    def buildings(self) -> DataFrame:
        return buildings.deduplicate_valid_buildings(self.screened_buildings)

    @cached_property
    def screened_units(self) -> DataFrame:
        return units.validate_units(self.raw(feeds.UNIT_FILE), self.buildings)

    @cached_property
    def bare_units(self) -> DataFrame:
        """Deduplicated units before bank accounts are assigned."""
        deduped = units.deduplicate_units(self.screened_units)
        return deduped.withColumn("account_no", expr("string(NULL)"))

    @cached_property
    def screened_accounts(self) -> DataFrame:
        return accounts.validate_accounts(self.raw(feeds.ACCOUNT_FILE), self.buildings)

    @cached_property
    def units(self) -> DataFrame:
        units_with_accounts = accounts.with_latest_account(
            self.bare_units, self.screened_accounts
        )
        return units_with_accounts.select(*tables.UNITS.columns)

    @cached_property
    def annexes(self) -> DataFrame:
        return units.explode_annexes(self.bare_units)

    @cached_property
    def account_history(self) -> DataFrame:
        return accounts.build_account_history(
            self.bare_units, filter_valid_lines(self.screened_accounts)
        )

    @cached_property
    def screened_residents(self) -> DataFrame:
        return residents.validate_residents(self.raw(feeds.RESIDENT_FILE))

    @cached_property
    def persons(self) -> DataFrame:
        return residents.deduplicate_persons(self.screened_residents)

    @cached_property
    def links(self) -> DataFrame:
        return residents.link_residents(
            self.screened_residents, self.persons, self.units
        )

    @cached_property
    def screened_payments(self) -> DataFrame:
        return payments.validate_payments(self.raw(feeds.PAYMENT_FILE))

    @cached_property
    def payments(self) -> DataFrame:
        """Imported payments, before flagging or matching."""
        return matching.with_unmatched_defaults(
            payments.deduplicate_payments(self.screened_payments)
        )

    @cached_property
    def screened_suppliers(self) -> DataFrame:
        return suppliers.validate_suppliers(
            self.raw(feeds.SUPPLIER_SHEET), self.buildings
        )

    @cached_property
    def suppliers(self) -> DataFrame:
        return suppliers.accept_suppliers(self.screened_suppliers)

    @cached_property
    def screened_costs(self) -> DataFrame:
        return costs.validate_costs(self.raw(feeds.COST_FILE), self.buildings)

    @cached_property
    def reports(self) -> DataFrame:
        return costs.deduplicate_reports(self.screened_costs)

    @cached_property
    def cost_lines(self) -> DataFrame:
        return costs.cost_lines(self.reports)

    @cached_property
    def supplied_cost_lines(self) -> DataFrame:
        return suppliers.enrich_cost_lines(self.cost_lines, self.suppliers)

    @cached_property
    def opened_periods(self) -> DataFrame:
        """Billing periods before extraordinary costs are posted."""
        return costs.opened_periods(self.reports)

    @cached_property
    def screened_postings(self) -> DataFrame:
        return extra_costs.validate_postings(
            self.raw(feeds.EXTRA_COSTS), self.buildings
        )

    @cached_property
    def postings(self) -> DataFrame:
        return extra_costs.accept_postings(self.screened_postings, self.opened_periods)

    @cached_property
    def periods(self) -> DataFrame:
        postings = filter_valid_lines(self.screened_postings)
        periods_with_extras = extra_costs.with_extra_costs(
            self.opened_periods, postings
        )
        return periods_with_extras.select(*tables.PERIODS.columns)

    @cached_property
    def rates(self) -> DataFrame:
        return fx.parse_rates(self.raw(feeds.FX_QUOTES))

    @cached_property
    def runs(self) -> DataFrame:
        return business_days.parse_billing_runs(self.raw(feeds.BILLING_RUNS))

    @cached_property
    def calendar(self) -> DataFrame:
        return business_days.build_billing_calendar(self.runs, self.raw(feeds.HOLIDAYS))

    @cached_property
    def schedule(self) -> DataFrame:
        return billing.build_billing_schedule(self.periods, self.calendar)

    @cached_property
    def scheduled_units(self) -> DataFrame:
        self.keep("units", "schedule")
        return billing.scheduled_units(self.units, self.schedule)

    @cached_property
    def units_due(self) -> DataFrame:
        """Units with their billed periods, reusing the schedule if it is already checkpointed."""
        if "schedule" in self._kept:
            return self.scheduled_units
        return matching.units_due(self.units, self.opened_periods, self.runs)

    @cached_property
    def bill_keys(self) -> DataFrame:
        """The keys of all bills, derived without computing their amounts or dates."""
        return self.units_due.selectExpr(
            "unit_id", "building_id", "explode(periods) AS period"
        )

    @cached_property
    def targets(self) -> DataFrame:
        return matching.resolve_payment_targets(self.units_due)

    @cached_property
    def matched_payments(self) -> DataFrame:
        return matching.with_bill(self.payments, self.targets)

    @cached_property
    def charges(self) -> DataFrame:
        """Ordinary and extraordinary charges per bill, computed without reading payments."""
        return billing.compute_charges(self.scheduled_units)

    @cached_property
    def bills(self) -> DataFrame:
        return self.paid_bills().select(*billing.BILL_FIELDS)

    def receipts(self, aggregator: PaymentAggregator = monthly_totals) -> DataFrame:
        """Return the payment totals credited to each bill."""
        targets = matching.resolve_payment_targets(self.scheduled_units)
        return matching.credit_to_bills(
            aggregator(self.payments, "account_no"), targets
        )

    def paid_bills(self, aggregator: PaymentAggregator = monthly_totals) -> DataFrame:
        """Return bills with their receipts and outstanding balances."""
        return billing.roll_forward(self.scheduled_units, self.receipts(aggregator))

    def collections(
        self, building: int | None, start: date | None, end: date | None
    ) -> DataFrame:
        """Return all of a building's bills with daily receipts, as each depends on earlier ones."""
        return filter_by_values(self.paid_bills(daily_totals), building_id=building)


def _stored_table_property(table: Table) -> cached_property:
    def read_table(books: StoredBooks) -> DataFrame:
        if books.ledger.is_empty(table):
            log.warning(
                "The ledger's table %s is empty; has its job been run?", table.name
            )
        return books.ledger.read(table)

    return cached_property(read_table)


class StoredBooks:
    """Tables read from a stored ledger, including the bills and matches written by its jobs."""

    def __init__(self, ledger: Ledger):
        self.ledger = ledger

    buildings = _stored_table_property(tables.BUILDINGS)
    units = _stored_table_property(tables.UNITS)
    bare_units = _stored_table_property(tables.UNITS)
    annexes = _stored_table_property(tables.ANNEXES)
    account_history = _stored_table_property(tables.ACCOUNT_HISTORY)
    persons = _stored_table_property(tables.PERSONS)
    links = _stored_table_property(tables.LINKS)
    payments = _stored_table_property(tables.PAYMENTS)
    matched_payments = _stored_table_property(tables.PAYMENTS)
    cost_lines = _stored_table_property(tables.COST_LINES)
    supplied_cost_lines = _stored_table_property(tables.COST_LINES)
    postings = _stored_table_property(tables.EXTRA_LINES)
    periods = _stored_table_property(tables.PERIODS)
    opened_periods = _stored_table_property(tables.PERIODS)
    rates = _stored_table_property(tables.FX_RATES)
    runs = _stored_table_property(tables.CALENDAR)
    calendar = _stored_table_property(tables.CALENDAR)
    bills = _stored_table_property(tables.BILLS)
    charges = _stored_table_property(tables.BILLS)

    def keep(self, *names: str) -> None:
        """Do nothing, since stored tables are cheap to read again."""

    @cached_property
    def scheduled_units(self) -> DataFrame:
        schedule = billing.build_billing_schedule(self.periods, self.calendar)
        return billing.scheduled_units(self.units, schedule)

    def receipts(self, aggregator: PaymentAggregator = monthly_totals) -> DataFrame:
        """Return the payment totals credited to each bill."""
        return matching.get_stored_receipts(self.payments, aggregator)

    def paid_bills(self, aggregator: PaymentAggregator = monthly_totals) -> DataFrame:
        """Return bills with their receipts and outstanding balances."""
        return billing.with_receipts(self.bills, self.receipts(aggregator))

    def collections(
        self, building: int | None, start: date | None, end: date | None
    ) -> DataFrame:
        """Return a building's bills with daily receipts, pruning partitions to the date range."""
        first = str((start or date.min).replace(day=1))
        last = str(end or date.max)
        months = [
            name
            for name in self.ledger.partitions(tables.BILLS)
            if first <= name <= last
        ]
        bills_df, payments_df = (
            filter_by_values(self.ledger.read(table, months), building_id=building)
            for table in (tables.BILLS, tables.PAYMENTS)
        )
        receipts = matching.get_stored_receipts(
            payments_df.filter(in_date_range("paid_on", start, end)), daily_totals
        )
        return billing.with_receipts(bills_df, receipts)


Books = RawBooks | StoredBooks


def open_books(spark: SparkSession, folder: str) -> Books:
    """Open the ledger stored in ``folder``, falling back to the folder's raw feeds."""
    ledger = Ledger(spark, folder)
    return StoredBooks(ledger) if ledger.version else RawBooks(spark, folder)


def get_bills_with_status(books: Books) -> DataFrame:
    """Return bills with their daily receipts, settlement date and status."""
    return with_status(books.paid_bills(daily_totals))
