"""Load raw feeds into the ledger. Invalid lines are quarantined and never fail a load.

A ``source`` is a file path, a directory path, or a DataFrame already read from one.
"""

from __future__ import annotations

from pyspark.sql.functions import col, isnull, lit, struct

from strataledger.functions.numbers import whole_number
from strataledger.jobs import payment_ids
from strataledger.jobs.loading import LoadReport, finish_load
from strataledger.jobs.periods import store_reports
from strataledger.operators import (
    accounts,
    buildings,
    costs,
    fx,
    payments,
    residents,
    suppliers,
    units,
)
from strataledger.operators.keyed import build_key_set, last_per_key
from strataledger.operators.matching import with_unmatched_defaults
from strataledger.operators.screening import (
    FILE_ORDER,
    invalid_lines,
    get_rejected_lines_bulk,
    get_rejected_lines,
    filter_valid_lines,
)
from strataledger.session import materialize
from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import Source, ingest_feed


def import_buildings(ledger: Ledger, source: Source) -> LoadReport:
    """Load buildings from the CSV export, leaving existing buildings unchanged."""
    with ledger.transaction():
        validated = buildings.validate_buildings(
            ingest_feed(ledger, feeds.BUILDING_SHEET, source)
        )
        n_inserted = ledger.insert_absent(
            tables.BUILDINGS, buildings.deduplicate_valid_buildings(validated)
        )
        rejected = get_rejected_lines(validated, ledger.read(tables.BUILDINGS))
        return finish_load(ledger, feeds.BUILDING_SHEET, n_inserted, rejected)


def import_units(ledger: Ledger, source: Source) -> LoadReport:
    """Load new units from the tab-separated file, with their parking spaces and storage rooms."""
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.UNIT_FILE, source)
        validated = units.validate_units(raw, ledger.read(tables.BUILDINGS))
        existing = ledger.read(tables.UNITS)
        new_units = materialize(
            units.deduplicate_units(validated).join(
                existing, ["building_id", "unit_no"], "left_anti"
            )
        )
        n_inserted = ledger.append(
            tables.UNITS, new_units.withColumn("account_no", lit(None))
        )
        ledger.append(tables.ANNEXES, units.explode_annexes(new_units))
        rejected = get_rejected_lines(validated, ledger.read(tables.UNITS), "unit_id")
        return finish_load(ledger, feeds.UNIT_FILE, n_inserted, rejected)


def import_unit_accounts(ledger: Ledger, source: Source) -> LoadReport:
    """Merge account files into the units table, updating only changed account numbers.

    Lines older than a unit's high-water mark (its last applied line) are ignored, so files can be
    merged in any order.
    """
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.ACCOUNT_FILE, source)
        validated = accounts.validate_accounts(raw, ledger.read(tables.BUILDINGS))
        existing_units = ledger.read(tables.UNITS)
        high_water_marks = ledger.read(tables.ACCOUNT_MARKS).select(
            "unit_id", struct(*FILE_ORDER).alias("followed")
        )
        with_previous_account = existing_units.withColumn("held", col("account_no"))
        updates = materialize(
            accounts.with_latest_account(with_previous_account, validated)
            .filter("account_no IS NOT NULL")
            .join(high_water_marks, "unit_id", "left")
            .filter(isnull("followed") | (struct(*FILE_ORDER) > col("followed")))
        )
        ledger.upsert(tables.ACCOUNT_MARKS, updates)
        n_updated = ledger.upsert(
            tables.UNITS, updates.filter("account_no IS DISTINCT FROM held")
        )
        rejected = accounts.get_rejected_accounts(validated, existing_units)
        return finish_load(ledger, feeds.ACCOUNT_FILE, n_updated, rejected)


def import_accounts_with_history(ledger: Ledger, source: Source) -> LoadReport:
    """Merge account files into the units table and update the account history."""
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.ACCOUNT_FILE, source)
        report = import_unit_accounts(ledger, raw)
        update_account_history(ledger, raw)
        return report


def import_residents(ledger: Ledger, source: Source) -> LoadReport:
    """Load new persons and their unit links, leaving existing role assignments unchanged."""
    with ledger.transaction():
        validated = residents.validate_residents(
            ingest_feed(ledger, feeds.RESIDENT_FILE, source)
        )
        n_inserted = ledger.insert_absent(
            tables.PERSONS, residents.deduplicate_persons(validated), ["dni"]
        )
        links = residents.link_residents(
            validated, ledger.read(tables.PERSONS), ledger.read(tables.UNITS)
        )
        ledger.insert_absent(tables.LINKS, links, ["unit_id", "role"])
        return finish_load(
            ledger, feeds.RESIDENT_FILE, n_inserted, invalid_lines(validated)
        )


def import_payments(ledger: Ledger, source: Source) -> LoadReport:
    """Load bank files, inserting payments with new ids as unflagged and unmatched."""
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.PAYMENT_FILE, source)
        validated = payments.validate_payments(raw)
        accepted = with_unmatched_defaults(payments.deduplicate_payments(validated))
        if ledger.is_empty(tables.PAYMENTS):
            n_inserted = ledger.append(tables.PAYMENTS, accepted)
            loaded_lines = ledger.read(tables.PAYMENTS)
        else:
            ids = build_key_set(
                raw.withColumn("payment_id", whole_number("payment_id")), ["payment_id"]
            )
            existing = payment_ids.stored_among(ledger, ids)
            new_payments = materialize(
                accepted.join(existing, "payment_id", "left_anti")
            )
            n_inserted = ledger.append(tables.PAYMENTS, new_payments)
            ledger.append(tables.PAYMENT_IDS, new_payments)
            loaded_lines = existing.select("line_no").union(
                new_payments.select("line_no")
            )
        rejected = get_rejected_lines_bulk(validated, loaded_lines)
        return finish_load(ledger, feeds.PAYMENT_FILE, n_inserted, rejected)


def import_monthly_costs(
    ledger: Ledger, source: Source, year: int | None = None
) -> LoadReport:
    """Load the monthly cost JSON, opening new periods and inserting their numbered cost lines.

    The files have no year field, so it comes from ``year`` or, by default, each file's path.
    Existing periods are left unchanged, and invoice numbers continue from the last one stored.
    """
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.COST_FILE, source, year)
        validated = costs.validate_costs(raw, ledger.read(tables.BUILDINGS))
        existing = ledger.read(tables.PERIODS)
        new_reports = materialize(
            costs.deduplicate_reports(validated).join(
                existing, list(costs.BUILDING_PERIOD_KEY), "left_anti"
            )
        )
        n_opened = store_reports(ledger, new_reports)
        rejected = get_rejected_lines(
            validated, existing.select("line_no").union(new_reports.select("line_no"))
        )
        return finish_load(ledger, feeds.COST_FILE, n_opened, rejected)


def import_suppliers(ledger: Ledger, source: Source) -> LoadReport:
    """Load each building's suppliers from the headerless CSV export."""
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.SUPPLIER_SHEET, source)
        validated = suppliers.validate_suppliers(raw, ledger.read(tables.BUILDINGS))
        n_inserted = ledger.insert_absent(
            tables.SUPPLIERS, suppliers.accept_suppliers(validated)
        )
        return finish_load(
            ledger, feeds.SUPPLIER_SHEET, n_inserted, invalid_lines(validated)
        )


def import_fx_quotes(ledger: Ledger, source: Source) -> int:
    """Load rates from new exchange-rate service responses; invalid ones are stored as 0.00."""
    with ledger.transaction():
        rates = fx.parse_rates(ingest_feed(ledger, feeds.FX_QUOTES, source))
        return ledger.insert_absent(
            tables.FX_RATES, last_per_key(rates, ["quote_id"], ["rate"])
        )


def update_account_history(ledger: Ledger, source: Source) -> int:
    """Merge account files, in any order, into the account history and return its row count."""
    with ledger.transaction():
        raw = ingest_feed(ledger, feeds.ACCOUNT_FILE, source)
        validated = accounts.validate_accounts(raw, ledger.read(tables.BUILDINGS))
        ledger.insert_absent(tables.ACCOUNT_LINES, filter_valid_lines(validated))
        revisions = [
            ledger.revision(table) for table in (tables.ACCOUNT_LINES, tables.UNITS)
        ]
        if ledger.properties.get("account_history") == revisions:
            return ledger.read(tables.ACCOUNT_HISTORY).count()
        ledger.properties["account_history"] = revisions
        lines = ledger.read(tables.ACCOUNT_LINES)
        history = accounts.build_account_history(ledger.read(tables.UNITS), lines)
        return ledger.replace(tables.ACCOUNT_HISTORY, history)
