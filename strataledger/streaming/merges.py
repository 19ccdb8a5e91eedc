"""Micro-batch merges that keep the earliest record per key, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from strataledger.jobs import payment_ids
from strataledger.jobs.costs import post_extra_costs
from strataledger.jobs.loading import quarantine
from strataledger.jobs.periods import store_reports, withdraw_reports
from strataledger.operators import costs, payments
from strataledger.operators.keyed import build_key_set
from strataledger.operators.matching import with_unmatched_defaults
from strataledger.operators.screening import FILE_ORDER, invalid_lines
from strataledger.session import materialize
from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import Source, ingest_feed
from strataledger.streaming.changes import Changes


def merge_payments(ledger: Ledger, batch_df: DataFrame) -> Changes:
    """Upsert payments that have a new id or an earlier source line than the existing record."""
    validated = payments.validate_payments(
        ingest_feed(ledger, feeds.PAYMENT_FILE, batch_df)
    )
    quarantine(ledger, feeds.PAYMENT_FILE, invalid_lines(validated))
    incoming = with_unmatched_defaults(payments.deduplicate_payments(validated)).select(
        *tables.PAYMENTS.columns
    )
    if ledger.is_empty(tables.PAYMENTS):
        ledger.append(tables.PAYMENTS, incoming)
        return Changes.of_whole(ledger.read(tables.PAYMENTS))

    incoming = materialize(incoming)
    key = ["payment_id"]
    upserts = _select_rows_to_upsert(
        incoming, payment_ids.stored_among(ledger, build_key_set(incoming, key)), key
    )
    superseded_ids = upserts.filter("rival IS NOT NULL").select("rival.*")
    superseded = tables.PAYMENTS.empty(ledger.spark)
    if months := list(tables.BY_PAID_MONTH.counts(superseded_ids)):
        existing = ledger.read(tables.PAYMENTS, months)
        superseded = materialize(
            existing.join(build_key_set(superseded_ids, key), key, "left_semi")
        )
    for table in (tables.PAYMENTS, tables.PAYMENT_IDS):
        if months:
            ledger.upsert(table, superseded, removed="true")
        ledger.append(table, upserts)
    return Changes(upserts.drop("rival"), superseded)


def merge_reports(ledger: Ledger, batch_df: DataFrame, extra_costs: Source) -> Changes:
    """Open periods for new cost reports, post extra costs and return the changed periods.

    A late-arriving earlier report replaces the existing one, unless that has already been billed.
    """
    raw = ingest_feed(ledger, feeds.COST_FILE, batch_df)
    validated = costs.validate_costs(raw, ledger.read(tables.BUILDINGS))
    quarantine(ledger, feeds.COST_FILE, invalid_lines(validated))
    reports = materialize(costs.deduplicate_reports(validated))
    key = list(costs.BUILDING_PERIOD_KEY)
    is_initial_load = ledger.is_empty(tables.PERIODS)
    before = ledger.read(tables.PERIODS)
    revision = ledger.revision(tables.PERIODS)

    if months := list(tables.BY_PERIOD.counts(reports)):
        billed = ledger.read(tables.BILLS, months).select(*key).distinct()
        unbilled = reports.join(billed, key, "left_anti")
        upserts = _select_rows_to_upsert(
            unbilled, ledger.read(tables.PERIODS, months), key
        )
        withdraw_reports(ledger, upserts.filter("rival IS NOT NULL"))
        store_reports(ledger, upserts)
        post_extra_costs(ledger, extra_costs)
    after = ledger.read(tables.PERIODS)
    if is_initial_load:
        return Changes.of_whole(after)
    is_unchanged = ledger.revision(tables.PERIODS) == revision
    changed = after.limit(0) if is_unchanged else after.subtract(before)
    return Changes(changed, after.limit(0))


def _select_rows_to_upsert(
    incoming: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Keep incoming rows whose existing match (``rival``) is missing, later or has no line_no."""
    existing_by_key = existing.select(*key, struct("*").alias("rival"))
    is_earlier = struct(*FILE_ORDER) < struct(*(f"rival.{name}" for name in FILE_ORDER))
    should_upsert = isnull("rival.line_no") | is_earlier
    return materialize(
        incoming.join(existing_by_key, key, "left").filter(should_upsert)
    )
