"""Extraordinary costs: one posting per project instalment, applied to periods that are already open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strataledger.functions.dates import parse_period_columns
from strataledger.functions.numbers import to_money
from strataledger.functions.text import clean, normalize_name
from strataledger.operators.buildings import with_building
from strataledger.operators.costs import BUILDING_PERIOD_KEY
from strataledger.operators.keyed import skew_aware_join
from strataledger.operators.ordered import with_running_totals
from strataledger.operators.screening import (
    invalid_lines,
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

# Invoice numbers for extraordinary costs start at INVOICE_BASE + 1.
INVOICE_BASE = 6000


def validate_postings(extra_costs: DataFrame, buildings: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate postings. Each needs an ID, amount, building and period."""
    passthrough_cols = ("posting_id", "instalment_no", "instalment_count", "amount")
    postings = parse_lines(
        extra_costs.distinct(),
        name_key=normalize_name("building_name"),
        period=parse_period_columns(),
        **{name: clean(name) for name in ("cost_type", "company", "description")},
        **{name: col(name) for name in passthrough_cols},
    )
    return with_reject_reason(
        with_building(postings, buildings).drop("name_key", "building_active"),
        bad_id="posting_id IS NULL",
        bad_amount="amount IS NULL",
        unknown_building="building_id IS NULL",
        bad_period="period IS NULL",
    )


def accept_postings(validated: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep the valid postings whose period is already open. Postings never open a period."""
    open_periods = periods.select(*BUILDING_PERIOD_KEY)
    return skew_aware_join(
        filter_valid_lines(validated), open_periods, BUILDING_PERIOD_KEY, "left_semi"
    )


def get_rejected_postings(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the raw fields and reject reason of the postings that are not in ``accepted``."""
    rejected = validated.join(accepted.select("posting_id"), "posting_id", "left_anti")
    return invalid_lines(rejected.fillna("unopened_period", "reason"))


def with_invoice_numbers(
    postings: DataFrame, last_invoice_no: Column | int = INVOICE_BASE
) -> DataFrame:
    """Add a gapless ``invoice_no`` sequence in ``posting_id`` order."""
    numbered = with_running_totals(postings, [], ["posting_id"], invoice_no=lit(1))
    return numbered.withColumn("invoice_no", col("invoice_no") + last_invoice_no)


def with_extra_costs(periods: DataFrame, postings: DataFrame) -> DataFrame:
    """Recompute each period's ``extra`` and ``total`` from all its postings.

    ``changed`` flags the periods whose ``extra`` differs from its previous value.
    """
    posting_totals = postings.groupBy(*BUILDING_PERIOD_KEY).agg(
        F.sum("amount").alias("posted")
    )
    extra = to_money("posted")
    total = to_money(extra + col("ordinary"))
    return periods.join(posting_totals, list(BUILDING_PERIOD_KEY), "left").withColumns(
        {"changed": extra != col("extra"), "extra": extra, "total": total}
    )
