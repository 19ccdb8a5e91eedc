"""Ordinary costs from the monthly cost file, and the billing periods that they open."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, size, transform

from strataledger.functions.dates import parse_period_columns
from strataledger.functions.numbers import MONEY, cost_amount, to_money
from strataledger.functions.text import normalize_name
from strataledger.operators.buildings import with_building
from strataledger.operators.keyed import first_per_key
from strataledger.operators.ordered import with_running_totals
from strataledger.operators.screening import (
    FILE_ORDER,
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)


class CostSlot(NamedTuple):
    """An amount column in the cost file, with its cost type and subtype."""

    column: str
    cost_type: str
    subtype: str = ""


# Amount columns of a monthly report in slot order (1 to 7), with their cost type and subtype.
COST_SLOTS = (
    CostSlot("bank_fees", "bancario"),
    CostSlot("cleaning", "limpieza"),
    CostSlot("administration", "administracion"),
    CostSlot("insurance", "seguros"),
    CostSlot("general_costs", "generales"),
    CostSlot("water", "servicios publicos", "agua"),
    CostSlot("electricity", "servicios publicos", "luz"),
)
NO_COMPANY = "-"

BUILDING_PERIOD_KEY = ("building_id", "period")


def validate_costs(cost_file: DataFrame, buildings: DataFrame) -> DataFrame:
    """Parse and validate cost reports. Each needs an active building and a period; amounts are optional."""
    lines = parse_lines(
        cost_file,
        name_key=normalize_name("building_name"),
        period=parse_period_columns(),
    )
    return with_reject_reason(
        with_building(lines, buildings),
        unknown_building="building_id IS NULL",
        closed_building="NOT building_active",
        bad_period="period IS NULL",
    ).drop("building_active")


def deduplicate_reports(validated: DataFrame) -> DataFrame:
    """Keep the first valid report per building and period, and parse its amounts.

    ``written`` holds the raw text of the seven slots. ``lines`` holds the slots with a positive
    amount, ``line_count`` counts them and ``ordinary`` is their sum.
    """
    raw_amounts = array(*(f"raw.{slot.column}" for slot in COST_SLOTS))
    valid_reports = filter_valid_lines(validated.withColumn("written", raw_amounts))
    slots_sql = "transform(amounts, (value, index) -> struct(index + 1 AS slot, value AS amount))"
    add_line_sql = f"(so_far, line) -> CAST(so_far + line.amount AS {MONEY})"
    return (
        first_per_key(valid_reports, BUILDING_PERIOD_KEY, FILE_ORDER)
        .withColumn("amounts", transform("written", cost_amount))
        .selectExpr(
            "* EXCEPT (amounts)",
            f"filter({slots_sql}, line -> line.amount > 0) AS lines",
        )
        .selectExpr(
            "*",
            "bigint(size(lines)) AS line_count",
            f"aggregate(lines, CAST(0 AS {MONEY}), {add_line_sql}) AS ordinary",
        )
    )


def cost_lines(reports: DataFrame) -> DataFrame:
    """Explode each report into one line per positive amount."""
    return _explode_cost_lines(reports)


def build_invoiced_cost_lines(
    reports: DataFrame, last_invoice_no: Column | int = 0
) -> DataFrame:
    """Return cost lines with gapless invoice numbers assigned by building name, period and slot.

    Offsets are computed per report before exploding, which sorts as little as a seventh of the rows.
    """
    reports_with_offsets = with_running_totals(
        reports.select(*BUILDING_PERIOD_KEY, "name_key", "lines"),
        [],
        ["name_key", "period"],
        lines_so_far=size("lines"),
    ).withColumn("lines_before", expr("lines_so_far - size(lines)"))
    invoice_no = expr("lines_before + position + 1") + last_invoice_no
    return _explode_cost_lines(reports_with_offsets, invoice_no.alias("invoice_no"))


def _explode_cost_lines(reports: DataFrame, *extra_cols: Column) -> DataFrame:
    cost_types_sql = ", ".join(
        f"struct('{slot.cost_type}' AS cost_type, '{slot.subtype}' AS subtype)"
        for slot in COST_SLOTS
    )
    # A non-outer explode would make Spark parse all amounts again just to filter out empty reports.
    return (
        reports.selectExpr("*", "posexplode_outer(lines) AS (position, line)")
        .filter("position IS NOT NULL")
        .selectExpr(
            "*",
            f"array({cost_types_sql})[line.slot - 1] AS kind",
            f"'{NO_COMPANY}' AS company",
        )
        .select(
            *BUILDING_PERIOD_KEY,
            "line.slot",
            "kind.*",
            "company",
            "line.amount",
            *extra_cols,
        )
    )


def opened_periods(reports: DataFrame) -> DataFrame:
    """Return the billing period opened by each report, with extraordinary costs set to zero."""
    return reports.select(
        *BUILDING_PERIOD_KEY,
        "line_count",
        "ordinary",
        to_money(lit(0)).alias("extra"),
        col("ordinary").alias("total"),
        *FILE_ORDER,
    )


def build_empty_periods(buildings: DataFrame, period: date) -> DataFrame:
    """Create a row for ``period`` per active building, with zero costs and no source report."""
    return opened_periods(
        buildings.filter("active").selectExpr(
            "building_id",
            f"DATE'{period}' AS period",
            "0L AS line_count",
            "0.00 AS ordinary",
            *(f"NULL AS {name}" for name in FILE_ORDER),
        )
    )
