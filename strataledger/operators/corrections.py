"""Corrections dropped on import because deduplication keeps the first line for each key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from strataledger.functions.numbers import cost_amount
from strataledger.operators.costs import BUILDING_PERIOD_KEY, COST_SLOTS
from strataledger.operators.keyed import (
    with_optimizer_barrier,
    skew_aware_join,
    union_all,
)
from strataledger.operators.residents import (
    CONTACT_NORMALIZERS,
    get_raw_contacts,
    normalize_contacts,
)
from strataledger.operators.screening import FILE_ORDER, filter_valid_lines
from strataledger.sources import feeds


def ignored_corrections(
    buildings: DataFrame,
    units: DataFrame,
    residents: DataFrame,
    payments: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Return field-level differences between validated duplicates and the line kept for each key."""
    amount_cols = [slot.column for slot in COST_SLOTS]
    parsed_costs = costs.select(
        "*",
        with_optimizer_barrier(
            *(cost_amount(f"raw.{name}").alias(name) for name in amount_cols)
        ),
    )
    positive_costs = parsed_costs.withColumns(
        {name: when(col(name) > 0, col(name)) for name in amount_cols}
    )
    diffs_by_feed = {
        feeds.BUILDING_SHEET: _find_field_differences(
            filter_valid_lines(buildings),
            ["building_id"],
            ["building_name", "address", "unit_count", "total_m2", "active"],
        ),
        feeds.UNIT_FILE: _find_field_differences(
            filter_valid_lines(units),
            ["building_id", "unit_no"],
            ["floor_code", "door", "coefficient", "unit_m2", "active"],
        ),
        feeds.RESIDENT_FILE: _find_field_differences(
            normalize_contacts(get_raw_contacts(residents)),
            ["dni"],
            CONTACT_NORMALIZERS,
        ),
        feeds.PAYMENT_FILE: _find_field_differences(
            filter_valid_lines(payments),
            ["payment_id"],
            ["paid_on", "account_no", "amount"],
        ),
        feeds.COST_FILE: _find_field_differences(
            filter_valid_lines(positive_costs), BUILDING_PERIOD_KEY, amount_cols
        ),
    }
    return union_all(
        diffs.select(lit(feed.name).alias("source"), "*")
        for feed, diffs in diffs_by_feed.items()
    )


def _find_field_differences(
    lines: DataFrame, key_cols: Sequence[str], fields: Collection[str]
) -> DataFrame:
    order_cols = [name for name in FILE_ORDER if name in lines.columns]
    first_lines = lines.groupBy(*key_cols).agg(
        F.min(struct(*order_cols, *fields)).alias("kept"), count("*").alias("copies")
    )
    stack_args = ", ".join(
        f"'{name}', string(kept.{name}), string({name})" for name in fields
    )
    return (
        skew_aware_join(lines, first_lines.filter("copies > 1"), key_cols)
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (field, kept_value, ignored_value)",
        )
        .filter("kept_value IS DISTINCT FROM ignored_value")
        .withColumn("kept_line_no", col("kept.line_no"))
        .select("line_no", "field", "kept_line_no", "kept_value", "ignored_value")
    )
