"""Current and historical bank account assignments for units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lag, lead, lit, row_number

from strataledger.functions.text import account_number, code, normalize_name
from strataledger.operators.buildings import with_building
from strataledger.operators.keyed import last_per_key, skew_aware_join
from strataledger.operators.screening import (
    FILE_ORDER,
    invalid_lines,
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

# Account lines join to units by location because the unit number in the file is unreliable.
LOCATION_KEY = ("building_id", "floor_code", "door")


def validate_accounts(account_file: DataFrame, buildings: DataFrame) -> DataFrame:
    """Parse and validate the account file. Each line needs a valid account and a known building."""
    lines = parse_lines(
        account_file,
        name_key=normalize_name("building_name"),
        floor_code=code("floor_code"),
        door=code("door"),
        account_no=account_number("account_no"),
    )
    return with_reject_reason(
        with_building(lines, buildings).drop("name_key", "building_active"),
        bad_account="account_no IS NULL",
        unknown_building="building_id IS NULL",
    )


def get_rejected_accounts(validated: DataFrame, units: DataFrame) -> DataFrame:
    """Return the lines that are invalid or match no unit, with their reject reason."""
    locations = units.select(*LOCATION_KEY, lit(True).alias("has_unit")).distinct()
    reason = expr(
        "coalesce(reason, CASE WHEN has_unit IS NULL THEN 'unknown_unit' END)"
    )
    return invalid_lines(
        skew_aware_join(validated, locations, LOCATION_KEY, "left").withColumn(
            "reason", reason
        )
    )


def with_latest_account(units: DataFrame, validated: DataFrame) -> DataFrame:
    """Add ``account_no``, ``received_at`` and ``line_no`` from each unit's latest valid line.

    Unmatched units get nulls. Lines are deduplicated by location first to avoid join fan-out.
    """
    latest = last_per_key(filter_valid_lines(validated), LOCATION_KEY, FILE_ORDER)
    return skew_aware_join(units.drop("account_no"), latest, LOCATION_KEY, "left")


def count_applied_lines(units: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the valid lines per unit as ``rows_applied``, omitting units with none."""
    counts = (
        filter_valid_lines(validated)
        .groupBy(*LOCATION_KEY)
        .agg(count("*").alias("rows_applied"))
    )
    return skew_aware_join(units, counts, LOCATION_KEY).select(
        "unit_id", "rows_applied"
    )


def get_account_holders(units: DataFrame) -> DataFrame:
    """Return each assigned account's lowest ``unit_id`` and whether any of its units is active."""
    by_account = units.filter("account_no IS NOT NULL").groupBy("account_no")
    return by_account.agg(
        F.min("unit_id").alias("unit_id"), bool_or("active").alias("active")
    )


def filter_unmatched_accounts(df: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the rows whose ``account_no`` matches no unit."""
    return skew_aware_join(
        df, get_account_holders(units).select("account_no"), ["account_no"], "left_anti"
    )


def build_account_history(units: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Build each unit's SCD Type 2 account history, with version numbers and validity intervals.

    Lines are deduplicated by location and delivery first, so duplicates do not inflate the windows.
    """
    deduplicated = last_per_key(
        valid_lines, [*LOCATION_KEY, "received_at"], ["line_no"]
    )
    history_window = Window.partitionBy(*LOCATION_KEY).orderBy("received_at")
    changes = deduplicated.withColumn(
        "before", lag("account_no").over(history_window)
    ).filter("account_no IS DISTINCT FROM before")
    versions = changes.select(
        *LOCATION_KEY,
        row_number().over(history_window).alias("version"),
        "account_no",
        col("received_at").alias("valid_from"),
        lead("received_at").over(history_window).alias("valid_to"),
    )
    return skew_aware_join(
        units.select("unit_id", *LOCATION_KEY), versions, LOCATION_KEY
    ).drop(*LOCATION_KEY)
