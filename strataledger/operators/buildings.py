"""Building validation and the name lookup that resolves building references in other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lower, regexp_replace

from strataledger.functions.numbers import whole_number
from strataledger.functions.text import clean
from strataledger.operators.keyed import first_per_key, skew_aware_join
from strataledger.operators.screening import (
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

# Lowercase prefix that precedes the ID in a building label.
LABEL_PREFIX = "consorcio "


def validate_buildings(sheet: DataFrame) -> DataFrame:
    """Parse and validate the building sheet. ID, name, address, unit count and area are required."""
    id_text = regexp_replace(lower("building_label"), f"^ *{LABEL_PREFIX}", "")
    lines = parse_lines(
        sheet,
        building_id=whole_number(id_text),
        building_name=clean("building_name"),
        address=clean("address"),
        unit_count=whole_number("unit_count"),
        total_m2=whole_number("total_m2"),
        active=isnull("closed_on"),
    )
    return with_reject_reason(
        lines,
        bad_id="building_id IS NULL",
        missing_text="building_name IS NULL OR address IS NULL",
        bad_count="(unit_count > 0 AND total_m2 > 0) IS NOT TRUE",
    )


def deduplicate_valid_buildings(validated: DataFrame) -> DataFrame:
    """Keep the first valid line for each ``building_id``."""
    return first_per_key(filter_valid_lines(validated), ["building_id"], ["line_no"])


def build_building_lookup(buildings: DataFrame) -> DataFrame:
    """Map each lowercase name to a building, resolving duplicate names to the lowest ID."""
    return buildings.groupBy(expr("lower(building_name) AS name_key")).agg(
        expr("min(building_id) AS building_id"),
        expr("min_by(active, building_id) AS building_active"),
    )


def with_building(lines: DataFrame, buildings: DataFrame) -> DataFrame:
    """Look up ``building_id`` and ``building_active`` by ``name_key``; unknown names get nulls."""
    return skew_aware_join(
        lines, build_building_lookup(buildings), ["name_key"], "left"
    )
