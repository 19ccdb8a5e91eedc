"""Units (billable dwellings) and their annexes: parking spaces and storage rooms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from strataledger.functions.numbers import coefficient, whole_number
from strataledger.functions.text import code, normalize_name
from strataledger.operators.buildings import with_building
from strataledger.operators.keyed import first_per_key
from strataledger.operators.screening import (
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

ANNEX_KINDS = ("parking", "storage")
# Flag value in the unit file indicating that a unit has an annex.
YES = "SI"


def validate_units(unit_file: DataFrame, buildings: DataFrame) -> DataFrame:
    """Parse and validate the unit file. Only a known building and a unit number are required."""
    lines = parse_lines(
        unit_file,
        name_key=normalize_name("building_name"),
        unit_no=whole_number("unit_no"),
        floor_code=code("floor_code"),
        door=code("door"),
        coefficient=coefficient("coefficient"),
        unit_m2=whole_number("unit_m2"),
        active=isnull("closed_on"),
        **{kind: _parse_annex_area(kind) for kind in ANNEX_KINDS},
    )
    return with_reject_reason(
        with_building(lines, buildings).drop("name_key", "building_active"),
        unknown_building="building_id IS NULL",
        bad_id="unit_no IS NULL",
    )


def _parse_annex_area(kind: str) -> Column:
    return when(code(f"has_{kind}") == YES, whole_number(f"{kind}_m2"))


def deduplicate_units(validated: DataFrame) -> DataFrame:
    """Keep the first valid line per building and unit number; ``line_no`` becomes ``unit_id``."""
    deduped = first_per_key(
        filter_valid_lines(validated), ["building_id", "unit_no"], ["line_no"]
    )
    return deduped.withColumnRenamed("line_no", "unit_id")


def explode_annexes(accepted_units: DataFrame) -> DataFrame:
    """Return one row per declared parking space or storage room with a positive area."""
    annexes = accepted_units.unpivot(
        ["unit_id", "building_id", "coefficient"], list(ANNEX_KINDS), "kind", "annex_m2"
    )
    return annexes.filter("annex_m2 > 0").select(
        "unit_id", "kind", "building_id", "annex_m2", "coefficient"
    )
