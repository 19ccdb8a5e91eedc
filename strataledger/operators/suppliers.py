"""Supplier validation and enrichment of cost lines with the supplier's company and subtype."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    instr,
    lit,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

from strataledger.functions.text import clean, normalize_name
from strataledger.operators.buildings import with_building
from strataledger.operators.costs import NO_COMPANY, COST_SLOTS
from strataledger.operators.keyed import first_per_key
from strataledger.operators.screening import (
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)

# A supplier may be formatted as "company - detail"; the company is truncated to COMPANY_LENGTH.
DETAIL_SEPARATOR = " - "
COMPANY_LENGTH = 40
# Fallback subtype per cost type, used when the supplier has no detail part.
DEFAULT_SUBTYPES = {
    "administracion": "Honorarios",
    "limpieza": "Servicio General",
    "generales": "Varios",
}


def validate_suppliers(sheet: DataFrame, buildings: DataFrame) -> DataFrame:
    """Parse and validate the supplier sheet, requiring a cost type and a known building."""
    lines = parse_lines(
        sheet,
        name_key=normalize_name("building_name"),
        **{name: clean(name) for name in ("cost_type", "company", "description")},
    )
    return with_reject_reason(
        with_building(lines, buildings),
        missing_text="cost_type IS NULL",
        unknown_building="building_id IS NULL",
    )


def accept_suppliers(validated: DataFrame) -> DataFrame:
    """Return all valid suppliers, using the line number as ``supplier_id``."""
    return filter_valid_lines(validated).selectExpr(
        "line_no AS supplier_id", "building_id", "cost_type", "company", "description"
    )


def select_best_suppliers(suppliers: DataFrame) -> DataFrame:
    """Select one supplier per building and cost type, by substring match on the supplier's type.

    Candidates are ranked by longest type, then by company name. Substring matching runs against
    the small set of cost types, so the later join with the cost lines is a plain equi-join.
    """
    cost_types = sorted({slot.cost_type for slot in COST_SLOTS})
    candidates = (
        suppliers.withColumn("mentioned", explode(lit(cost_types)))
        .filter("contains(lower(cost_type), mentioned)")
        .selectExpr(
            "building_id",
            "mentioned AS cost_type",
            "struct(-length(cost_type), company IS NULL, company, supplier_id) AS preference",
            "struct(supplier_id, company) AS supplier",
        )
    )
    best_matches = first_per_key(
        candidates, ["building_id", "cost_type"], ["preference"]
    )
    return best_matches.drop("preference")


def enrich_cost_lines(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Set each line's ``supplier_id``, ``company`` and ``subtype`` from its best supplier match.

    Idempotent: the result does not depend on the existing values of these three columns.
    """
    raw_company = col("supplier.company")
    sep_pos = instr(raw_company, DETAIL_SEPARATOR)
    name = trim(substring_index(raw_company, DETAIL_SEPARATOR, 1))
    detail = when(
        sep_pos > 0, trim(substr(raw_company, sep_pos + len(DETAIL_SEPARATOR)))
    )
    defaults = lit(
        [DEFAULT_SUBTYPES.get(slot.cost_type, slot.subtype) for slot in COST_SLOTS]
    )
    return (
        lines.join(
            select_best_suppliers(suppliers), ["building_id", "cost_type"], "left"
        )
        .withColumns(
            {
                "supplier_id": col("supplier.supplier_id"),
                "company": substring(
                    coalesce(name, lit(NO_COMPANY)), 1, COMPANY_LENGTH
                ),
                "subtype": coalesce(detail, element_at(defaults, col("slot"))),
            }
        )
        .drop("supplier")
    )
