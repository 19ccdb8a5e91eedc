"""Owners and tenants, and their links to units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from strataledger.functions.numbers import whole_number
from strataledger.functions.text import (
    account_number,
    clean,
    email_address,
    person_name,
)
from strataledger.operators.keyed import (
    first_per_key,
    skew_aware_join,
    join_many_to_many,
)
from strataledger.operators.screening import (
    FILE_ORDER,
    parse_lines,
    filter_valid_lines,
    with_reject_reason,
)
from strataledger.session import materialize

# The roles that a person can have in a unit.
OWNER, TENANT = "propietario", "inquilino"

CONTACT_NORMALIZERS = {
    "first_name": person_name,
    "last_name": person_name,
    "email": email_address,
    "phone": clean,
}


def validate_residents(resident_file: DataFrame) -> DataFrame:
    """Parse and validate the resident file. Only a parseable identity number is required."""
    lines = parse_lines(
        resident_file,
        dni=whole_number("dni"),
        account_no=account_number("account_no"),
        role=when(whole_number("is_tenant") == 1, TENANT).otherwise(OWNER),
    )
    return with_reject_reason(lines, bad_id="dni IS NULL")


def deduplicate_persons(validated: DataFrame) -> DataFrame:
    """Keep and normalize the first line per identity number; its line number is the person id."""
    first_lines = first_per_key(get_raw_contacts(validated), ["dni"], FILE_ORDER)
    normalized = normalize_contacts(first_lines)
    return normalized.selectExpr(
        "line_no AS person_id", "dni", *CONTACT_NORMALIZERS, "account_no"
    )


def get_raw_contacts(validated: DataFrame) -> DataFrame:
    """Return the valid lines with their raw name and contact fields."""
    return filter_valid_lines(
        validated.select("*", *(f"raw.{name}" for name in CONTACT_NORMALIZERS))
    )


def normalize_contacts(lines: DataFrame) -> DataFrame:
    """Clean and normalize the name and contact columns."""
    return lines.withColumns(
        {name: normalize(name) for name, normalize in CONTACT_NORMALIZERS.items()}
    )


def link_residents(
    validated: DataFrame, persons: DataFrame, units: DataFrame
) -> DataFrame:
    """Link persons to units by account, keeping the earliest received records for each role.

    A unit has one account, so the earliest records are selected per account before the join to
    units. This keeps later residents from fanning out across the units of a shared account.
    """
    candidates = (
        filter_valid_lines(validated)
        .filter("account_no IS NOT NULL")
        .groupBy("account_no", "role", "dni")
        .agg(F.min("received_at").alias("linked_at"))
    )
    earliest = candidates.groupBy("account_no", "role").agg(
        F.min("linked_at").alias("linked_at")
    )
    assignments = skew_aware_join(
        candidates, earliest, ["account_no", "role", "linked_at"]
    )
    residents = materialize(
        skew_aware_join(assignments, persons.select("dni", "person_id"), ["dni"])
    )
    links = join_many_to_many(
        residents, units.select("account_no", "unit_id"), "account_no", "person_id"
    )
    return links.select("person_id", "unit_id", "role", "linked_at")


def get_owner_links(links: DataFrame) -> DataFrame:
    """Return the ``person_id`` and ``unit_id`` of each owner link."""
    return links.filter(col("role") == OWNER).select("person_id", "unit_id")
