"""Grouping co-owners, and detecting persons recorded under several identity numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct

from strataledger.operators.components import find_connected_components
from strataledger.operators.keyed import skew_aware_join
from strataledger.operators.residents import get_owner_links
from strataledger.session import materialize


def ownership_groups(links: DataFrame, units: DataFrame) -> DataFrame:
    """Group owners connected by co-owned units, with owner, unit and building counts per group."""
    owned_units = materialize(
        skew_aware_join(
            get_owner_links(links), units.select("unit_id", "building_id"), ["unit_id"]
        )
    )
    components = find_connected_components(owned_units, "person_id", ["unit_id"])
    grouped = skew_aware_join(
        owned_units, components, ["person_id"], "left"
    ).withColumn("group_id", coalesce("root", "person_id"))
    sizes = grouped.groupBy("group_id").agg(
        count_distinct("person_id").alias("group_owners"),
        count_distinct("unit_id").alias("group_units"),
        count_distinct("building_id").alias("group_buildings"),
    )
    owners = grouped.select("person_id", "group_id").distinct()
    return skew_aware_join(owners, sizes, ["group_id"]).select(
        "person_id", *sizes.columns
    )


def find_duplicate_clusters(persons: DataFrame) -> DataFrame:
    """Cluster persons with the same name who are connected by shared emails or phone numbers."""
    match_keys = ["first_name", "last_name", "channel", "contact"]
    persons = materialize(persons.drop("account_no"))
    contacts = persons.unpivot(
        ["person_id", "first_name", "last_name"],
        ["email", "phone"],
        "channel",
        "contact",
    )
    components = find_connected_components(contacts.dropna(), "person_id", match_keys)
    return (
        skew_aware_join(components, components.groupBy("root").count(), ["root"])
        .join(persons, "person_id")
        .selectExpr("person_id", "dni", "root AS cluster_id", "count AS cluster_size")
    )
