"""Queries for ownership groups and duplicate resident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataledger.operators import people
from strataledger.plans.books import open_books


def ownership_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group owners connected through jointly owned units to show their combined holdings."""
    books = open_books(spark, folder)
    return people.ownership_groups(books.links, books.bare_units)


def duplicate_resident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find residents registered under multiple identity numbers."""
    return people.find_duplicate_clusters(open_books(spark, folder).persons)
