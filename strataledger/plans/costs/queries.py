"""Queries for building cost accounting and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from strataledger.operators import cost_analysis
from strataledger.operators.costs import build_invoiced_cost_lines
from strataledger.plans.books import RawBooks, open_books
from strataledger.sources import feeds, tables


def rollup_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum ordinary and extraordinary costs per building and billing period."""
    return open_books(spark, folder).periods.drop(*tables.LINEAGE_COLUMNS)


def number_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gapless sequential invoice numbers across all ordinary cost lines."""
    lines = build_invoiced_cost_lines(RawBooks(spark, folder).reports)
    return lines.select("building_id", "period", "slot", "invoice_no", "amount")


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Sum costs by building, year and cost type, including all subtotals."""
    books = open_books(spark, folder)
    return cost_analysis.cost_breakdown(books.cost_lines, books.postings)


def supplier_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Rank supplier companies by annual spend across all buildings."""
    books = open_books(spark, folder)
    return cost_analysis.rank_supplier_spend(books.supplied_cost_lines, books.postings)


def cost_per_m2_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each building's monthly ordinary cost per square metre against all others."""
    books = open_books(spark, folder)
    return cost_analysis.cost_per_m2_benchmark(books.opened_periods, books.buildings)


def cost_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cost lines that exceed twice the building's recent baseline for the same item."""
    return cost_analysis.cost_spikes(open_books(spark, folder).cost_lines)


def cost_inflation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained price index per cost slot from buildings reporting consecutive months."""
    return cost_analysis.compute_inflation_index(open_books(spark, folder).cost_lines)


def instalment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report posted, duplicate, skipped and remaining instalments per extraordinary project."""
    return cost_analysis.compute_instalment_progress(open_books(spark, folder).postings)
