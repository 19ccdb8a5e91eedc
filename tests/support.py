"""Helpers for building small test inputs and comparing results with their SQL definitions."""

from __future__ import annotations

import csv
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataledger.plans.definitions import build_definition_sql
from strataledger.sources import feeds
from strataledger.sources.feeds import Feed

Feeds = Mapping[Feed, list[dict]]

ALL_FEEDS = (
    *feeds.TEXT_FEEDS,
    feeds.EXTRA_COSTS,
    feeds.BILLING_RUNS,
    feeds.HOLIDAYS,
    feeds.FX_QUOTES,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows; decimals may be given as integers or strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: (
                Decimal(value)
                if value is not None and pa.types.is_decimal(field.type)
                else value
            )
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_parquet(path: Path, feed: Feed, rows: list[dict]) -> None:
    """Write feed rows to a single Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in feed.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_landed_feeds(input_dir: Path, rows_by_feed: Feeds) -> str:
    """Write one Parquet file per feed to ``input_dir``; omitted feeds are written with no rows."""
    for feed in ALL_FEEDS:
        write_parquet(
            input_dir / f"{feed.name}.parquet", feed, rows_by_feed.get(feed, [])
        )
    return str(input_dir)


def write_raw_feeds(input_dir: Path, rows_by_feed: Feeds) -> str:
    """Write one CSV or JSON file per delivery, using ``received_at`` as its modification time."""
    for feed, rows in rows_by_feed.items():
        deliveries = defaultdict(list)
        for row in rows:
            year = row["period_year"] if feed is feeds.COST_FILE else "all"
            deliveries[row.get("received_at"), year].append(row)
        (input_dir / feed.name).mkdir(parents=True, exist_ok=True)
        for index, ((received_at, year), delivery_rows) in enumerate(
            deliveries.items()
        ):
            path = input_dir / feed.name / f"{index:03}-{year}.{feed.file_format}"
            _write_delivery(path, feed, delivery_rows)
            if received_at:
                os.utime(path, (received_at.timestamp(),) * 2)
    return str(input_dir)


def _write_delivery(path: Path, feed: Feed, rows: list[dict]) -> None:
    source_keys = {name: feed.json_keys.get(name, name) for name in feed.fields}
    records = [
        {key: row.get(name) for name, key in source_keys.items()} for row in rows
    ]
    with path.open("w", encoding=feed.code_page or "utf-8", newline="") as file:
        if feed.file_format == "csv":
            writer = csv.DictWriter(
                file, list(source_keys), delimiter=feed.options.get("sep", ",")
            )
            if feed.options["header"] == "true":
                writer.writeheader()
            writer.writerows(records)
        elif "multiLine" in feed.options:
            json.dump(records, file, default=str, indent=1)
        else:
            file.writelines(
                json.dumps(record, default=str) + "\n" for record in records
            )


def run_sql(statement: str, input_dir: str) -> list[dict]:
    """Run SQL in DuckDB against the landed feeds in ``input_dir``."""
    with duckdb.connect() as connection:
        for feed in ALL_FEEDS:
            connection.execute(
                f"CREATE VIEW {feed.name} AS FROM '{input_dir}/{feed.name}.parquet'"
            )
        return pa.table(connection.sql(statement)).to_pylist()


def run_reference_query(name: str, input_dir: str) -> list[dict]:
    """Run the SQL definition ``name`` against the feeds in ``input_dir`` and return its rows."""
    return run_sql(build_definition_sql(name), input_dir)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small float tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow().to_pylist()

    def sort_key(row: dict) -> str:
        exact_values = (value for value in row.values() if not isinstance(value, float))
        return str(
            [
                value.timestamp() if hasattr(value, "tzinfo") else value
                for value in exact_values
            ]
        )

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_items = [
            (
                name,
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                ),
            )
            for name, value in expected_row.items()
        ]
        assert (
            list(actual_row.items()) == approx_items
        ), f"{actual_row} instead of {expected_row}"
