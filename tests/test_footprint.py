"""Large jobs avoid buffering or shuffling more rows than necessary."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from strataledger.models import attribution
from strataledger.operators import quality, screening
from strataledger.sources import tables
from tests.support import frame, collect_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def write_plans(spark, monkeypatch):
    """Capture each table's last write plan, disabling auto-broadcast to simulate large tables."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options):
        plans[Path(path).parent.name] = get_executed_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_payment_matching_does_not_buffer_or_sort_candidates(spark):
    period_sql = "DATE'2025-01-01'"
    amount_sql = "CAST(1000 AS decimal(18,2))"
    bills_df = spark.range(-5, 200).selectExpr(
        "id AS unit_id",
        "id + 10 AS building_id",
        f"{period_sql} AS period",
        *(f"{amount_sql} AS {name}" for name in ("total", "ordinary", "outstanding")),
        *(f"0.00 AS {name}" for name in ("extra", "paid")),
        "CAST(NULL AS array<struct<paid_on: date, amount: decimal(23,3)>>) AS days",
    )
    unmatched_df = spark.range(28).selectExpr(
        f"{period_sql} AS period",
        f"{amount_sql} AS pesos",
        f"{period_sql} + int(id) AS paid_on",
    )
    matches_df = attribution._match_payments_to_bills(
        unmatched_df.localCheckpoint(), bills_df.localCheckpoint()
    )

    assert not re.search(
        r"SortAggregate|ObjectHashAggregate|keys=\[[^\]]*unit_id",
        get_executed_plan(matches_df),
    )
    assert (
        collect_sorted_rows(matches_df, "by_amount.unit_id", "by_amount.building_id")
        == [(-5, 5)] * 28
    )


def test_payment_upsert_does_not_shuffle_unchanged_rows(spark, unbilled, write_plans):
    payment_df = unbilled.read(tables.PAYMENTS).filter("payment_id = 3")
    unbilled.upsert(
        tables.PAYMENTS, payment_df.selectExpr("* EXCEPT (known)", "true AS known")
    )

    assert "Exchange" not in write_plans["payments"].partition("FileScan")[0]
    flags = collect_sorted_rows(unbilled.read(tables.PAYMENTS), "payment_id", "known")
    assert flags == [(payment_id, payment_id == 3) for payment_id in range(1, 7)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("limit", [0, 100])
def test_bulk_rejection_avoids_shuffle_within_broadcast_limit(
    spark, write_plans, monkeypatch, limit
):
    monkeypatch.setattr(screening, "MAX_BROADCAST_REPEATS", limit)
    line_numbers = [None, -1025, -1, 0, 1, 1, 2, 2, 3, 1023, 1024, 1025, 2**62]
    raw_df = frame(spark, "line_no bigint", zip(line_numbers)).selectExpr(
        "*", "struct(line_no) AS raw"
    )
    validated_df = screening.with_reject_reason(raw_df, bad_id="line_no = 3")
    accepted_df = frame(spark, "line_no bigint", zip([-1, 1, 3, 1024]))
    rejected_df = screening.get_rejected_lines_bulk(validated_df, accepted_df)

    assert ("Exchange hashpartitioning" in get_executed_plan(rejected_df)) == (
        limit == 0
    )
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        screening.get_rejected_lines(validated_df, accepted_df)
    )


def test_profiling_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "CELLS_PER_TASK", 200)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    num_rows = 100 * num_tasks - 1
    lines_df = spark.range(num_rows).selectExpr("string(id) AS own", "' ñ' AS shared")
    profile_df = quality.profile_text_columns({"file": lines_df})

    assert re.search(
        rf"hashpartitioning\(position#\d+, value#\d+, {num_tasks}\)",
        get_executed_plan(profile_df),
    )
    assert collect_sorted_rows(profile_df) == [
        ("file", "own", num_rows, 0, 0, 0, 0, num_rows, len(str(num_rows - 1))),
        ("file", "shared", num_rows, 0, 0, num_rows, num_rows, 1, 2),
    ]


def test_stored_bills_compress_better_than_default_parquet(spark, ledger, tmp_path):
    exprs_by_type = {"date": "DATE'2025-01-01'", "bigint": "id"}
    bills_df = spark.range(50_000, numPartitions=1).selectExpr(
        *(
            f"CAST({exprs_by_type.get(dtype, 'pmod(hash(id), 10000000) / 100')} AS {dtype}) AS {name}"
            for name, dtype in tables.BILLS.columns.items()
        )
    )
    ledger.append(tables.BILLS, bills_df)
    bills_df.write.parquet(str(tmp_path / "plain"))

    (ledger_file,), (plain_file,) = (
        (tmp_path / name).rglob("*.parquet") for name in ("ledger", "plain")
    )
    assert ledger_file.stat().st_size < 0.7 * plain_file.stat().st_size
    assert (
        pq.ParquetFile(ledger_file).read()["total"]
        == pq.ParquetFile(plain_file).read()["total"]
    )
