"""Streaming results match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from strataledger.jobs.imports import import_fx_quotes, import_payments
from strataledger.plans.books import RawBooks
from strataledger.plans.streams import queries as streams
from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger
from strataledger.streaming import commands
from strataledger.streaming import tables as live
from strataledger.streaming.payments import stream_payments
from strataledger.streaming.views import View
from tests.awkward import DELIVERY_TIMES, generate_edge_case_feeds
from tests.office import DELIVERED_AT, lines
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    write_raw_feeds,
    write_parquet,
)

ALL_VIEWS = "weekly_income,bill_receipts,unit_balances,reversals"


def write_out_of_order_files(folder: Path, feed: feeds.Feed) -> str:
    """Split a feed into three files that arrive out of order, with the latest records first."""
    rows = generate_edge_case_feeds()[feed]
    for index, timestamps in enumerate(
        (DELIVERY_TIMES[4:], DELIVERY_TIMES[:2], DELIVERY_TIMES[2:4])
    ):
        path = folder / f"{feed.name}.parquet" / f"{index}.parquet"
        write_parquet(
            path, feed, [row for row in rows if row["received_at"] in timestamps]
        )
        os.utime(path, (DELIVERED_AT.timestamp() + index,) * 2)
    return str(folder / f"{feed.name}.parquet")


def remove_last_checkpoint_commit(ledger: Ledger, stream_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the ledger commit."""
    commits_dir = Path(ledger.folder.path, "_streams", stream_name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture(scope="module")
def followed(spark, awkward_tables, tmp_path_factory) -> Ledger:
    folder = tmp_path_factory.mktemp("followed")
    books = RawBooks(spark, awkward_tables)
    ledger = Ledger(spark, str(folder / "ledger"))
    for table in (
        tables.BUILDINGS,
        tables.UNITS,
        tables.PERIODS,
        tables.CALENDAR,
        tables.BILLS,
    ):
        ledger.replace(table, getattr(books, table.name))
    sources = [
        write_out_of_order_files(folder, feed)
        for feed in (feeds.PAYMENT_FILE, feeds.COST_FILE)
    ]
    args = (*sources, books.path(feeds.EXTRA_COSTS), ALL_VIEWS)

    commands.statement(ledger, *args, files_per_batch=1)
    assert ledger.properties["merged_batches"] == {"payments_and_costs": 2}
    remove_last_checkpoint_commit(ledger, "payments_and_costs")
    commands.statement(ledger, *args, files_per_batch=1)
    return ledger


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (tables.PAYMENTS, "stream_import_payments"),
        (live.WEEKLY_INCOME, "stream_weekly_income"),
        (live.BILL_RECEIPTS, "stream_match_payments"),
        (live.UNIT_BALANCES, "stream_unit_balances"),
        (live.REVERSALS, "stream_payment_reversals"),
        (tables.STATEMENT, "stream_financial_statement"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    followed, awkward_tables, table, name
):
    expected = run_reference_query(name, awkward_tables)
    assert_same_rows(followed.read(table).select(*expected[0]), expected)


def test_earlier_cost_reports_replace_later_reports_and_cost_lines(
    ledger, awkward_tables, tmp_path
):
    books = RawBooks(ledger.spark, awkward_tables)
    for table in (tables.BUILDINGS, tables.UNITS):
        ledger.replace(table, getattr(books, table.name))
    input_feeds = feeds.PAYMENT_FILE, feeds.COST_FILE
    sources = [write_out_of_order_files(tmp_path, feed) for feed in input_feeds]
    commands.statement(
        ledger, *sources, books.path(feeds.EXTRA_COSTS), files_per_batch=1
    )
    for table, query_name in (
        (tables.STATEMENT, "stream_financial_statement"),
        (tables.PERIODS, "rollup_costs"),
        (tables.COST_LINES, "import_monthly_costs"),
    ):
        expected = run_reference_query(query_name, awkward_tables)
        assert_same_rows(ledger.read(table).select(*expected[0]), expected)


def test_stale_account_record_does_not_overwrite_newer_record(
    spark, awkward_tables, tmp_path
):
    for feed in (feeds.BUILDING_SHEET, feeds.UNIT_FILE):
        shutil.copy(f"{awkward_tables}/{feed.name}.parquet", tmp_path)
    write_out_of_order_files(tmp_path, feeds.ACCOUNT_FILE)
    result_df = streams.stream_unit_accounts(spark, str(tmp_path), files_per_batch=1)
    assert_same_rows(
        result_df, run_reference_query("stream_unit_accounts", awkward_tables)
    )


def test_daily_health_metrics_recover_after_restart(
    ledger, awkward_tables, tmp_path, caplog
):
    rows = generate_edge_case_feeds()[feeds.PAYMENT_FILE]
    source = tmp_path / "bank"
    write_parquet(source / "0.parquet", feeds.PAYMENT_FILE, rows[::2])
    commands.delivery_health(ledger, str(source))
    remove_last_checkpoint_commit(ledger, "delivery_health")
    write_parquet(source / "1.parquet", feeds.PAYMENT_FILE, rows[1::2])
    commands.delivery_health(ledger, str(source))

    expected = run_reference_query("stream_delivery_health", awkward_tables)
    assert_same_rows(ledger.read(live.DELIVERY_HEALTH), expected)
    assert "invalid bank lines" in caplog.text


def test_csv_stream_handles_failed_micro_batch_and_interleaved_import(ledger, tmp_path):
    def write_payment_file(folder_name: str, day_offset: int, *payments: tuple) -> str:
        rows = lines(
            feeds.PAYMENT_FILE, *payments, at=DELIVERED_AT + timedelta(day_offset)
        )
        return (
            write_raw_feeds(tmp_path / folder_name, {feeds.PAYMENT_FILE: rows})
            + "/payment_file"
        )

    def fail(*_) -> None:
        raise InterruptedError

    write_payment_file("bank-1", 0, ("1", "2/6/2025", "001", "10"))
    source = f"{tmp_path}/bank-*/payment_file"
    with pytest.raises(StreamingQueryException):
        stream_payments(ledger, source, [View("failing", fail, ())]).awaitTermination()
    assert ledger.is_empty(tables.PAYMENTS)

    commands.payments(ledger, source, "weekly_income")
    import_payments(
        ledger, write_payment_file("by-hand", 1, ("2", "3/6/2025", "001", "200"))
    )
    write_payment_file(
        "bank-2", -30, ("3", "4/6/2025", "001", "3000"), ("1", "2/6/2025", "001", "40")
    )
    commands.payments(ledger, source, "weekly_income")

    assert collect_sorted_rows(
        ledger.read(live.WEEKLY_INCOME), "payments", "amount"
    ) == [(3, 3240)]
    payments_df = ledger.read(tables.PAYMENTS)
    assert collect_sorted_rows(payments_df, "payment_id", "line_no") == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]


def test_micro_batch_merge_retries_on_commit_conflict(spark, ledger, office_tables):
    inserted_counts = []

    def commit_concurrent_write(*_) -> None:
        concurrent_ledger = Ledger(spark, ledger.folder.path)
        inserted_counts.append(
            import_fx_quotes(concurrent_ledger, f"{office_tables}/fx_quotes.parquet")
        )

    source = f"{office_tables}/payment_file.parquet"
    stream_payments(
        ledger, source, [View("interfering", commit_concurrent_write, ())]
    ).awaitTermination()
    assert inserted_counts == [1, 0]
    assert [
        ledger.read(table).count() for table in (tables.PAYMENTS, tables.FX_RATES)
    ] == [6, 1]


def test_unit_balances_are_initialized_before_any_file_arrives(unbilled, tmp_path):
    (tmp_path / "bank").mkdir()
    commands.payments(unbilled, str(tmp_path / "bank"), "unit_balances")
    balances_df = unbilled.read(live.UNIT_BALANCES)
    assert collect_sorted_rows(balances_df, "unit_id", "payments") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
