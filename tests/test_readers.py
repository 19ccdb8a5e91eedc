"""CSV and JSON feeds are read with their declared schemas and given line numbers in file order."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from strataledger.jobs import imports
from strataledger.operators.fx import with_current_flag
from strataledger.sources import feeds, tables
from strataledger.sources.readers import require_feed_path, read_feed, ingest_feed
from tests.awkward import generate_edge_case_feeds
from tests.office import DELIVERED_AT, lines
from tests.support import (
    ALL_FEEDS,
    assert_same_rows,
    collect_sorted_rows,
    write_raw_feeds,
)


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_feed_files_round_trip(spark, tmp_path, feed):
    input_rows = generate_edge_case_feeds()[feed]
    folder = write_raw_feeds(tmp_path, {feed: input_rows})
    df = read_feed(spark, feed, require_feed_path(spark, folder, feed))

    # CSV does not distinguish empty strings from nulls.
    null_value = "" if feed.file_format == "csv" else None
    expected = [
        {
            name: None if row.get(name) == null_value else row.get(name)
            for name in feed.columns
        }
        for row in input_rows
    ]
    if "line_no" in feed.stamps:
        assert collect_sorted_rows(df, "line_no") == [
            (n + 1,) for n in range(len(input_rows))
        ]
        expected = [
            {name: row[name] for name in row if name != "line_no"} for row in expected
        ]
    assert_same_rows(df.drop("line_no"), expected)


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "10")
    next_day = DELIVERED_AT + timedelta(days=1)
    later_rows = lines(
        feeds.PAYMENT_FILE, *[(n,) for n in range(901, 2001)], at=next_day
    )
    earlier_rows = lines(feeds.PAYMENT_FILE, *[(n,) for n in range(1, 901)])
    folder = write_raw_feeds(tmp_path, {feeds.PAYMENT_FILE: later_rows + earlier_rows})
    df = read_feed(session, feeds.PAYMENT_FILE, f"{folder}/payment_file")
    assert collect_sorted_rows(df, "line_no", "payment_id") == [
        (n, str(n)) for n in range(1, 2001)
    ]


def test_ingest_continues_line_numbers_for_new_files_and_reuses_existing_ones(
    ledger, tmp_path
):
    (tmp_path / "b.csv").write_text("luz,Uno,,Sur\nagua,Dos,,Sur\n")
    (tmp_path / "a.csv").write_text("gas,Tres,,Sur\n")

    def ingest_and_collect(pattern: str) -> list[tuple]:
        ingested_df = ingest_feed(ledger, feeds.SUPPLIER_SHEET, str(tmp_path / pattern))
        return collect_sorted_rows(ingested_df, "line_no", "company")

    assert ingest_and_collect("b.csv") == [(1, "Uno"), (2, "Dos")]
    assert ingest_and_collect("a.csv") == [(3, "Tres")]
    assert ingest_and_collect("*.csv") == [(1, "Uno"), (2, "Dos"), (3, "Tres")]


def test_explicit_year_overrides_year_in_cost_filename(spark, tmp_path):
    path = tmp_path / "costs-2024.json"
    path.write_text(
        '[{"Nombre del consorcio": "Sur", "Mes": "mayo", "LIMPIEZA": "1,5"}]'
    )
    for year, expected in ((None, 2024), (2025, 2025)):
        df = read_feed(spark, feeds.COST_FILE, str(path), year)
        assert collect_sorted_rows(df, "period_year", "cleaning", "water") == [
            (expected, "1,5", None)
        ]


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holidays"):
        require_feed_path(spark, str(tmp_path), feeds.HOLIDAYS)


def test_reads_all_matching_feed_files_and_rejects_mixed_formats(spark, tmp_path):
    names = ("payment_file.2024.csv", "payment_file_2025.csv", "payment_file/old/a.csv")
    (tmp_path / "payment_file" / "old").mkdir(parents=True)
    for payment_id, name in enumerate(names):
        (tmp_path / name).write_text(f"id,day,account,amount\n{payment_id},,001,5\n")
    df = read_feed(
        spark,
        feeds.PAYMENT_FILE,
        require_feed_path(spark, str(tmp_path), feeds.PAYMENT_FILE),
    )
    assert collect_sorted_rows(df, "payment_id") == [("0",), ("1",), ("2",)]

    (tmp_path / "payment_file.parquet").touch()
    with pytest.raises(ValueError, match="both"):
        require_feed_path(spark, str(tmp_path), feeds.PAYMENT_FILE)


def test_truncated_cost_file_is_quarantined_with_raw_text(spark, unbilled, tmp_path):
    # The first file is deliberately truncated to produce malformed JSON.
    valid_json = '[{"Nombre del consorcio": "Sur", "Mes": "junio"}, {"Nombre del consorcio": "Norte"}]'
    (tmp_path / "a-2025.json").write_text(valid_json[:-5])
    (tmp_path / "b-2025.json").write_text(valid_json)
    for expected in ((1, 1), (0, 0)):
        assert imports.import_monthly_costs(unbilled, f"{tmp_path}/*.json") == expected
    ((file, text, reason),) = collect_sorted_rows(
        unbilled.read(tables.corrupt_records_table(feeds.COST_FILE))
    )
    assert file.endswith("a-2025.json") and (text, reason) == (
        valid_json[:-5],
        "malformed_json",
    )
    with pytest.raises(ValueError, match="a-2025.json"):
        read_feed(spark, feeds.COST_FILE, f"{tmp_path}/*.json")


def test_truncated_quote_gets_zero_rate_or_is_quarantined_if_id_is_unparseable(
    ledger, tmp_path
):
    # The last two records are deliberately truncated to produce malformed JSON.
    template = '{"quote_id": %d, "fetched_at": "2025-06-0%dT10:00:00Z", "body": "{\\"venta\\": 1000}"}'
    json_lines = [template % (1, 1), template[:-9] % (2, 2), '{"quote_id": 3']
    (tmp_path / "quotes").write_text("\n".join(json_lines))
    assert imports.import_fx_quotes(ledger, str(tmp_path / "quotes")) == 2
    rates_df = with_current_flag(ledger.read(tables.FX_RATES))
    assert collect_sorted_rows(rates_df, "quote_id", "rate", "is_current") == [
        (1, 1000, False),
        (2, 0, True),
    ]
    assert collect_sorted_rows(
        ledger.read(tables.corrupt_records_table(feeds.FX_QUOTES)), "text"
    ) == [('{"quote_id": 3',)]


def test_non_blank_closure_marker_deactivates_building(ledger, tmp_path):
    markers = ["", " ", "2025-03-31", "31/03/2025", "sold"]
    csv_body = "".join(
        f"Consorcio {n},Name {n},Calle,1,1,{marker}\n"
        for n, marker in enumerate(markers)
    )
    (tmp_path / "sheet.csv").write_text(f"a,b,c,d,e,f\n{csv_body}")
    imports.import_buildings(ledger, str(tmp_path / "sheet.csv"))
    assert collect_sorted_rows(
        ledger.read(tables.BUILDINGS).filter("active"), "building_id"
    ) == [(0,), (1,)]


def test_reimporting_sheet_from_another_folder_adds_no_rows(unbilled, tmp_path):
    for folder, expected in (("first", 2), ("second", 0)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "sheet.csv").write_text("luz,Uno,,Sur\nluz,Uno,,Sur\n")
        assert (
            imports.import_suppliers(unbilled, str(tmp_path / folder)).stored
            == expected
        )


def test_account_file_redelivered_later_creates_new_version(unbilled, tmp_path):
    for day, account in enumerate(("007", "008", "007"), 1):
        path = tmp_path / f"2025070{day}T080000Z.csv"
        path.write_text(f"a|b|c|d|e\n{account}|Sur|1|PB|A\n")
        assert imports.import_accounts_with_history(unbilled, str(path)).stored == 1
    history_df = unbilled.read(tables.ACCOUNT_HISTORY)
    assert collect_sorted_rows(history_df, "version", "account_no") == [
        (1, "007"),
        (2, "008"),
        (3, "007"),
    ]
