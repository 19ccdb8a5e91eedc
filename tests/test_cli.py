"""Tests for running the library's jobs and queries from the CLI."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from strataledger import cli
from strataledger.sources.tables import UNITS
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_saves_query_result(spark, office_tables, tmp_path):
    cli.main(
        [
            "query",
            "split_unit_annexes",
            office_tables,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "parking", 1, 12, 50)
    ]


def test_invalid_month_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["job", "bill_month", str(tmp_path), "mar.", "2025"])
    assert exc_info.value.code == 1 and "not a month" in capsys.readouterr().err


def test_superseded_directory_is_listed_but_not_deleted(unbilled, capsys):
    (superseded_dir,) = Path(unbilled.folder.path, "units").iterdir()
    unbilled.replace(UNITS, unbilled.read(UNITS))
    cli.main(["job", "list_superseded_folders", unbilled.folder.path])
    assert capsys.readouterr().out.split() == [str(superseded_dir)]
    assert superseded_dir.exists()
