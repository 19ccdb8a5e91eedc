"""Tests for parsing raw values. The malformed names and email addresses are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from strataledger.functions import dates, numbers, text
from tests.support import frame

PARSER_CASES = {
    numbers.whole_number: {
        " 012 ": 12,
        "-7": -7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["9" * 19, "12,5", "1.250", "1e3", "\t1", "1\n", "٤", "", None]
        ),
    },
    numbers.coefficient: {
        "2,50": Decimal("2.50"),
        ",005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "5.": Decimal("5.00"),
        **dict.fromkeys(["999,995", "1,2,3", ".", "1e1", None]),
    },
    numbers.bank_amount: {
        "$ 1.234,56": Decimal("1234.560"),
        "1,234.56": Decimal("1.235"),
        "$-5": Decimal("-5"),
        "0" * 60 + "1," + "4" * 60: Decimal("1.444"),
        **dict.fromkeys(
            ["$", "ARS 5", "- 5", "1 000", "10.000.000.000", "1,2,3", None]
        ),
    },
    numbers.cost_amount: {
        "1.234,56": Decimal("1234.56"),
        "1,234.56": Decimal("1234.56"),
        "1234": Decimal("1234"),
        "1.234": Decimal("1.23"),
        **dict.fromkeys(["1,234,56", "1.234.567", "$5", "abc", None]),
    },
    dates.bank_date: {
        "1/2/2025 ": date(2025, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "31/12/9999": date(9999, 12, 31),
        **dict.fromkeys(
            ["29/02/2025", "0/1/2025", "1/13/2025", "1/1/1899", "1/1/25", "", None]
        ),
    },
    text.account_number: {
        " 007 ": "007",
        "1" * 22 + " ref 9": "1" * 22,
        **dict.fromkeys(["12 34", "1.2E+21", "12\n", "٤٢", " ", None]),
    },
    text.person_name: {
        " jUAN  carlos ": "Juan  Carlos",
        "MU¥OZ-D'ARCO": "Muñoz-d'arco",
        "‚mile mar¡a": "Émile María",
        " ": None,
    },
    text.email_address: {
        " Ana Paz @X.example ": "ana_paz@x.example",
        "a   b@x.example": "a__b@x.example",
        "": None,
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parses_raw_values(spark, read):
    raw_df = frame(spark, "written string", [(value,) for value in PARSER_CASES[read]])
    assert (
        dict(raw_df.select("written", read("written")).collect()) == PARSER_CASES[read]
    )


def test_weeks_start_on_sunday_and_january_first(spark):
    expected = {
        date(2025, 1, 4): 1,
        date(2025, 1, 5): 2,
        date(2023, 1, 1): 1,
        date(2028, 12, 31): 54,
    }
    dates_df = frame(spark, "day date", [(day,) for day in expected])
    assert dict(dates_df.select("day", dates.week_of_year("day")).collect()) == expected


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [datetime(year, 12, 31, 23, 59, 59, 9, UTC) for year in (1969, 2025)]
    df = frame(spark, "at timestamp", [(ts,) for ts in timestamps])
    assert [day for (day,) in df.select(dates.to_utc_date("at")).collect()] == [
        ts.date() for ts in timestamps
    ]


def test_parse_period_validates_month_and_year():
    assert dates.parse_period(" JUNIO ", 2025) == date(2025, 6, 1)
    with pytest.raises(ValueError, match="not a month"):
        dates.parse_period("jun", 2025)
    with pytest.raises(ValueError, match="year"):
        dates.parse_period("junio", 25)
