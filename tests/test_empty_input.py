"""Tests that queries handle empty input feeds without raising errors."""

from __future__ import annotations

import pytest

from strataledger.plans.catalog import QUERIES
from tests.support import collect_sorted_rows, write_landed_feeds


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_landed_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name",
    [
        "cost_breakdown",
        "forecast_building_costs",
        "ownership_groups",
        "stream_weekly_income",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


def test_profiles_empty_files(spark, empty_tables):
    profile_df = QUERIES["profile_raw_files"](spark, empty_tables)
    assert (
        collect_sorted_rows(profile_df, "row_count", "nulls", "max_length")
        == [(0, 0, None)] * 44
    )
