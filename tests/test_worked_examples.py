"""Test queries against hand-calculated results for the sample office dataset.

Bills from January to April, shown as total / amount paid:

    unit 1   100 / 0     205 / 40     273.25 / 500   -126.75 / 0
    unit 2   100 / 100   100 / 0      205 / 0         315.25 / 0
    unit 3    50 / 0     102.50 / 0   no bill          50 / 20
"""

from __future__ import annotations

import time
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from strataledger.plans.catalog import QUERIES
from strataledger.sources import feeds
from tests.office import lines, build_office_feeds
from tests.support import collect_sorted_rows, write_landed_feeds

JAN, FEB, MAR, APR, MAY, JUN = (date(2025, month, 1) for month in range(1, 7))
REVERSAL_FEEDS = {feeds.PAYMENT_FILE: [("9", "20/01/2025", "002", "-40")]}
DUPLICATE_ACCOUNT_FEEDS = {
    feeds.ACCOUNT_FILE: [("001", "Sur", "2", "1", "F"), ("001", "Norte", "1", "1", "B")]
}
HIGH_MAY_COST_FEEDS = {
    feeds.COST_FILE: [("Sur", "mayo", "100", "600"), ("Norte", "mayo", "300", "50")]
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on the office feeds plus any extra rows, returning sorted rows with rounded floats."""

    def normalize_number(value: object) -> object:
        return round(float(value), 6) if isinstance(value, Decimal | float) else value

    def run_query(
        name: str, extra_rows: dict | None = None, where: str = "true"
    ) -> list[tuple]:
        rows_by_feed = build_office_feeds()
        for feed, values in (extra_rows or {}).items():
            rows_by_feed[feed] += lines(feed, *values, first_line=100)
        result_df = QUERIES[name](
            spark, write_landed_feeds(tmp_path_factory.mktemp("worked"), rows_by_feed)
        )
        return [
            tuple(map(normalize_number, row))
            for row in collect_sorted_rows(result_df.filter(where))
        ]

    return run_query


def test_debt_aging_assigns_balance_to_newest_charges_first(run):
    assert run("debt_aging") == [
        (2, 1, APR, 315.25, 110.25, 205, 0, 0, 0),
        (3, 2, APR, 30, 30, 0, 0, 0, 0),
    ]


def test_unit_ledger_carries_running_balance_across_missing_month(run):
    assert run("unit_ledger", where="unit_id = 3") == [
        (3, 1, date(2025, 1, 7), "ordinary", None, 50, 50),
        (3, 2, date(2025, 2, 7), "ordinary", None, 50, 100),
        (3, 3, date(2025, 2, 7), "interest", None, 2.5, 102.5),
        (3, 4, date(2025, 4, 7), "ordinary", None, 50, 152.5),
        (3, 5, date(2025, 4, 20), "payment", 5, -20, 132.5),
    ]


def test_payments_are_allocated_fifo_with_exact_charge_boundaries(run):
    allocations = run("allocate_payments_oldest_first", REVERSAL_FEEDS)
    assert [(row[0], row[1], row[4]) for row in allocations] == [
        (1, JAN, 40),
        (2, JAN, 60),
        (2, FEB, 105),
        (2, MAR, 108.25),
        (2, APR, 100),
        (3, JAN, 60),
        (4, JAN, 40),
        (5, JAN, 20),
    ]


def test_collection_rates_do_not_offset_debt_with_overpayments(run):
    assert run("collection_rates", where="building_id = 1") == [
        (1, JAN, 2, 1, 200, 100, 0.5, 100, 0),
        (1, FEB, 2, 2, 305, 40, round(40 / 305, 6), 0, 40),
        (1, MAR, 2, 1, 478.25, 273.25, round(273.25 / 478.25, 6), 500, 0),
        (1, APR, 2, 1, 315.25, 0, 0, 0, 0),
    ]


def test_payment_reversal_extends_arrears_to_three_month_streak(run):
    assert run("arrears_streaks") == []
    assert run("arrears_streaks", REVERSAL_FEEDS) == [
        (2, FEB, 1, APR, 3, 249.1, 21.56, True)
    ]


def test_roll_rates_exclude_transitions_across_missing_month(run):
    assert run("arrears_roll_rates") == [
        (FEB, "on_time", "unpaid", 1, 100, 1),
        (FEB, "unpaid", "partial", 1, 165, 0.5),
        (FEB, "unpaid", "unpaid", 1, 102.5, 0.5),
        (MAR, "partial", "on_time", 1, -226.75, 1),
        (MAR, "unpaid", "unpaid", 1, 205, 1),
        (APR, "on_time", "nothing_due", 1, -126.75, 1),
        (APR, "unpaid", "unpaid", 1, 315.25, 1),
    ]


def test_projection_applies_transitions_and_keeps_status_when_none_observed(run):
    assert run("arrears_projection", where="months_ahead <= 2") == [
        (1, 1, MAY, 0.666667, 0.333333, 1),
        (1, 2, JUN, 0.444444, 0.222222, 1.333333),
        (2, 1, MAY, 0, 1, 0),
        (2, 2, JUN, 0, 1, 0),
    ]


def test_owner_balances_rank_by_debt_and_exclude_tenants(run):
    assert run("owner_balances") == [(1, 1, 1, 0, 126.75, 2), (1, 2, 1, 315.25, 0, 1)]


def test_missing_month_is_reported_as_dropped_balance(run):
    assert run("dropped_balances") == [(3, FEB, 2, APR, 1, 102.5)]


def test_payment_reconciliation_accounts_for_every_bank_line(run):
    extra_rows = {
        feeds.PAYMENT_FILE: [
            ("9", "15/03/2025", "003", "7"),
            ("10", "31/02/2025", "003", "8"),
        ]
    }
    assert run("reconcile_payments", extra_rows) == [
        (JUN, "matched", 5, 660),
        (JUN, "no_bill", 1, 7),
        (JUN, "no_date", 1, 8),
        (JUN, "rejected", 1, None),
        (JUN, "repeat", 1, 41),
        (JUN, "unknown_account", 1, 1234.56),
    ]


def test_usd_conversion_uses_latest_valid_quote_and_breaks_ties_by_highest_id(run):
    quotes = [
        (2, datetime(2025, 1, 5, 23, tzinfo=UTC), '{"venta": 10}'),
        (3, datetime(2025, 1, 5, 23, tzinfo=UTC), '{"venta": 20}'),
        (4, datetime(2025, 3, 1, tzinfo=UTC), '{"venta":1000},{"_intact":true}'),
        (5, datetime(9999, 1, 1, tzinfo=UTC), '{"venta": 99}'),
    ]
    converted = run("payments_in_usd", {feeds.FX_QUOTES: quotes})
    assert [(row[3], row[5]) for row in converted] == [
        (3, 2),
        (3, 25),
        (None, None),
        (3, 2),
        (3, 1),
        (3, 61.73),
    ]


def test_cost_spikes_exclude_exactly_twice_the_baseline(run):
    assert run("cost_spikes", HIGH_MAY_COST_FEEDS) == [(1, MAY, 2, 600, 4, 150, 4)]


def test_inflation_index_excludes_both_pairs_involving_missing_month(run):
    assert run("cost_inflation_index", HIGH_MAY_COST_FEEDS, "slot = 2") == [
        (2, JAN, 0, 1, 100),
        (2, FEB, 2, 1, 100),
        (2, MAR, 1, 1, 100),
        (2, APR, 1, 1, 100),
        (2, MAY, 2, 2, 200),
    ]


def test_equal_costs_per_square_metre_share_their_rank(run):
    assert run("cost_per_m2_benchmark", HIGH_MAY_COST_FEEDS, "month(period) >= 3") == [
        (1, MAR, 2, 2, 0),
        (1, APR, 2, 1.5, 0.5),
        (1, MAY, 7, 7, 0),
        (2, APR, 1, 1.5, 0),
        (2, MAY, 7, 7, 0),
    ]


def test_account_suggestions_require_single_digit_substitution(run):
    unmatched_payments = [
        (f"2{account}", "1/1/2025", account, "5") for account in ("013", "010", "0003")
    ]
    suggestions = run("suggest_account_fixes", {feeds.PAYMENT_FILE: unmatched_payments})
    assert suggestions == [("013", "003", 3, 1, 5)]


def test_building_suggestions_require_edit_distance_of_one(run):
    misspelt_rows = [
        ("luz", None, None, name) for name in ("Nortes", " SOR", "sor", "ur", "rus")
    ]
    assert run("suggest_building_names", {feeds.SUPPLIER_SHEET: misspelt_rows}) == [
        ("nortes", 1, 1, 2),
        ("oeste", 1, 0, None),
        ("rus", 1, 0, None),
        ("sor", 2, 1, 1),
        ("ur", 1, 1, 1),
    ]


def test_long_building_names_are_compared_in_full_within_time_limit(run):
    name = "".join(map(str, range(60_000)))
    variants = [
        name[:99_999] + name[100_000:],
        name + "x",
        "x" + name[1:],
        name[:-2] + "xx",
    ]
    extra_rows = {
        feeds.BUILDING_SHEET: [("Consorcio 9", name, "Calle 9", "1", "1")],
        feeds.SUPPLIER_SHEET: [("luz", None, None, variant) for variant in variants],
    }
    start = time.monotonic()
    suggestions = {row[0]: row[3] for row in run("suggest_building_names", extra_rows)}
    assert [suggestions[variant] for variant in variants] == [9, 9, 9, None]
    assert time.monotonic() - start < 60


def test_billing_issues_include_duplicate_accounts_and_missing_email_or_owner(run):
    assert run(
        "billing_obstacles",
        DUPLICATE_ACCOUNT_FEEDS,
        "obstacle = 'account_of_lower_unit'",
    ) == [
        (2, "account_of_lower_unit", 1),
        (3, "account_of_lower_unit", 2),
    ]
    assert run("billing_obstacles") == [(3, "no_email", 2), (3, "no_owner", 2)]


def test_income_of_a_shared_account_is_credited_once(run):
    assert run("income_reconciliation", DUPLICATE_ACCOUNT_FEEDS, "income != 0") == [
        (1, FEB, 80, 0, 40, 40),
        (1, MAR, 1000, 0, 500, 500),
        (2, FEB, 40, 0, 0, 40),
    ]


def test_ignored_corrections_report_only_changed_values_for_duplicate_keys(run):
    extra_rows = {
        feeds.RESIDENT_FILE: [
            ("ANA", " Paz", "012", "ana@mail.example", "555-0102", "009")
        ],
        feeds.COST_FILE: [("sur", "Enero", "50,00", "0")],
    }
    assert run("ignored_corrections", extra_rows) == [
        ("cost_file", 100, "cleaning", 1, "150.00", None),
        ("payment_file", 7, "amount", 1, "40.000", "41.000"),
        ("resident_file", 100, "phone", 2, None, "555-0102"),
    ]


def test_resident_names_are_capitalized_with_uppercase_not_titlecase(run):
    extra_rows = {feeds.RESIDENT_FILE: [("ǆan  ÉVA", "o'NEIL-paz", "99")]}
    assert run("import_residents", extra_rows, "dni = 99")[0][2:4] == (
        "Ǆan  Éva",
        "O'neil-paz",
    )
