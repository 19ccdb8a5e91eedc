"""Sketch estimates and the audit sample stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from strataledger.operators import sketches
from strataledger.operators.sampling import SAMPLE_SIZE, draw_audit_sample
from strataledger.plans.payments.queries import audit_sample_payments
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def payments() -> list[tuple]:
    """Return payments with skewed monthly volumes, a gap between months and some invalid rows."""
    rng = random.Random(2)
    sizes = {date(2024, 1, 9): 30_000, date(2024, 12, 31): 1, date(2025, 1, 1): 8_000}
    rows = [
        (
            f"{rng.choice([7, rng.randrange(40_000)]):022}",
            day,
            1 + int(rng.expovariate(1e-4)),
        )
        for day, size in sizes.items()
        for _ in range(size)
    ]
    return [
        *rows,
        ("1", None, 5),
        ("2", date(2024, 5, 5), 0),
        ("3", date(2024, 1, 9), -5),
    ]


@pytest.fixture(scope="module")
def payment_frame(spark, payments):
    return frame(
        spark, "account_no string, paid_on date, amount decimal(13,3)", payments
    )


def filter_payments_in_window(
    payments: list[tuple], period: date, months: int
) -> list[tuple]:
    return [
        (account, amount)
        for account, day, amount in payments
        if day and amount > 0
        if 0 <= (period.year - day.year) * 12 + period.month - day.month < months
    ]


def test_distinct_payer_estimates_are_within_five_percent(payment_frame, payments):
    rows = sketches.estimate_distinct_payers(payment_frame).collect()
    assert len(rows) == 3
    for row in rows:
        assert row.payments == len(filter_payments_in_window(payments, row.period, 1))
        for estimate, months in zip(row[2:], (1, 12, 999), strict=True):
            exact = len(
                {
                    account
                    for account, _ in filter_payments_in_window(
                        payments, row.period, months
                    )
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(payment_frame, payments):
    rows = sketches.estimate_payment_quantiles(payment_frame).collect()
    assert len(rows) == 3
    for row in rows:
        amounts = sorted(
            amount for _, amount in filter_payments_in_window(payments, row.period, 1)
        )
        assert (row.payments, row.smallest, row.largest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(amounts)), 1)
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )


def test_finds_heavy_hitters_among_low_frequency_accounts(spark):
    counts = {"1": 13_000, "2": 400, "3": 199} | {str(n): 1 for n in range(10, 26_411)}
    accounts = [*Counter(counts).elements(), *["not an account"] * 900, None]
    random.Random(4).shuffle(accounts)
    received_at = datetime(2025, 1, 31, 23, tzinfo=UTC)
    input_rows = [(account, received_at) for account in accounts]
    lines_df = frame(spark, "account_no string, received_at timestamp", input_rows)

    rows = collect_sorted_rows(sketches.find_heavy_hitter_accounts(lines_df))
    assert [(month, account, total) for month, account, _, total in rows] == [
        (date(2025, 1, 1), "1", 40_000),
        (date(2025, 1, 1), "2", 40_000),
    ]
    assert all(
        abs(estimate - counts[account]) <= 200 for _, account, estimate, _ in rows
    )


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark):
    matched_df = spark.range(40_000).selectExpr(
        "id AS payment_id",
        "id div 200 AS building_id",
        "1 AS unit_id",
        "DATE'2025-01-01' AS paid_on",
        "1 AS amount",
    )
    sample = collect_sorted_rows(draw_audit_sample(matched_df, seed=1), "payment_id")
    assert len(sample) == 200 * SAMPLE_SIZE
    assert sample == collect_sorted_rows(
        draw_audit_sample(matched_df.repartition(5), seed=1), "payment_id"
    )
    assert sample != collect_sorted_rows(
        draw_audit_sample(matched_df, seed=2), "payment_id"
    )
    mean_position = sum(
        (payment_id % 200 + 0.5) / 200 for (payment_id,) in sample
    ) / len(sample)
    assert mean_position == pytest.approx(0.5, abs=1.5 / math.sqrt(len(sample)))
