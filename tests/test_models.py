"""Models outperform their baselines on held-out data and handle insufficient training data."""

from __future__ import annotations

from datetime import date
from statistics import fmean, median

import numpy as np
import pytest

from strataledger.models import cost_forecast, missed_payments, segments
from strataledger.models.attribution import attribute_payments
from strataledger.plans.models import queries as models
from tests.support import run_reference_query, frame, collect_sorted_rows

COST_LINE_SCHEMA = "building_id bigint, slot int, period date, amount decimal(12,2)"
PAYMENT_BEHAVIOR_SCHEMA = (
    "unit_id int, on_time_share double, slow_share double, unpaid_share double"
)


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores, float)
    labels = np.array(labels)
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels])) + 1) / 2


def test_scores_outperform_previous_month_and_base_rate_baselines(spark, medium_tables):
    bills = run_reference_query("bill_settlement", medium_tables)
    unpaid_keys = {
        (bill["unit_id"], bill["period"].year * 12 + bill["period"].month)
        for bill in bills
        if bill["status"] == "unpaid"
    }
    due_bills = [
        (b["unit_id"], b["period"], b["status"] == "unpaid")
        for b in bills
        if b["total"] > 0
    ]
    base_rate = fmean(
        missed for _, period, missed in due_bills if period < models.MID_YEAR
    )

    scored_df = models.predict_missed_payments(spark, medium_tables)
    rows = scored_df.collect()
    assert sorted((row.unit_id, row.period, row.missed) for row in rows) == sorted(
        bill for bill in due_bills if bill[1] >= models.MID_YEAR
    )
    labels = [row.missed for row in rows]
    baseline_scores = [
        (row.unit_id, row.period.year * 12 + row.period.month - 1) in unpaid_keys
        for row in rows
    ]
    auc = area_under_roc([row.probability for row in rows], labels)
    brier_score = fmean((row.probability - row.missed) ** 2 for row in rows)
    assert auc > area_under_roc(baseline_scores, labels)
    assert brier_score < fmean((base_rate - missed) ** 2 for missed in labels)
    assert missed_payments.evaluate_scores(scored_df) == pytest.approx(
        (auc, brier_score), abs=1e-3
    )


def test_scores_default_to_one_half_without_training_data(spark, office_tables):
    scored_df = models.predict_missed_payments(
        spark, office_tables, cutoff=date(2025, 1, 1)
    )
    assert set(collect_sorted_rows(scored_df, "probability")) == {(0.5,)}


def test_forecast_outperforms_last_amount_baseline(spark, medium_tables):
    rows = models.forecast_building_costs(spark, medium_tables).collect()
    assert all(row.forecast > 0 for row in rows)
    rows_with_actuals = [row for row in rows if row.actual]
    assert len(rows_with_actuals) > 1000
    errors = [
        median(
            abs(float(row[prediction_col]) / float(row.actual) - 1)
            for row in rows_with_actuals
        )
        for prediction_col in ("forecast", "last_amount")
    ]
    assert errors[0] < 0.6 * errors[1]


def test_forecast_ignores_future_data_and_short_histories(spark):
    history = [(1, 1, date(2025, month, 1), 100 * 2**month) for month in range(1, 7)]
    history += [(1, 2, date(2025, month, 1), 70) for month in range(1, 7)]
    history += [(1, 3, date(2025, month, 1), 70) for month in range(1, 6)]
    costs_df = frame(spark, COST_LINE_SCHEMA, [*history, (1, 1, date(2025, 7, 1), 5)])
    forecasts_df = cost_forecast.forecast_costs(costs_df, models.MID_YEAR, months=2)
    assert collect_sorted_rows(
        forecasts_df, "slot", "period", "forecast", "last_amount", "actual"
    ) == [
        (1, date(2025, 7, 1), pytest.approx(12_800), 6400, 5),
        (1, date(2025, 8, 1), pytest.approx(25_600), 6400, None),
        (2, date(2025, 7, 1), 70, 70, None),
        (2, date(2025, 8, 1), 70, 70, None),
    ]


def test_segments_explain_most_of_the_variance(spark, medium_tables):
    rows = np.array(collect_sorted_rows(models.segment_payers(spark, medium_tables)))
    features, labels = rows[:, 1:4], rows[:, 4]

    def sum_squared_deviations(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert len(np.unique(rows[:, 1:], axis=0)) == len(np.unique(features, axis=0))
    assert sum(
        sum_squared_deviations(features[labels == label]) for label in range(4)
    ) < 0.25 * sum_squared_deviations(features)


@pytest.mark.parametrize("different", [0, 1, 4, 5])
def test_segment_count_matches_distinct_feature_vectors_up_to_limit(spark, different):
    shares = [0.0, 1e-4, 2e-4, 3e-4, 1.0][:different] * 3
    features_df = frame(
        spark,
        PAYMENT_BEHAVIOR_SCHEMA,
        [(unit, share, 0.0, 0.0) for unit, share in enumerate(shares)],
    )
    assigned_segments = set(
        collect_sorted_rows(segments.segment_units(features_df), "segment")
    )
    assert assigned_segments == {(segment,) for segment in range(min(different, 4))}
