"""Predict whether a bill goes fully unpaid, using logistic regression on the unit's history."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit

from strataledger.operators.arrears import with_previous_status
from strataledger.session import materialize

_PRIOR_BILLS_WINDOW_SQL = "OVER (PARTITION BY unit_id ORDER BY period ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)"
_EVER = _PRIOR_BILLS_WINDOW_SQL.format("UNBOUNDED")
_LATELY = _PRIOR_BILLS_WINDOW_SQL.format(3)

# Aggregates over the unit's earlier bills. A bill only receives payments from its own month, so
# there is no data leakage from payments in or after the month being scored.
_HISTORY_AGGREGATES = {
    "due": f"count(if(total > 0, 1, NULL)) {_EVER}",
    "misses": f"count(if(status = 'unpaid', 1, NULL)) {_EVER}",
    "partials": f"count(if(status = 'partial', 1, NULL)) {_EVER}",
    "slow": f"count(if(status IN ('grace', 'late'), 1, NULL)) {_EVER}",
    "recent_misses": f"count(if(status = 'unpaid', 1, NULL)) {_LATELY}",
}

# Each feature is rounded to one decimal place.
FEATURES = {
    "missed_last_month": "from_status <=> 'unpaid'",
    "paid_ahead_last_month": "from_status <=> 'nothing_due'",
    "recent_misses": "recent_misses",
    "log_odds_of_missing": "ln((misses + 0.5) / (due - misses + 2))",
    "partial_share": "partials / (due + 1)",
    "slow_share": "slow / (due + 1)",
    "never_paid": "due > 0 AND misses = due",
    "debt_share": "least(greatest(debt, 0) / total, 1)",
    "has_no_account": "account_no IS NULL",
}


class ScoreMetrics(NamedTuple):
    """The area under the ROC curve and the mean squared error; null where they are undefined."""

    area_under_roc: float | None
    mean_squared_error: float | None


def score_bills(settled_bills: DataFrame, units: DataFrame, cutoff: date) -> DataFrame:
    """Train on bills before ``cutoff`` and score the rest, using only bills with a positive total."""
    features_df = materialize(
        with_previous_status(settled_bills)
        .selectExpr(
            "*",
            *(f"{agg_sql} AS {name}" for name, agg_sql in _HISTORY_AGGREGATES.items()),
        )
        .filter("total > 0")
        .join(units.select("unit_id", "account_no"), "unit_id")
        .selectExpr(
            "unit_id",
            "period",
            "status = 'unpaid' AS missed",
            *(
                f"rint(10 * double({feature_sql})) / 10 AS {name}"
                for name, feature_sql in FEATURES.items()
            ),
        )
    )
    probability = _fit(features_df.filter(col("period") < cutoff))
    return features_df.filter(col("period") >= cutoff).select(
        "unit_id", "period", probability.alias("probability"), "missed"
    )


def _fit(train_df: DataFrame) -> Column:
    """Return the fitted probability as a column, or a smoothed base rate if a class is missing.

    Features have low cardinality, so duplicate examples are aggregated into weighted rows. The
    bills are then scanned once rather than once per iteration.
    """
    weighted_df = materialize(train_df.groupBy("missed", *FEATURES).count())
    num_bills, num_missed = (
        weighted_df.selectExpr("sum(count)", "sum(if(missed, count, 0))")
        .fillna(0)
        .first()
    )
    if num_missed in (0, num_bills):
        return lit((num_missed + 1) / (num_bills + 2))
    vectors = weighted_df.withColumns(
        {"label": expr("double(missed)"), "features": array_to_vector(array(*FEATURES))}
    )
    model = LogisticRegression(
        regParam=1e-4, maxIter=25, tol=1e-4, weightCol="count"
    ).fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_scores(scored_bills: DataFrame) -> ScoreMetrics:
    """Evaluate predicted probabilities against actual outcomes.

    The ROC curve uses scores rounded to four decimal places, so its window has at most 10,001 rows.
    """
    score_bins = scored_bills.groupBy(F.round("probability", 4).alias("level")).agg(
        expr("double(count_if(missed)) AS misses"),
        expr("double(count_if(NOT missed)) AS paid"),
        expr("sum(pow(probability - int(missed), 2)) AS squared_error"),
    )
    metrics = score_bins.selectExpr(
        "*", "sum(paid) OVER (ORDER BY level) AS paid_so_far"
    ).selectExpr(
        "try_divide(sum(misses * (paid_so_far - paid / 2)), sum(misses) * sum(paid))",
        "sum(squared_error) / sum(misses + paid)",
    )
    return ScoreMetrics(*metrics.first())
