"""Forecast ordinary costs from a per-building level and a price index shared by all buildings.

A single building's history is too short and noisy to estimate inflation and seasonality, so both
are estimated across all buildings. Each slot's price index is extrapolated from past changes in
the same calendar months. A building's level is the recency-weighted median of its amounts relative
to that index, which is robust to spikes. A flat budget keeps its amount for the rest of the year.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    max_by,
    row_number,
)

from strataledger.functions.numbers import zero_if_null
from strataledger.operators.cost_analysis import with_log_change
from strataledger.session import materialize

MONTHS_AHEAD = 6
MIN_LINES = 6
# Half-life of the recency weights, measured in cost lines.
HALF_LIFE_LINES = 6
FLAT_BUDGET_LINES = 3
# A month-over-month change by this factor is treated as a spike or data error, not a price change.
OUTLIER_FACTOR = 3


class ForecastErrors(NamedTuple):
    """Median relative errors over the rows that have an actual amount."""

    rows: int
    forecast: float | None
    last_amount: float | None


def forecast_costs(
    cost_lines: DataFrame, cutoff: date, months: int = MONTHS_AHEAD
) -> DataFrame:
    """Forecast ``months`` periods starting at the ``cutoff`` month, using only earlier cost lines."""
    cutoff = cutoff.replace(day=1)
    series_keys = ["building_id", "slot"]
    lines = materialize(cost_lines.select(*series_keys, "period", "amount"))
    history = lines.filter(col("period") < cutoff)
    # Safe to broadcast: one row per slot and period, so the size is bounded by the date range.
    price_index = broadcast(materialize(_estimate_log_prices(history, cutoff, months)))

    recency_window = Window.partitionBy(*series_keys).orderBy(desc("period"))
    levels = (
        history.join(price_index, ["slot", "period"])
        .withColumn("age", row_number().over(recency_window))
        .withColumn("weight", expr(f"ceil(1000 * pow(0.5, age / {HALF_LIFE_LINES}))"))
        .groupBy(*series_keys)
        .agg(
            count("*").alias("lines"),
            F.max("period").alias("last_period"),
            max_by("amount", "period").alias("last_amount"),
            expr("percentile(ln(amount) - log_price, 0.5, weight) AS level"),
            expr(
                f"stddev_pop(amount) FILTER (WHERE age <= {FLAT_BUDGET_LINES}) = 0 AS is_flat"
            ),
        )
        .filter(f"lines >= {MIN_LINES}")
    )
    use_flat_budget_sql = "is_flat AND year(period) = year(last_period)"
    return (
        levels.join(price_index.filter(col("period") >= cutoff), "slot")
        .join(lines.filter(col("period") >= cutoff), [*series_keys, "period"], "left")
        .selectExpr(
            *series_keys,
            "period",
            f"if({use_flat_budget_sql}, double(last_amount), exp(level + log_price)) AS forecast",
            "last_amount",
            "amount AS actual",
        )
    )


def _estimate_log_prices(history: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Return each slot's ``log_price`` for its historical and forecast periods."""
    mean_change_sql = f"avg(log_change) FILTER (WHERE abs(log_change) < ln({OUTLIER_FACTOR})) AS log_change"
    observed_changes = (
        with_log_change(history).groupBy("slot", "period").agg(expr(mean_change_sql))
    )
    forecast_periods = expr(
        f"sequence(DATE'{cutoff}', add_months(DATE'{cutoff}', {months - 1}), INTERVAL 1 MONTH)"
    )
    seasonal_mean_sql = "avg(log_change) FILTER (WHERE month(period) = month(ahead))"
    forecast_changes = (
        observed_changes.withColumn("ahead", explode(forecast_periods))
        .groupBy("slot", "ahead")
        .agg(expr(f"coalesce({seasonal_mean_sql}, avg(log_change)) AS log_change"))
        .withColumnRenamed("ahead", "period")
    )
    log_price = F.sum(zero_if_null("log_change")).over(
        Window.partitionBy("slot").orderBy("period")
    )
    return observed_changes.unionByName(forecast_changes).select(
        "slot", "period", log_price.alias("log_price")
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastErrors:
    """Compare the forecast error with a naive baseline that repeats the last amount."""
    metrics = forecasts.selectExpr(
        "count(actual)",
        *(
            f"percentile_approx(abs(double({prediction_col}) - actual) / actual, 0.5)"
            for prediction_col in ("forecast", "last_amount")
        ),
    )
    return ForecastErrors(*metrics.first())
