"""Predictive model queries. Models that can be evaluated log their metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strataledger.models import (
    attribution,
    cost_forecast,
    missed_payments,
    projection,
    segments,
)
from strataledger.operators.payments import daily_totals
from strataledger.plans.books import open_books, get_bills_with_status
from strataledger.session import materialize

log = logging.getLogger(__name__)

MID_YEAR = date(2025, 7, 1)


def arrears_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the number of units in arrears per building over the next twelve months."""
    return projection.project_arrears(get_bills_with_status(open_books(spark, folder)))


def predict_missed_payments(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Predict the probability that each bill from ``cutoff`` onward receives no payment."""
    books = open_books(spark, folder)
    scored_df = missed_payments.score_bills(
        get_bills_with_status(books), books.units, cutoff
    )
    log.info("Bills from %s on: %s", cutoff, missed_payments.evaluate_scores(scored_df))
    return scored_df


def forecast_building_costs(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Forecast ordinary costs per building and slot for the six months starting at ``cutoff``."""
    cost_lines_df = open_books(spark, folder).cost_lines
    forecasts_df = materialize(cost_forecast.forecast_costs(cost_lines_df, cutoff))
    log.info(
        "Costs from %s on: %s", cutoff, cost_forecast.evaluate_forecasts(forecasts_df)
    )
    return forecasts_df


def segment_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster units into four segments by payment behavior, to target reminders."""
    features_df = segments.build_payment_features(
        get_bills_with_status(open_books(spark, folder))
    )
    segmented_df = segments.segment_units(features_df)
    for segment in (
        segments.summarize_segments(segmented_df)
        .orderBy("segment")
        .take(segments.NUM_SEGMENTS)
    ):
        log.info("%s", segment.asDict())
    return segmented_df


def attribute_unidentified_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a unit for each payment from an unknown account, with a confidence score."""
    books = open_books(spark, folder)
    books.keep("units", "schedule", "payments")
    bills_df = books.paid_bills(daily_totals)
    return attribution.attribute_payments(books.payments, books.units, bills_df)
