"""Daily data quality metrics for bank files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from strataledger.functions.dates import to_utc_date
from strataledger.operators.payments import LATE_AFTER_DAYS, validate_payments
from strataledger.sources import feeds
from strataledger.sources.ledger import Ledger
from strataledger.sources.readers import stream_feed
from strataledger.streaming.sink import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_ledger_stream,
)
from strataledger.streaming.tables import DELIVERY_HEALTH

log = logging.getLogger(__name__)

# Alert when more than this percentage of a day's lines is invalid.
ALERT_PERCENT = 1


def delivery_health(raw_payments: DataFrame) -> DataFrame:
    """Count invalid, undated and late lines per day. Supports batch and streaming DataFrames."""
    delay_days = expr("if(reason IS NULL, datediff(received_on, paid_on), NULL)")
    return (
        validate_payments(raw_payments)
        .withColumn("received_on", to_utc_date("received_at"))
        .groupBy("received_on")
        .agg(
            count("*").alias("lines"),
            count("reason").alias("invalid_lines"),
            expr("count_if(reason IS NULL AND paid_on IS NULL) AS undated_lines"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late_lines"),
            F.max(delay_days).alias("max_delay_days"),
        )
        .withColumn("alert", expr(f"100 * invalid_lines > {ALERT_PERCENT} * lines"))
    )


def stream_delivery_health(
    ledger: Ledger, source: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert daily metrics into the ledger and log a warning for days with an alert.

    The metrics are a streaming aggregation with one state row per calendar day.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        observation = Observation()
        ledger.upsert(
            DELIVERY_HEALTH,
            batch_df.observe(observation, count_if("alert").alias("alerts")),
        )
        if alerts := observation.get["alerts"]:
            log.warning(
                "%d days have more than %d%% invalid bank lines", alerts, ALERT_PERCENT
            )

    lines = stream_feed(
        ledger.spark, feeds.PAYMENT_FILE, source, trigger.files_per_batch
    )
    return start_ledger_stream(
        delivery_health(lines), ledger, "delivery_health", merge_batch, trigger
    )
