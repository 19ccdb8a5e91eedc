"""Bill restatement: comparing bills as of a closing with the same bills including late payments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from strataledger.functions.numbers import to_money, sum_payments
from strataledger.operators.billing import BILL_KEY, roll_forward
from strataledger.operators.matching import PaymentAggregator
from strataledger.operators.payments import filter_dated_payments
from strataledger.session import materialize


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def make_closing_aggregator(closing: datetime) -> PaymentAggregator:
    """Return a payment aggregator that adds ``amount_at_close``: the sum received before closing."""
    closing = to_utc(closing)
    on_time_amount = expr(
        f"if(received_at < TIMESTAMP'{closing.isoformat()}', amount, NULL)"
    )

    def aggregate_payments(payments: DataFrame, payer: str) -> DataFrame:
        prior_period_payments = filter_dated_payments(
            payments.filter(col("paid_on") < closing.date().replace(day=1))
        )
        return prior_period_payments.groupBy(payer, "period").agg(
            count("*").alias("payments"),
            sum_payments("amount").alias("amount"),
            sum_payments(on_time_amount).alias("amount_at_close"),
        )

    return aggregate_payments


def restate_bills(
    scheduled_units: DataFrame, receipts: DataFrame, closing: datetime
) -> DataFrame:
    """Find the bills up to the closing whose total changes once late payments are included.

    ``receipts`` must be aggregated with ``make_closing_aggregator``. Bills are recomputed only for
    units with a late payment.
    """
    receipts = materialize(receipts)
    affected_ids = (
        receipts.filter("amount != amount_at_close").select("unit_id").distinct()
    )
    affected_units = materialize(
        scheduled_units.join(affected_ids, "unit_id", "left_semi")
    )
    affected_receipts = receipts.join(affected_units, "unit_id", "left_semi")

    def compute_bills(amount_col: str, suffix: str) -> DataFrame:
        return roll_forward(
            affected_units, affected_receipts.withColumn("amount", col(amount_col))
        ).selectExpr(
            *BILL_KEY, f"total AS total_{suffix}", f"interest AS interest_{suffix}"
        )

    return (
        compute_bills("amount_at_close", "at_close")
        .join(compute_bills("amount", "now"), list(BILL_KEY))
        .filter(
            expr("total_now != total_at_close")
            & (col("period") <= to_utc(closing).date())
        )
        .select(
            *BILL_KEY,
            "total_at_close",
            "total_now",
            "interest_at_close",
            "interest_now",
            to_money(expr("total_now - total_at_close")).alias("difference"),
        )
    )
