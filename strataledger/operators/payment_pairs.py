"""Detecting suspected duplicate payments and matching reversals to their original payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, expr, sequence

from strataledger.operators.keyed import last_per_key, salted_join
from strataledger.operators.ordered import with_previous

DUPLICATE_WINDOW_DAYS = 3
REVERSAL_WINDOW_DAYS = 7


def find_suspected_duplicates(
    payments: DataFrame, within_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Find payments made at most ``within_days`` after one with the same account and amount."""
    credits = payments.filter("paid_on IS NOT NULL AND amount > 0")
    lagged = with_previous(
        credits.select("payment_id", "account_no", "amount", "paid_on"),
        ["amount", "account_no"],
        ["paid_on", "payment_id"],
    )
    return lagged.selectExpr(
        "payment_id",
        "previous.payment_id AS previous_payment_id",
        "account_no",
        "amount",
        "paid_on",
        "datediff(paid_on, previous.paid_on) AS days_apart",
    ).filter(col("days_apart") <= within_days)


def pair_reversals(payments: DataFrame) -> DataFrame:
    """Match each reversal to its account's latest payment of the opposite amount, if any.

    The lookback covers the reversal date and the week before. Both sides are reduced to one row per
    account, amount and day, so the join fans out to at most eight days despite any duplicates.
    """
    daily_key = ["account_no", "amount", "paid_on"]
    reversals = payments.filter("paid_on IS NOT NULL AND amount < 0").select(
        "payment_id", *daily_key
    )
    originals = (
        payments.filter("amount > 0")
        .groupBy(
            "account_no", expr("-amount AS amount"), expr("paid_on AS original_paid_on")
        )
        .agg(F.max("payment_id").alias("original_id"))
    )
    lookback_dates = sequence(date_sub("paid_on", REVERSAL_WINDOW_DAYS), "paid_on")
    candidates = (
        reversals.select(*daily_key)
        .distinct()
        .withColumn("original_paid_on", explode(lookback_dates))
        .join(originals, ["account_no", "amount", "original_paid_on"])
    )
    latest = last_per_key(candidates, daily_key, ["original_paid_on"])
    return salted_join(reversals, latest, daily_key, "payment_id", "left").select(
        "payment_id",
        "account_no",
        "paid_on",
        "amount",
        "original_id",
        "original_paid_on",
    )
