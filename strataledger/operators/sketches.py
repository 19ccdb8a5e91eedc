"""Approximate aggregates from mergeable sketches; each task shuffles only a few KB per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from strataledger.functions.dates import month_index, to_period, to_utc_date
from strataledger.functions.text import account_number
from strataledger.operators.keyed import with_optimizer_barrier
from strataledger.operators.payments import filter_dated_payments

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
HLL_BITS = 14

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# A quantile's rank error is at most the monthly payment count divided by this value.
QUANTILE_ACCURACY = 2_000

# Minimum estimated share of a month's lines for an account to be reported. The count error is
# under 0.2 % of the lines, so all accounts with at least 1 % are reported and none below 0.5 %.
HEAVY_HITTER_MIN_SHARE = 0.0075
MAX_TRACKED_ACCOUNTS = 2_000


def estimate_distinct_payers(payments: DataFrame) -> DataFrame:
    """Estimate distinct paying accounts per month, over a rolling twelve months and to date.

    Payments are aggregated once into monthly sketches, which the window functions then merge.
    """
    monthly_sketches = (
        filter_dated_payments(payments.filter("amount > 0"))
        .groupBy("period")
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("account_no", HLL_BITS).alias("seen"),
        )
    )
    period_window = Window.orderBy(month_index("period"))

    def estimate_payers(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("seen").over(window))

    return monthly_sketches.select(
        "period",
        "payments",
        hll_sketch_estimate("seen").alias("payers"),
        estimate_payers(period_window.rangeBetween(-11, 0)).alias("payers_12_months"),
        estimate_payers(period_window).alias("payers_to_date"),
    )


def estimate_payment_quantiles(payments: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact min and max of each month's payment amounts."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_dated_payments(payments.filter("amount > 0"))
        .groupBy("period")
        .agg(
            count("*").alias("payments"),
            F.min("amount").alias("smallest"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount").alias("largest"),
        )
    )


def find_heavy_hitter_accounts(payment_file: DataFrame) -> DataFrame:
    """Find accounts with a large estimated share of a month's raw payment lines."""
    top_k = f"approx_top_k(account_no, {int(2 / HEAVY_HITTER_MIN_SHARE)}, {MAX_TRACKED_ACCOUNTS})"
    return (
        payment_file.select(
            "received_at",
            with_optimizer_barrier(account_number("account_no").alias("account_no")),
        )
        .filter("account_no IS NOT NULL")
        .groupBy(to_period(to_utc_date("received_at")).alias("received_month"))
        .agg(expr(f"{top_k} AS top"), count("*").alias("month_lines"))
        .selectExpr(
            "received_month",
            "inline(top) AS (account_no, estimated_lines)",
            "month_lines",
        )
        .filter(f"estimated_lines >= {HEAVY_HITTER_MIN_SHARE} * month_lines")
    )
