"""Stratified sampling of payments for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from strataledger.session import materialize

SAMPLE_SIZE = 25


def draw_audit_sample(
    matched_payments: DataFrame, seed: int, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a uniform sample of up to ``size`` matched payments per building and year.

    Taking the lowest hashes of seed and payment id makes the sample independent of row order and
    task retries. Spark keeps only ``size`` rows per group in each task before the shuffle.
    """
    strata_cols = ["building_id", "pay_year"]
    payments = materialize(
        matched_payments.filter("unit_id IS NOT NULL").selectExpr(
            "payment_id",
            "building_id",
            "year(paid_on) AS pay_year",
            "unit_id",
            "paid_on",
            "amount",
        )
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy("lot", "payment_id")
    return (
        payments.withColumn("lot", xxhash64(lit(seed).cast("bigint"), "payment_id"))
        .withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(
            payments.groupBy(*strata_cols).agg(count("*").alias("population")),
            strata_cols,
        )
        .selectExpr(
            *payments.columns,
            "population",
            f"population / least(population, {size}) AS weight",
        )
    )
