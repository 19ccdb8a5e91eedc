"""Exchange rate parsing from rate service responses, and peso-to-dollar conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from strataledger.functions.dates import FIRST_YEAR, to_period, to_utc_date
from strataledger.functions.numbers import MONEY, to_dollars, to_money
from strataledger.operators.keyed import last_per_key

# JSON key of the selling rate in a response, in pesos per dollar.
RATE_KEY = "venta"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECENCY_ORDER = ("fetched_at", "quote_id")


def parse_rates(quotes: DataFrame) -> DataFrame:
    """Parse ``rate`` from each response; 0.00 if the body is malformed or has no valid rate."""
    # Spark's parser ignores anything after the first JSON value. Wrap the body in an array with a
    # trailing sentinel, which parses as the second element only if the body is exactly one value.
    wrapped = concat(lit("["), "body", lit(',{"_intact":true}]'))
    parsed = from_json(
        wrapped,
        f"array<struct<{RATE_KEY}: variant, _intact: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    rate = expr(f"""CASE WHEN size(parsed) = 2 AND get(parsed, 1)._intact
            AND schema_of_variant(get(parsed, 0).{RATE_KEY}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
            THEN greatest(try_cast(get(parsed, 0).{RATE_KEY} AS {MONEY}), 0) END""")
    return quotes.withColumn("parsed", parsed).select(
        "quote_id", "fetched_at", to_money(rate).alias("rate")
    )


def with_current_flag(rates: DataFrame) -> DataFrame:
    """Add ``is_current``, true for the latest quote only."""
    return rates.select(
        "*",
        (col("quote_id") == _get_latest_value(rates, "quote_id")).alias("is_current"),
    )


def with_current_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``rate`` of the latest quote, even a failed one; 0.00 if there is none."""
    return df.select("*", to_money(_get_latest_value(rates, "rate")).alias("rate"))


def _get_latest_value(rates: DataFrame, column: str) -> Column:
    return rates.agg(max_by(column, struct(*_RECENCY_ORDER))).scalar()


def convert_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each payment to dollars at the latest valid rate on or before its payment date.

    Each day's last quote is forward-filled daily to the end of its month, then monthly up to the
    next quote. This turns the as-of join into two equi-joins without a shuffle. Both broadcasts are
    bounded by the date range, and a quote with an outlier date adds only twelve rows per year.
    """
    quote_date = greatest(to_utc_date("fetched_at"), lit(date(FIRST_YEAR, 1, 1)))
    valid_rates = (
        rates.filter("rate > 0")
        .withColumn("day", quote_date)
        .filter("year(day) <= 9999")
    )
    closing_rates = last_per_key(valid_rates, ["day"], _RECENCY_ORDER).select(
        "day",
        lead("day").over(Window.orderBy("day")).alias("next_day"),
        struct("quote_id", "rate").alias("quote"),
    )
    daily_rates = closing_rates.selectExpr(
        "explode(sequence(day, least(next_day - 1, last_day(day)))) AS paid_on",
        "quote AS of_day",
    )
    last_month = "trunc(coalesce(next_day, day), 'month')"
    months = f"sequence(trunc(day, 'month'), {last_month}, INTERVAL 1 MONTH)"
    monthly_rates = closing_rates.selectExpr(
        f"explode(filter({months}, month -> month > day)) AS month", "quote AS of_month"
    )
    latest = closing_rates.agg(F.max(struct("day", "quote"))).scalar()
    quote = coalesce(
        "of_day", "of_month", when(col("paid_on") > latest.day, latest.quote)
    )
    return (
        payments.select(
            "payment_id", "paid_on", "amount", to_period("paid_on").alias("month")
        )
        .join(broadcast(daily_rates), "paid_on", "left")
        .join(broadcast(monthly_rates), "month", "left")
        .withColumn("quote", quote)
        .select("payment_id", "paid_on", "amount", "quote.*")
        .withColumn("usd", to_dollars("amount", "rate"))
    )
