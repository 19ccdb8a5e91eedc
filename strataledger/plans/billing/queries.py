"""Queries that compute billing job results from a folder of raw feeds."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataledger.functions.dates import parse_period
from strataledger.operators.billing import BILL_FIELDS, with_receipts
from strataledger.operators.business_days import with_business_day
from strataledger.operators.keyed import filter_by_values
from strataledger.operators.matching import BILL_COLUMNS, get_stored_receipts
from strataledger.plans.books import RawBooks
from strataledger.sources import feeds, tables
from strataledger.sources.ledger import Ledger


def roll_to_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Roll each payment date forward to the first business day on or after it."""
    books = RawBooks(spark, folder)
    rolled = with_business_day(
        books.payments, "paid_on", books.raw(feeds.HOLIDAYS), "value_date"
    )
    return rolled.selectExpr(
        "payment_id",
        "paid_on",
        "value_date",
        "datediff(value_date, paid_on) AS days_moved",
    )
