"""Bank payment queries: reconciliation, matching, currency conversion, sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataledger.operators import (
    fx,
    payment_pairs,
    reconciliation,
    sampling,
    sketches,
    typos,
)
from strataledger.plans.books import RawBooks, open_books
from strataledger.sources import feeds


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile every bank file line as rejected, duplicate, unassigned or matched."""
    books = RawBooks(spark, folder)
    return reconciliation.reconcile_payments(
        books.screened_payments, books.payments, books.units, books.targets
    )


def unidentified_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the funds held in suspense for paying accounts that match no unit."""
    books = RawBooks(spark, folder)
    suspense_df = reconciliation.summarize_suspense_accounts(
        books.payments, books.units
    )
    return reconciliation.with_listed_flag(suspense_df, books.raw(feeds.ACCOUNT_FILE))


def recover_former_account_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments from former accounts to the unit holding the account on the payment date."""
    books = open_books(spark, folder)
    return reconciliation.match_former_account_payments(
        books.payments, books.account_history
    )


def suggest_account_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a registered account for each unknown account with a single-digit typo."""
    books = open_books(spark, folder)
    suspense_df = reconciliation.summarize_suspense_accounts(
        books.payments, books.units
    )
    return typos.suggest_accounts(suspense_df, books.units)


def suspected_double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate payments: same account and amount within three days."""
    return payment_pairs.find_suspected_duplicates(open_books(spark, folder).payments)


def payments_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each payment to USD using the exchange rate as of its payment date."""
    books = open_books(spark, folder)
    return fx.convert_payments(books.payments, books.rates)


def approx_distinct_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, trailing twelve-month and all-time counts of distinct paying accounts."""
    return sketches.estimate_distinct_payers(open_books(spark, folder).payments)


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles for each month."""
    return sketches.estimate_payment_quantiles(open_books(spark, folder).payments)


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pooled accounts, such as collection agents, by their share of monthly bank lines."""
    return sketches.find_heavy_hitter_accounts(
        RawBooks(spark, folder).raw(feeds.PAYMENT_FILE)
    )


def audit_sample_payments(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of matched payments, stratified by building and year."""
    return sampling.draw_audit_sample(open_books(spark, folder).matched_payments, seed)
