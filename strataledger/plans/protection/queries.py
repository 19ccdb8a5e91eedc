"""Queries that encrypt the PII in a folder of raw feeds."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from strataledger.plans.books import RawBooks
from strataledger.plans.protection.values import (
    create_encrypted_ledger,
    extract_pii_values,
)


def encrypt_personal_data(
    spark: SparkSession, folder: str, passphrase: str | None = None
) -> DataFrame:
    """Encrypt the PII columns, binding each value to its row, and return the ciphertexts.

    If no passphrase is given, a random one is used and discarded, so the result is unrecoverable.
    """
    ledger = create_encrypted_ledger(
        RawBooks(spark, folder), passphrase or secrets.token_urlsafe()
    )
    return extract_pii_values(ledger, encrypted=True).selectExpr(
        "entity",
        "row_id",
        "field",
        "value IS NOT NULL AS has_value",
        "value AS ciphertext",
    )
