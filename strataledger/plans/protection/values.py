"""Helpers to encrypt and unpivot the PII columns of persons, units and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strataledger.jobs import protection
from strataledger.operators.keyed import union_all
from strataledger.operators.protection import sealed_name, sealed_table
from strataledger.plans.books import RawBooks
from strataledger.sources import tables
from strataledger.sources.ledger import Ledger

ENTITIES = {"person": tables.PERSONS, "unit": tables.UNITS, "payment": tables.PAYMENTS}


def create_encrypted_ledger(books: RawBooks, passphrase: str) -> Ledger:
    """Create a scratch ledger of persons, units and payments, encrypting PII before writing."""
    ledger = books.scratch_ledger(
        {
            tables.PERSONS: books.persons,
            tables.UNITS: books.units,
            tables.PAYMENTS: books.payments,
        }
    )
    protection.encrypt_personal_data(ledger, passphrase)
    return ledger


def extract_pii_values(ledger: Ledger, encrypted: bool) -> DataFrame:
    """Return one PII value per ``entity``, ``row_id`` and ``field``, as ciphertext or plaintext."""

    def unpivot_pii(entity: str, table: tables.Table) -> DataFrame:
        value_expr = sealed_name if encrypted else "string({})".format
        stack_args = ", ".join(
            f"'{name}', {value_expr(name)}" for name in table.personal
        )
        return ledger.read(sealed_table(table) if encrypted else table).selectExpr(
            f"'{entity}' AS entity",
            f"{table.key[0]} AS row_id",
            f"stack({len(table.personal)}, {stack_args}) AS (field, value)",
        )

    return union_all(unpivot_pii(entity, table) for entity, table in ENTITIES.items())
