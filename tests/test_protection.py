"""Tests for personal data encryption. The passphrases are dummy values."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from strataledger.plans.protection.queries import encrypt_personal_data
from strataledger.sources.tables import PAYMENTS, PERSONS, UNITS
from tests.support import run_reference_query

PASSPHRASE = "first made-up phrase"
OTHER_PASSPHRASE = "second made-up phrase"


def test_each_value_has_unique_ciphertext(spark, awkward_tables):
    plaintexts = {
        (entity, row[table.key[0]], field): row[field]
        for entity, table, query_name in (
            ("person", PERSONS, "import_residents"),
            ("unit", UNITS, "import_unit_accounts"),
            ("payment", PAYMENTS, "import_payments"),
        )
        for row in run_reference_query(query_name, awkward_tables)
        for field in table.personal
    }
    encrypted_rows = encrypt_personal_data(spark, awkward_tables, PASSPHRASE).collect()
    assert sorted(row[:4] for row in encrypted_rows) == sorted(
        (*field_key, value is not None) for field_key, value in plaintexts.items()
    )
    ciphertexts = [bytes(row.ciphertext) for row in encrypted_rows if row.has_value]
    assert len(set(ciphertexts)) == len(ciphertexts)
    assert not any(b"00000000" in ciphertext for ciphertext in ciphertexts)
