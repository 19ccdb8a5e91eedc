"""Tests for report filtering, validation and file output."""

from __future__ import annotations

import csv
import json
from datetime import date, timedelta

import pytest

from strataledger.plans.receivables.queries import restate_for_late_payments
from strataledger.plans.reports import queries as reports
from tests.office import DELIVERED_AT
from tests.support import collect_sorted_rows


def test_restatement_respects_closing_time(spark, office_tables):
    assert restate_for_late_payments(
        spark, office_tables, DELIVERED_AT + timedelta(0, 1)
    ).isEmpty()
    restated_df = restate_for_late_payments(spark, office_tables, DELIVERED_AT).filter(
        "unit_id = 1"
    )
    assert collect_sorted_rows(restated_df, "period", "difference")[0] == (
        date(2025, 3, 1),
        -42,
    )
