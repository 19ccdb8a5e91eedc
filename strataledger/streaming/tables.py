"""Ledger tables maintained only by the streaming queries."""

from __future__ import annotations

from strataledger.functions.numbers import PAYMENT, PAYMENT_SUM
from strataledger.sources.tables import (
    BY_PAID_MONTH,
    BY_PERIOD,
    Table,
    amounts,
    bigints,
    partition_by_range,
    dates,
)

_TOTALS_COLUMNS = {"payments": "bigint", "amount": PAYMENT_SUM}
_PAYMENT_COLUMNS = {
    "payment_id": "bigint",
    "account_no": "string",
    "paid_on": "date",
    "amount": PAYMENT,
}

ACCOUNT_ACTIVITY = Table(
    "account_activity", ("unit_id",), bigints("unit_id", "rows_applied")
)

ACCOUNT_MONTHS = Table(
    "account_months",
    ("account_no", "period"),
    {"account_no": "string", "period": "date"} | _TOTALS_COLUMNS,
    BY_PERIOD,
)

BILL_RECEIPTS = Table(
    "bill_receipts",
    ("unit_id", "period"),
    {"unit_id": "bigint", "period": "date", "building_id": "bigint"}
    | _TOTALS_COLUMNS
    | dates("first_paid_on", "last_paid_on"),
    BY_PERIOD,
)

SUSPENSE = Table("suspense", ("payment_id",), _PAYMENT_COLUMNS, BY_PAID_MONTH)

WEEKLY_INCOME = Table(
    "weekly_income",
    ("week_start",),
    dates("week_start")
    | _TOTALS_COLUMNS
    | {"four_week_amount": PAYMENT_SUM, "late_payments": "bigint"},
)

# Bills recomputed from all payments received to date. Issued bills are immutable.
RESTATED_BILLS = Table(
    "restated_bills",
    ("unit_id", "period"),
    {"unit_id": "bigint", "period": "date"}
    | amounts("total", "outstanding", "interest")
    | bigints("payments"),
    BY_PERIOD,
)

UNIT_BALANCES = Table(
    "unit_balances",
    ("unit_id",),
    {"unit_id": "bigint", "period": "date"}
    | amounts("total", "outstanding", "interest_to_date")
    | bigints("payments"),
    partition_by_range("unit_id"),
)

REVERSALS = Table(
    "reversals",
    ("payment_id",),
    _PAYMENT_COLUMNS | {"original_id": "bigint", "original_paid_on": "date"},
    BY_PAID_MONTH,
)

BUILDING_INCOME = Table(
    "building_income",
    ("building_id", "period"),
    {"building_id": "bigint", "period": "date", "income": PAYMENT_SUM},
    BY_PERIOD,
)

DELIVERY_HEALTH = Table(
    "delivery_health",
    ("received_on",),
    dates("received_on")
    | bigints("lines", "invalid_lines", "undated_lines", "late_lines")
    | {"max_delay_days": "int", "alert": "boolean"},
)
