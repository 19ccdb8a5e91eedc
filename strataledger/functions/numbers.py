"""Numeric parsing and exact decimal arithmetic for monetary amounts.

Unparseable text returns null instead of raising. All rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    substring_index,
    trim,
    try_divide,
    when,
)

from strataledger.functions.text import null_unless_fullmatch, apply_replacements

MONEY = "decimal(18,2)"
COST = "decimal(12,2)"
PAYMENT = "decimal(13,3)"
PAYMENT_SUM = "decimal(23,3)"
COEFFICIENT = "decimal(5,2)"

_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def whole_number(text: Column | str) -> Column:
    """Parse an optionally signed integer of up to 18 digits."""
    return null_unless_fullmatch(trim(text), _INTEGER_PATTERN).cast("bigint")


def parse_decimal(text: Column | str, decimal_type: str) -> Column:
    """Parse a plain decimal number; null if the rounded value overflows ``decimal_type``."""
    return null_unless_fullmatch(trim(text), _DECIMAL_PATTERN).try_cast(decimal_type)


def coefficient(text: Column | str) -> Column:
    """Parse a unit's percentage share, written with a decimal comma."""
    return parse_decimal(apply_replacements(text, {",": "."}), COEFFICIENT)


def bank_amount(text: Column | str) -> Column:
    """Parse an amount in the bank's format: ``$ 1.234,56``."""
    return parse_decimal(
        apply_replacements(text, {"$": "", ".": "", ",": "."}), PAYMENT
    )


def cost_amount(text: Column | str) -> Column:
    """Parse ``1.234,56`` or ``1,234.56``, treating the last separator as the decimal point."""
    has_decimal_comma = contains(substring_index(text, ".", -1), lit(","))
    normalized = when(
        has_decimal_comma, apply_replacements(text, {".": "", ",": "."})
    ).otherwise(apply_replacements(text, {",": ""}))
    return parse_decimal(normalized, COST)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(number, lit(0))


def to_money(amount: Column | str) -> Column:
    """Round to cents, treating null as zero."""
    return zero_if_null(amount).cast(MONEY)


def sum_payments(amount: Column | str) -> Column:
    """Sum payment amounts exactly; zero for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(PAYMENT_SUM)


def to_dollars(pesos: Column | str, rate: Column | str) -> Column:
    """Convert at ``rate`` pesos per dollar; null if the rate is null or zero."""
    return try_divide(pesos, rate).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
