"""Date, week and period helpers. A period is a month, represented by the date of its first day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    element_at,
    expr,
    floor,
    lit,
    lower,
    make_date,
    trim,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

from strataledger.functions.text import null_unless_fullmatch

# Spanish month names used in source files and reports, in calendar order.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# Valid year range for a period. This caps any list of periods at 13,200 entries.
FIRST_YEAR, LAST_YEAR = 1900, 2999

_MONTH_ARRAY_SQL = f"array{MONTH_NAMES}"
_DAY_MONTH_YEAR_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?:19|[2-9][0-9])[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def parse_month_name(name: str) -> int:
    """Parse a month name to 1-12, ignoring case and padding; raise ValueError if invalid."""
    normalized = name.strip(" ").lower()
    if normalized not in MONTH_NAMES:
        raise ValueError(
            f"{name!r} is not a month; use one of {', '.join(MONTH_NAMES)}."
        )
    return MONTH_NAMES.index(normalized) + 1


def parse_period(month: str, year: int) -> date:
    """Parse a job's month and year into a period; raise ValueError if either is invalid."""
    if not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(
            f"The year must be from {FIRST_YEAR} to {LAST_YEAR}, not {year}."
        )
    return date(year, parse_month_name(month), 1)


def parse_period_columns(
    month_col: str = "month_name", year_col: str = "period_year"
) -> Column:
    """Parse a period from month name and year columns; null if either is invalid."""
    month_number = array_position(expr(_MONTH_ARRAY_SQL), lower(trim(month_col)))
    is_valid = (month_number > 0) & col(year_col).between(FIRST_YEAR, LAST_YEAR)
    return when(is_valid, make_date(year_col, month_number, lit(1)))


def to_period(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_name(period: Column | str) -> Column:
    """Return the name of a period's month."""
    return element_at(expr(_MONTH_ARRAY_SQL), F.month(period))


def month_index(period: Column | str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(period) * 12 + F.month(period)


def bank_date(text: Column | str) -> Column:
    """Parse a ``d/M/yyyy`` date; null if it is malformed, invalid or before 1900."""
    return try_to_date(
        null_unless_fullmatch(trim(text), _DAY_MONTH_YEAR_PATTERN), "d/M/yyyy"
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / _SECONDS_PER_DAY))


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(date_col, dayofweek(date_col) - 1)


def week_of_year(date_col: Column | str) -> Column:
    """Return the non-ISO week number: week 1 starts on 1 January, later weeks on Sundays."""
    days = datediff(date_col, week_start(trunc(date_col, "year")))
    return (floor(days / 7) + 1).cast("int")


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Build a date filter with optional inclusive bounds. Supports predicate pushdown."""
    if start and end and end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}.")
    condition = lit(True)
    if start:
        condition &= col(date_col) >= start
    if end:
        condition &= col(date_col) <= end
    return condition


def in_year(date_col: str, year: int | None) -> Column:
    """Build a date filter for an optional year. Supports predicate pushdown."""
    return (
        lit(True)
        if year is None
        else in_date_range(date_col, date(year, 1, 1), date(year, 12, 31))
    )
