"""Business day arithmetic and the billing calendar.

Weekdays are indexed so that Friday and the following Monday are consecutive. Weekends are then
skipped arithmetically, and each holiday in the range adds one to the index. There is no lookahead
limit, so any number of consecutive non-business days is supported. Holidays are stored as distinct
dates, so their count is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from strataledger.functions.dates import parse_period_columns
from strataledger.operators.keyed import first_per_key

# Bills are issued on this business day of their month.
ISSUE_BUSINESS_DAY = 5

_EPOCH_MONDAY = date(2001, 1, 1)


def parse_billing_runs(billing_runs: DataFrame) -> DataFrame:
    """Add ``period`` to each billing run; it is null if the month or year is invalid."""
    return billing_runs.withColumn("period", parse_period_columns())


def build_billing_calendar(
    runs: DataFrame, holidays: DataFrame, issue_day: int = ISSUE_BUSINESS_DAY
) -> DataFrame:
    """Compute each period's issue and due dates using its first run from ``parse_billing_runs``."""
    first_runs = first_per_key(
        runs.filter("period IS NOT NULL"), ["period"], ["run_id"]
    )
    return _with_holiday_indices(first_runs, holidays).selectExpr(
        "period",
        "run_id",
        f"{_nth_business_day_sql('period', issue_day)} AS issued_on",
        f"{_nth_business_day_sql('first_due', 1)} AS first_due",
        f"{_nth_business_day_sql('second_due', 1)} AS second_due",
    )


def with_business_day(
    df: DataFrame, date_col: str, holidays: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the first business day on or after ``date_col``, preserving nulls."""
    next_business_days = _with_holiday_indices(
        _weekday_holidays(holidays).distinct(), holidays
    ).selectExpr(
        f"holiday_on AS {output_col}",
        f"{_nth_business_day_sql('holiday_on', 1)} AS _reopens_on",
    )
    weekend_adjusted = expr(
        f"if(weekday({date_col}) < 5, {date_col}, next_day({date_col}, 'Monday'))"
    )
    return (
        df.withColumn(output_col, weekend_adjusted)
        .join(broadcast(next_business_days), output_col, "left")
        .select(*df.columns, coalesce("_reopens_on", output_col).alias(output_col))
    )


def _weekday_holidays(holidays: DataFrame) -> DataFrame:
    return holidays.filter("weekday(holiday_on) < 5").select("holiday_on")


def _with_holiday_indices(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``_days_off``: the sorted weekday indices of all holidays that fall on a weekday."""
    indices_sql = f"sort_array(collect_set({_weekday_index_sql('holiday_on')}))"
    holiday_indices = _weekday_holidays(holidays).selectExpr(indices_sql).scalar()
    return df.select("*", holiday_indices.alias("_days_off"))


def _weekday_index_sql(date_col: str) -> str:
    """Return SQL for the index of the first weekday on or after ``date_col``."""
    return f"(floor(datediff({date_col}, DATE'{_EPOCH_MONDAY}') / 7) * 5 + least(weekday({date_col}), 5))"


def _nth_business_day_sql(date_col: str, n: int) -> str:
    """Return SQL for the ``n``-th business day on or after ``date_col``."""
    start_index_sql = _weekday_index_sql(date_col)
    return f"""aggregate(
        _days_off,
        {start_index_sql} + {n - 1},
        (reached, day_off) -> reached + if(day_off >= {start_index_sql} AND day_off <= reached, 1, 0),
        reached -> date_add(DATE'{_EPOCH_MONDAY}', int(floor(reached / 5) * 7 + pmod(reached, 5))))"""
