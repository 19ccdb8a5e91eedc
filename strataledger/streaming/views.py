"""Materialized views over the payment stream, updated incrementally for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from strataledger.functions.dates import to_utc_date, week_start
from strataledger.functions.numbers import zero_if_null, sum_payments
from strataledger.operators import billing, matching, settlement, statement
from strataledger.operators.payment_pairs import REVERSAL_WINDOW_DAYS, pair_reversals
from strataledger.operators.payments import LATE_AFTER_DAYS, filter_dated_payments
from strataledger.session import materialize
from strataledger.sources import tables
from strataledger.sources.ledger import Ledger
from strataledger.sources.tables import Table
from strataledger.streaming import tables as live
from strataledger.streaming.changes import Changes, increment_totals

_ACCOUNT_PERIOD_KEY = ["account_no", "period"]
_MAX_DAYS_IN_MONTH = 31
_CUMULATIVE_COLUMNS = ("interest_to_date", "payments")


@dataclass(frozen=True)
class View:
    """A materialized view stored in the ``writes`` tables and updated incrementally by ``revise``.

    ``revise`` receives the batch's changes for each table in ``follows``. If another job modifies
    one of those tables, or a lookup table in ``reads``, the view is fully rebuilt.
    """

    name: str
    revise: Callable[..., None]
    writes: tuple[Table, ...]
    reads: tuple[Table, ...] = ()
    follows: tuple[Table, ...] = (tables.PAYMENTS,)


def _update_weekly_income(ledger: Ledger, payments: Changes) -> None:
    """Apply payment deltas to weekly income. The table is small (a row per week), so overwrite it."""
    delay_days = datediff(to_utc_date("received_at"), "paid_on")
    deltas = payments.signed.filter("paid_on IS NOT NULL").select(
        week_start("paid_on").alias("week_start"),
        col("sign").alias("payments"),
        expr("if(sign > 0, amount, -amount) AS amount"),
        when(delay_days > LATE_AFTER_DAYS, col("sign"))
        .otherwise(0)
        .alias("late_payments"),
    )
    totals = (
        deltas.unionByName(ledger.read(live.WEEKLY_INCOME).drop("four_week_amount"))
        .groupBy("week_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payments", "amount", "late_payments")
            )
        )
        .filter("payments > 0")
    )
    rolling_window = Window.orderBy(unix_date("week_start")).rangeBetween(-3 * 7, 0)
    ledger.replace(
        live.WEEKLY_INCOME,
        totals.withColumn("four_week_amount", F.sum("amount").over(rolling_window)),
    )


def _update_bill_receipts(ledger: Ledger, payments: Changes) -> None:
    """Re-aggregate receipts for affected bills, since min/max dates do not support retraction."""
    changed_payments = filter_dated_payments(payments.signed)
    period_payments = ledger.read(tables.PAYMENTS, payments.months)
    units = ledger.read(tables.UNITS).transform(
        payments.narrowing(changed_payments, "account_no")
    )
    bills = payments.narrowing(units, "unit_id")(
        ledger.read(tables.BILLS, payments.months)
    )
    targets = materialize(
        matching.resolve_payment_targets(matching.collect_billed_periods(units, bills))
    )

    # A bill whose only payment was retracted needs a zero-count row so the upsert deletes it.
    retracted_keys = filter_dated_payments(payments.withdrawn).select(
        *_ACCOUNT_PERIOD_KEY
    )
    totals = (
        filter_dated_payments(period_payments)
        .transform(payments.narrowing(changed_payments, *_ACCOUNT_PERIOD_KEY))
        .unionByName(retracted_keys, allowMissingColumns=True)
        .groupBy(*_ACCOUNT_PERIOD_KEY)
        .agg(
            count("payment_id").alias("payments"),
            sum_payments("amount").alias("amount"),
            F.min("paid_on").alias("first_paid_on"),
            F.max("paid_on").alias("last_paid_on"),
        )
    )
    receipts = matching.credit_to_bills(totals, targets)
    ledger.upsert(live.BILL_RECEIPTS, receipts, removed="payments = 0")

    _delete_retracted_payments(ledger, live.SUSPENSE, payments)
    unmatched = matching.with_bill(payments.added, targets).filter("unit_id IS NULL")
    ledger.append(live.SUSPENSE, unmatched)


def _update_unit_balances(ledger: Ledger, payments: Changes) -> None:
    """Recompute bills and unit balances for affected accounts from the earliest changed month."""
    increment_totals(ledger, live.ACCOUNT_MONTHS, _compute_monthly_deltas(payments))
    filter_affected_accounts = payments.narrowing(payments.signed, "account_no")
    units = filter_affected_accounts(ledger.read(tables.UNITS))
    totals = filter_affected_accounts(payments.read_since(ledger, live.ACCOUNT_MONTHS))
    periods = payments.narrowing(units, "building_id")(
        payments.read_since(ledger, tables.PERIODS)
    )
    lookback_bills, stale_bills, balances = map(
        payments.narrowing(units, "unit_id"),
        (
            payments.read_since(ledger, live.RESTATED_BILLS, _MAX_DAYS_IN_MONTH),
            payments.read_since(ledger, live.RESTATED_BILLS),
            ledger.read(live.UNIT_BALANCES),
        ),
    )

    schedule = billing.build_billing_schedule(periods, ledger.read(tables.CALENDAR))
    scheduled_units = billing.scheduled_units(units, schedule)
    receipts = matching.credit_to_bills(
        totals, matching.resolve_payment_targets(scheduled_units)
    )
    opening_balances = lookback_bills.selectExpr(
        "unit_id", "period", "outstanding AS total"
    )
    bills = billing.roll_forward(scheduled_units, receipts, opening_balances)
    bills = materialize(bills.select(*live.RESTATED_BILLS.columns))
    ledger.upsert(live.RESTATED_BILLS, bills)
    ledger.upsert(live.UNIT_BALANCES, _with_prior_totals(bills, balances, stale_bills))


def _with_prior_totals(
    bills: DataFrame, balances: DataFrame, stale_bills: DataFrame
) -> DataFrame:
    """Aggregate new bills per unit and add the stored running totals, net of ``stale_bills``."""
    prior_totals = (
        balances.select("unit_id", "interest_to_date", "payments")
        .union(stale_bills.selectExpr("unit_id", "-interest", "-payments"))
        .groupBy("unit_id")
        .agg(
            struct(*(F.sum(name).alias(name) for name in _CUMULATIVE_COLUMNS)).alias(
                "earlier"
            )
        )
    )
    totals = {
        name: col(name) + zero_if_null(f"earlier.{name}")
        for name in _CUMULATIVE_COLUMNS
    }
    return (
        settlement.unit_balances(bills)
        .join(prior_totals, "unit_id", "left")
        .withColumns(totals)
    )


def _update_reversals(ledger: Ledger, payments: Changes) -> None:
    """Rematch reversals for each account and absolute amount with an added or retracted payment."""
    abs_amount = {"size": F.abs("amount")}
    recent_payments = payments.read_since(ledger, tables.PAYMENTS, REVERSAL_WINDOW_DAYS)
    candidates = recent_payments.withColumns(abs_amount).transform(
        payments.narrowing(
            payments.signed.withColumns(abs_amount), "account_no", "size"
        )
    )
    _delete_retracted_payments(ledger, live.REVERSALS, payments)
    is_affected = lit(True) if payments.whole else col("paid_on") >= payments.earliest
    ledger.upsert(live.REVERSALS, pair_reversals(candidates).filter(is_affected))


def _update_statement(ledger: Ledger, payments: Changes, reports: Changes) -> None:
    """Update affected statements. Income is stored for every month in case costs arrive later."""
    deltas = materialize(
        statement.building_income(
            _compute_monthly_deltas(payments), ledger.read(tables.UNITS)
        )
    )
    increment_totals(ledger, live.BUILDING_INCOME, deltas)
    affected_ids = deltas.select("building_id").unionByName(
        reports.added.select("building_id")
    )
    periods, income = map(
        reports.narrowing(affected_ids, "building_id"),
        (ledger.read(tables.PERIODS), ledger.read(live.BUILDING_INCOME)),
    )
    ledger.upsert(tables.STATEMENT, statement.financial_statement(periods, income))


def _compute_monthly_deltas(payments: Changes) -> DataFrame:
    by_account_period = filter_dated_payments(payments.signed).groupBy(
        *_ACCOUNT_PERIOD_KEY
    )
    return by_account_period.agg(
        F.sum("sign").alias("payments"),
        sum_payments(expr("if(sign > 0, amount, -amount)")).alias("amount"),
    )


def _delete_retracted_payments(ledger: Ledger, table: Table, payments: Changes) -> None:
    if not payments.whole:
        filter_retracted = payments.narrowing(payments.withdrawn, "payment_id")
        ledger.upsert(
            table, filter_retracted(ledger.read(table, payments.months)), removed="true"
        )


WEEKLY_INCOME = View(
    "weekly_income", _update_weekly_income, writes=(live.WEEKLY_INCOME,)
)
BILL_RECEIPTS = View(
    "bill_receipts",
    _update_bill_receipts,
    writes=(live.BILL_RECEIPTS, live.SUSPENSE),
    reads=(tables.UNITS, tables.BILLS),
)
UNIT_BALANCES = View(
    "unit_balances",
    _update_unit_balances,
    writes=(live.UNIT_BALANCES, live.ACCOUNT_MONTHS),
    reads=(tables.UNITS, tables.PERIODS, tables.CALENDAR),
)
REVERSALS = View("reversals", _update_reversals, writes=(live.REVERSALS,))
STATEMENT = View(
    "statement",
    _update_statement,
    writes=(tables.STATEMENT, live.BUILDING_INCOME),
    reads=(tables.UNITS,),
    follows=(tables.PAYMENTS, tables.PERIODS),
)

PAYMENT_VIEWS = (WEEKLY_INCOME, BILL_RECEIPTS, UNIT_BALANCES, REVERSALS)
