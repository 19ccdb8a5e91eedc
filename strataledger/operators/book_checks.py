"""Accounting checks: unit billing issues, shared accounts and income reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull

from strataledger.functions.numbers import PAYMENT_SUM, zero_if_null, sum_payments
from strataledger.operators.costs import BUILDING_PERIOD_KEY
from strataledger.operators.crosstabs import DOOR_COLUMNS
from strataledger.operators.keyed import skew_aware_join
from strataledger.operators.payments import monthly_totals
from strataledger.operators.residents import OWNER
from strataledger.operators.statement import building_income
from strataledger.session import materialize

# Conditions that prevent an active unit from being charged, paying or being contacted.
BILLING_ISSUE_CONDITIONS = {
    "no_share": "coefficient IS NULL OR coefficient <= 0",
    "no_account": "account_no IS NULL",
    "account_of_lower_unit": "unit_id > first_holder",
    "no_owner": "has_owner IS NOT TRUE",
    "no_email": "has_email IS NOT TRUE",
}


def billing_obstacles(
    buildings: DataFrame, units: DataFrame, links: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per billing issue (``obstacle``) for each active unit in an active building."""
    active_units = skew_aware_join(
        units.filter("active"),
        buildings.filter("active").select("building_id"),
        ["building_id"],
    )
    first_holders = active_units.groupBy("account_no").agg(
        F.min("unit_id").alias("first_holder")
    )
    resident_flags = (
        skew_aware_join(links, persons.select("person_id", "email"), ["person_id"])
        .groupBy("unit_id")
        .agg(
            bool_or(col("role") == OWNER).alias("has_owner"),
            bool_or(isnotnull("email")).alias("has_email"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in BILLING_ISSUE_CONDITIONS.items()
    )
    return (
        skew_aware_join(active_units, first_holders, ["account_no"], "left")
        .join(resident_flags, "unit_id", "left")
        .selectExpr(
            "*",
            f"stack({len(BILLING_ISSUE_CONDITIONS)}, {stack_args}) AS (obstacle, applies)",
        )
        .filter("applies")
        .select("unit_id", "obstacle", "building_id")
    )


def find_shared_accounts(
    payments: DataFrame, units: DataFrame, periods: DataFrame
) -> DataFrame:
    """Find accounts shared by multiple units, with the amount that each report overcounts.

    The statement counts a payment once per holder whose building has that billing period. The
    crosstab counts it once per holder whose door is in ``DOOR_COLUMNS``. Every occurrence after
    the first is reported as excess.
    """
    holder_counts = materialize(
        units.filter("account_no IS NOT NULL")
        .groupBy("account_no", "building_id")
        .agg(
            count("*").alias("units"),
            expr(f"count_if(door IN {(*DOOR_COLUMNS,)}) AS shown"),
        )
    )
    shared_accounts = (
        holder_counts.groupBy("account_no")
        .agg(
            *map(
                expr,
                ["sum(units) AS units", "count(*) AS buildings", "sum(shown) AS shown"],
            )
        )
        .filter("units > 1")
    )
    statement_counts = (
        skew_aware_join(
            holder_counts, shared_accounts.select("account_no"), ["account_no"]
        )
        .join(periods.select(*BUILDING_PERIOD_KEY), "building_id")
        .groupBy("account_no", "period")
        .agg(F.sum("units").alias("stated"))
    )
    monthly_payments = monthly_totals(payments, "account_no").join(
        statement_counts, ["account_no", "period"], "left"
    )
    return (
        shared_accounts.join(monthly_payments, "account_no", "left")
        .groupBy("account_no", "units", "buildings")
        .agg(
            zero_if_null(F.sum("payments")).alias("payments"),
            sum_payments("amount").alias("amount"),
            sum_payments(expr("amount * greatest(stated - 1, 0)")).alias(
                "statement_excess"
            ),
            sum_payments(expr("amount * greatest(shown - 1, 0)")).alias(
                "crosstab_excess"
            ),
        )
    )


def income_reconciliation(
    periods: DataFrame, payments: DataFrame, units: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Reconcile each statement's exact ``income`` with the amount credited to the building's bills.

    The difference either comes from closed units or is ``uncredited``: paid from an active unit's
    account, but credited to another unit's bill or received in an unbilled month.
    """
    income = building_income(
        monthly_totals(payments, "account_no"),
        units,
        income="true",
        closed_units="NOT active",
    )
    credited = (
        receipts.drop("building_id")
        .join(units.select("unit_id", "building_id"), "unit_id")
        .groupBy(*BUILDING_PERIOD_KEY)
        .agg(sum_payments("amount").alias("credited"))
    )
    return (
        periods.select(*BUILDING_PERIOD_KEY)
        .join(income, list(BUILDING_PERIOD_KEY), "left")
        .join(credited, list(BUILDING_PERIOD_KEY), "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"CAST(income - closed_units - credited AS {PAYMENT_SUM}) AS uncredited",
        )
    )
