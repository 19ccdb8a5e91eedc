"""Unit account statements: running balances and allocation of payments to charges.

A collection agent's payments can skew the data towards one unit, so running totals are
partitioned by row range rather than by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from strataledger.functions.dates import FIRST_YEAR, LAST_YEAR
from strataledger.functions.numbers import PAYMENT, PAYMENT_SUM
from strataledger.operators.arrears import unit_history_window
from strataledger.operators.keyed import salted_join
from strataledger.operators.ordered import with_running_totals

# A bill's charge types, in statement order.
CHARGE_KINDS = ("ordinary", "extra", "interest")


def unit_ledger(bills: DataFrame, matched_payments: DataFrame) -> DataFrame:
    """List each unit's charges and payments by date, charges first, with a running balance."""
    structs = ", ".join(
        f"struct('{kind}' AS kind, {kind} AS amount)" for kind in CHARGE_KINDS
    )
    charges = (
        bills.selectExpr(
            "unit_id",
            "issued_on",
            "period",
            f"posexplode(array({structs})) AS (position, charge)",
        )
        .filter("charge.amount != 0")
        .selectExpr(
            "unit_id",
            "issued_on AS entry_date",
            "bigint(NULL) AS payment_id",
            f"unix_date(period) * {len(CHARGE_KINDS)} + position AS turn",
            "charge.kind",
            f"CAST(charge.amount AS {PAYMENT_SUM}) AS amount",
        )
    )
    payments = matched_payments.filter("unit_id IS NOT NULL").selectExpr(
        "unit_id",
        "paid_on AS entry_date",
        "payment_id",
        "0 AS turn",
        "'payment' AS kind",
        f"CAST(-amount AS {PAYMENT_SUM}) AS amount",
    )
    entries = with_running_totals(
        charges.unionByName(payments),
        ["unit_id"],
        ["entry_date", "payment_id", "turn"],
        entry_no=lit(1),
        balance=col("amount"),
    )
    return entries.selectExpr(
        "unit_id",
        "entry_no",
        "entry_date",
        "kind",
        "payment_id",
        "amount",
        f"CAST(balance AS {PAYMENT_SUM}) AS balance",
    )


def allocate_oldest_first(bills: DataFrame, matched_payments: DataFrame) -> DataFrame:
    """Allocate each payment to monthly charges, oldest outstanding charge first (FIFO).

    Each payment and each charge is an interval of the unit's cumulative paid or charged amount.
    The applied amount is the overlap of the two intervals, so no iteration is needed. Binary
    search finds each payment's first and last charge, and only that range is exploded.
    """
    charges = (
        bills.selectExpr("unit_id", "period", "ordinary + extra + interest AS worth")
        .filter("worth > 0")
        .withColumn("charged", F.sum("worth").over(unit_history_window()))
        .groupBy("unit_id")
        .agg(expr(f"""sort_array(collect_list(struct(
                    period AS charge_period,
                    CAST(charged - worth AS {PAYMENT_SUM}) AS charged_before,
                    CAST(charged AS {PAYMENT_SUM}) AS charged_after))) AS charges"""))
    )
    credits = matched_payments.filter("unit_id IS NOT NULL AND amount > 0")
    payments = with_running_totals(
        credits.select("payment_id", "unit_id", "paid_on", "amount"),
        ["unit_id"],
        ["paid_on", "payment_id"],
        paid_after=col("amount"),
    ).selectExpr(
        "payment_id",
        "unit_id",
        "paid_on",
        f"CAST(paid_after - amount AS {PAYMENT_SUM}) AS paid_before",
        f"CAST(paid_after AS {PAYMENT_SUM}) AS paid_after",
    )
    overlap = "least(paid_after, charged_after) - greatest(paid_before, charged_before)"
    return (
        salted_join(payments, charges, ["unit_id"], "payment_id")
        .transform(_count_charges, "settled", "charged_after <= paid_before")
        .transform(_count_charges, "reached", "charged_before < paid_after")
        .withColumn("charges", expr("slice(charges, settled + 1, reached - settled)"))
        .selectExpr("* EXCEPT (charges)", "inline_outer(charges)")
        .filter("charge_period IS NOT NULL")
        .selectExpr(
            "payment_id",
            "charge_period",
            "unit_id",
            "paid_on",
            f"CAST({overlap} AS {PAYMENT}) AS applied",
        )
    )


def _count_charges(rows: DataFrame, name: str, condition: str) -> DataFrame:
    """Count the leading ``charges`` elements that satisfy ``condition``, using binary search."""
    rows = rows.withColumn(name, lit(0))
    for power in reversed(range((12 * (LAST_YEAR - FIRST_YEAR + 1)).bit_length())):
        probe = f"{name} + {2**power}"
        step = f"if(get(charges, {probe} - 1).{condition}, {probe}, {name})"
        rows = rows.withColumn(name, expr(step))
    return rows
