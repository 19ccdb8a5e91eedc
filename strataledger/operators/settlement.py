"""Bill settlement metrics per bill, per building and month, and per owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from strataledger.functions.numbers import (
    MONEY,
    PAYMENT_SUM,
    to_money,
    sum_payments,
    safe_divide,
)
from strataledger.operators.costs import BUILDING_PERIOD_KEY
from strataledger.operators.keyed import last_per_key, skew_aware_join
from strataledger.operators.ordered import with_running_totals
from strataledger.operators.residents import get_owner_links
from strataledger.session import materialize

STATUSES = ("unpaid", "partial", "late", "grace", "on_time", "nothing_due")


def with_status(bills: DataFrame) -> DataFrame:
    """Add ``settled_on`` and ``status`` to bills that include their daily receipts.

    ``settled_on`` is the first date on which end-of-day cumulative payments cover the total.
    It is null if a later reversal leaves the bill outstanding.
    """
    settled_on = f"""CASE
        WHEN total <= 0 OR outstanding > 0 THEN NULL
        WHEN size(days) = 1 THEN days[0].paid_on
        ELSE aggregate(
            days,
            struct(CAST(0 AS {PAYMENT_SUM}) AS so_far, date(NULL) AS covered_on),
            (seen, day) -> struct(
                CAST(seen.so_far + day.amount AS {PAYMENT_SUM}) AS so_far,
                coalesce(
                    seen.covered_on,
                    if(CAST(seen.so_far + day.amount AS {MONEY}) >= total, day.paid_on, NULL)
                ) AS covered_on),
            seen -> seen.covered_on)
        END AS settled_on"""
    status = """CASE
        WHEN total <= 0 THEN 'nothing_due'
        WHEN paid <= 0 THEN 'unpaid'
        WHEN outstanding > 0 THEN 'partial'
        WHEN settled_on > second_due THEN 'late'
        WHEN settled_on > first_due THEN 'grace'
        ELSE 'on_time' END"""
    return bills.select("*", expr(settled_on)).withColumn("status", expr(status))


def get_latest_bills(bills: DataFrame, *columns: str) -> DataFrame:
    """Return the keys and the given columns of each unit's latest bill."""
    projected = bills.select("unit_id", "period", "building_id", *columns)
    return last_per_key(projected, ["unit_id"], ["period"])


def collection_rates(bills: DataFrame) -> DataFrame:
    """Aggregate due, collected and late amounts per building and period; requires daily receipts.

    Collected amounts are capped at each bill's total, so overpayments do not offset other debt.
    """
    late_amount = f"""aggregate(
        filter(days, day -> day.paid_on > first_due),
        CAST(0 AS {PAYMENT_SUM}),
        (so_far, day) -> CAST(so_far + day.amount AS {PAYMENT_SUM}))"""
    due = expr("sum(greatest(total, 0))")
    collected = expr("sum(greatest(least(paid, total), 0))")
    return (
        bills.withColumn("late", expr(late_amount))
        .groupBy(*BUILDING_PERIOD_KEY)
        .agg(
            count("*").alias("bills"),
            expr("count_if(outstanding > 0) AS open_bills"),
            to_money(due).alias("due"),
            to_money(collected).alias("collected"),
            safe_divide(collected, due).alias("collection_rate"),
            sum_payments(expr("amount - late")).alias("paid_in_time"),
            sum_payments("late").alias("paid_late"),
        )
    )


def unit_balances(bills: DataFrame) -> DataFrame:
    """Return each unit's latest balance, with interest and payments summed over all its bills."""
    return bills.groupBy("unit_id").agg(
        F.max("period").alias("period"),
        max_by("total", "period").alias("total"),
        max_by("outstanding", "period").alias("outstanding"),
        to_money(F.sum("interest")).alias("interest_to_date"),
        F.sum("payments").alias("payments"),
    )


def owner_balances(bills: DataFrame, links: DataFrame) -> DataFrame:
    """Rank each building's owners by the amount outstanding on their units' latest bills."""
    balances = (
        skew_aware_join(
            get_owner_links(links), get_latest_bills(bills, "outstanding"), ["unit_id"]
        )
        .groupBy("building_id", "person_id")
        .agg(
            count("*").alias("units"),
            to_money(expr("sum(greatest(outstanding, 0))")).alias("owed"),
            to_money(expr("sum(greatest(-outstanding, 0))")).alias("credit"),
        )
        .withColumn("most_first", -col("owed"))
    )
    ranked = with_running_totals(
        balances, ["building_id"], ["most_first", "person_id"], place=lit(1)
    )
    return ranked.selectExpr(
        "building_id", "person_id", "units", "owed", "credit", "int(place) AS place"
    )


def build_bill_notices(
    bills: DataFrame, links: DataFrame, persons: DataFrame, cost_lines: DataFrame
) -> DataFrame:
    """Join each unit's latest bill with its recipients and the building's cost lines."""
    recipients = (
        skew_aware_join(links, persons.select("person_id", "email"), ["person_id"])
        .groupBy("unit_id")
        .agg(sort_array(collect_set("email")).alias("recipients"))
    )
    latest_bills = materialize(get_latest_bills(bills, "first_due", "debt", "total"))
    line = struct(
        "slot", struct("cost_type", "subtype", "company", "amount").alias("line")
    )
    period_costs = (
        cost_lines.join(
            latest_bills.select(*BUILDING_PERIOD_KEY).distinct(),
            [*BUILDING_PERIOD_KEY],
            "left_semi",
        )
        .groupBy(*BUILDING_PERIOD_KEY)
        .agg(sort_array(collect_list(line))["line"].alias("cost_lines"))
    )
    notices = latest_bills.join(recipients, "unit_id", "left")
    return skew_aware_join(
        notices, period_costs, BUILDING_PERIOD_KEY, "left"
    ).selectExpr(
        "unit_id",
        *BUILDING_PERIOD_KEY,
        "first_due",
        "debt",
        "total",
        "coalesce(recipients, array()) AS recipients",
        "coalesce(cost_lines, array()) AS cost_lines",
    )
