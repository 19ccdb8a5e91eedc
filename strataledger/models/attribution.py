"""Attribute unmatched payments, from accounts not linked to any unit, to the most likely unit.

Each open bill has a few candidate amounts: the total, half, a rounded-up total, and so on. A unit's
matched payments show which of these it tends to pay, on which day of the month, and how reliably.
An unmatched payment is attributed to the most likely open bill in the same month. If an account
repeatedly matches one unit, its payments that match no bill are attributed to that unit too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, count_if, expr, max_by, struct, var_pop

from strataledger.functions.dates import to_period
from strataledger.functions.numbers import MONEY, to_money
from strataledger.operators.accounts import get_account_holders
from strataledger.operators.keyed import skew_aware_join, salted_join
from strataledger.session import materialize

# Maps each payment pattern to the SQL expression for its amount and its prior probability, before
# any of the unit's own payments are observed.
PAYMENT_PATTERNS = {
    "whole": ("total", 0.55),
    "new_charges": ("ordinary + extra", 0.10),
    "half": ("total * 0.5", 0.03),
    "half_of_charges": ("(ordinary + extra) * 0.5", 0.12),
    "rounded_up": ("ceil(total, -3)", 0.05),
    "charges_rounded_up": ("ceil(ordinary + extra, -3)", 0.05),
}
# Weight of a payment that equals the outstanding balance of a partially paid bill.
REMAINDER_WEIGHT = 0.5
# A unit's payment day is modelled as a normal distribution with a wide prior.
# A constant baseline keeps the likelihood of every day above zero.
PRIOR_DAY = 15
PRIOR_DAY_VARIANCE = 80
ANY_DAY_WEIGHT = 0.003
# Monthly background rate at which an amount is paid unrelated to any bill, added to the count of
# other unmatched payments of that amount. The rate is much higher for round amounts.
BY_CHANCE, ROUND_BY_CHANCE = 0.006, 1.0
# Minimum mean confidence across an account's payments to link it to a unit, and a pseudocount of
# votes reserved for units that no payment has matched.
MIN_ACCOUNT_SUPPORT = 0.04
UNSEEN_UNIT_VOTES = 0.25

_PAYMENT_GROUP_KEY = ["period", "pesos", "paid_on"]
# Weights are compared as fixed-point integers with this scale factor.
_FIXED_POINT_SCALE = "1e12"


def attribute_payments(
    payments: DataFrame, units: DataFrame, bills: DataFrame
) -> DataFrame:
    """Propose a unit (or nulls) for each payment from an unlinked account; requires daily receipts.

    ``evidence`` is 'amount', 'account' or 'none', and ``confidence`` ranges from 0 to 1.
    """
    linked_accounts = get_account_holders(units).select("account_no")
    unmatched_payments = materialize(
        salted_join(
            payments, linked_accounts, ["account_no"], "payment_id", "left_anti"
        ).select(
            "payment_id",
            "account_no",
            "paid_on",
            "amount",
            to_period("paid_on").alias("period"),
            to_money("amount").alias("pesos"),
        )
    )
    amount_matches = materialize(
        skew_aware_join(
            unmatched_payments,
            _match_payments_to_bills(unmatched_payments, bills),
            _PAYMENT_GROUP_KEY,
            "left",
        )
    )
    evidence_sql = """CASE
        WHEN by_account.confidence > coalesce(by_amount.confidence, 0) THEN 'account'
        WHEN by_amount IS NOT NULL THEN 'amount'
        ELSE 'none' END"""
    return (
        skew_aware_join(
            amount_matches, _find_dominant_units(amount_matches), ["account_no"], "left"
        )
        .withColumn("evidence", expr(evidence_sql))
        .withColumn("proposal", expr("if(evidence = 'account', by_account, by_amount)"))
        .select(
            "payment_id", "account_no", "paid_on", "amount", "proposal.*", "evidence"
        )
    )


def _expected_amounts(bills: DataFrame) -> DataFrame:
    """Return each open bill's distinct candidate amounts, weighted by the unit's payment history."""
    unit_window = Window.partitionBy("unit_id")
    first_payment_day = expr("day(get(days, 0).paid_on)")
    pattern_counts = {
        pattern: count_if(expr(f"abs(get(days, 0).amount - ({amount})) <= 0.01")).over(
            unit_window
        )
        for pattern, (amount, _) in PAYMENT_PATTERNS.items()
    }
    unit_stats = {
        "months_paid": count(first_payment_day).over(unit_window),
        "months_billed": count("*").over(unit_window),
        "usual_day": avg(first_payment_day).over(unit_window),
        "day_variance": var_pop(first_payment_day).over(unit_window),
    }
    patterns = {
        pattern: (
            f"CAST({amount} AS {MONEY})",
            f"double(({pattern} + {prior}) / (months_paid + 1))",
        )
        for pattern, (amount, prior) in PAYMENT_PATTERNS.items()
    } | {"remainder": ("outstanding", f"if(paid > 0, {REMAINDER_WEIGHT}D, 0D)")}
    stack_args = [
        f"{pattern}_pesos, {_pooled_pattern_weight_sql(pattern, list(patterns))}"
        for pattern in patterns
    ]
    prior_variance_sql = f"{PRIOR_DAY_VARIANCE} / (months_paid + 1)"
    return (
        bills.withColumns(pattern_counts | unit_stats)
        .filter("outstanding > 0")
        .withColumns(
            {
                f"{pattern}_pesos": expr(amount)
                for pattern, (amount, _) in patterns.items()
            }
        )
        .withColumns(
            {
                f"{pattern}_habit": expr(weight)
                for pattern, (_, weight) in patterns.items()
            }
        )
        .selectExpr(
            "unit_id",
            "building_id",
            "period",
            "(months_paid + 1) / (months_billed + 1) AS reliability",
            f"coalesce(usual_day, {PRIOR_DAY}) AS usual_day",
            f"sqrt(coalesce(day_variance, 0) + {prior_variance_sql}) AS day_spread",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pesos, habit)",
        )
        .filter("pesos > 0 AND habit > 0")
    )


def _pooled_pattern_weight_sql(pattern: str, patterns: list[str]) -> str:
    """Build SQL that sums the weights of equal-amount patterns into the first; the rest get 0."""
    same_amount = {other: f"{other}_pesos = {pattern}_pesos" for other in patterns}
    is_duplicate_sql = (
        " OR ".join(same_amount[other] for other in patterns[: patterns.index(pattern)])
        or "false"
    )
    total_weight_sql = " + ".join(
        f"if({same_amount[other]}, {other}_habit, 0D)" for other in patterns
    )
    return f"if({is_duplicate_sql}, 0D, {total_weight_sql})"


def _match_payments_to_bills(
    unmatched_payments: DataFrame, bills: DataFrame
) -> DataFrame:
    """Select the most likely unit for each distinct amount and date among unmatched payments.

    Payments are grouped by amount and date, so each candidate amount joins to at most 31 rows
    regardless of payment volume, and no candidate needs to be dropped. Candidates are aggregated
    as they stream out of the join, so a task never buffers or sorts them.
    """
    normal_pdf_sql = "exp(-pow((day(paid_on) - usual_day) / day_spread, 2) / 2) / day_spread / sqrt(2 * pi())"
    day_likelihood_sql = f"({ANY_DAY_WEIGHT} + {normal_pdf_sql})"
    other_count_sql = "sum(count) OVER (PARTITION BY period, pesos) - 1"
    background_rate_sql = f"({other_count_sql} + if(pesos % 100 = 0, {ROUND_BY_CHANCE}D, {BY_CHANCE}D)) / 31"
    payment_groups = (
        unmatched_payments.groupBy(*_PAYMENT_GROUP_KEY)
        .count()
        .withColumn("chance", expr(background_rate_sql))
    )
    weight_sql = f"bigint(habit * reliability * {day_likelihood_sql} * {_FIXED_POINT_SCALE} + 0.5D)"
    # Rank by weight, then lowest id, packed into one number; a struct would force a sort aggregate.
    rank_sql = f"CAST(weight AS decimal(17,0)) * {2**64} - unit_id"
    confidence_sql = (
        f"round(max(weight) / (sum(double(weight)) + chance * {_FIXED_POINT_SCALE}), 6)"
    )
    return (
        skew_aware_join(_expected_amounts(bills), payment_groups, ["period", "pesos"])
        .withColumn("weight", expr(weight_sql))
        .withColumn("rank", expr(rank_sql))
        .groupBy(*_PAYMENT_GROUP_KEY, "chance")
        .agg(
            *(max_by(name, "rank").alias(name) for name in ("unit_id", "building_id")),
            expr(confidence_sql).alias("confidence"),
        )
        .select(
            *_PAYMENT_GROUP_KEY,
            struct("unit_id", "building_id", "confidence").alias("by_amount"),
        )
    )


def _find_dominant_units(amount_matches: DataFrame) -> DataFrame:
    """Find accounts whose payments consistently match one unit; pooled accounts have no such unit.

    Each unit's best match is excluded from its votes so that a single payment cannot confirm itself.
    """
    votes_sql = "sum(by_amount.confidence) - max(by_amount.confidence)"
    return (
        amount_matches.groupBy(
            "account_no", "by_amount.unit_id", "by_amount.building_id"
        )
        .agg(
            count("*").alias("payments"),
            expr(f"round(coalesce({votes_sql}, 0), 6) AS votes"),
        )
        .groupBy("account_no")
        .agg(
            expr(
                "min_by(struct(unit_id, building_id), struct(-votes, unit_id)) AS best"
            ),
            expr("max(votes) / sum(payments) AS support"),
            expr(
                f"round(max(votes) / (sum(votes) + {UNSEEN_UNIT_VOTES}), 6) AS confidence"
            ),
        )
        .filter(f"support >= {MIN_ACCOUNT_SUPPORT} AND confidence > 0.5")
        .select("account_no", struct("best.*", "confidence").alias("by_account"))
    )
