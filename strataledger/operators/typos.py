"""Fuzzy matching of mistyped account numbers and building names without a cross join.

Two distinct strings differ at one position if and only if masking it makes them equal. Each string
is masked at every position, and an equi-join on the masks finds all such pairs. Strings sharing a
mask differ in a single character, so the alphabet size bounds their number. Long names are masked
in multi-character segments, which keeps the cost linear in the name's length.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strataledger.functions.numbers import zero_if_null
from strataledger.functions.text import normalize_name
from strataledger.operators.accounts import get_account_holders
from strataledger.operators.buildings import build_building_lookup
from strataledger.operators.keyed import union_all
from strataledger.session import materialize

NAME_SEGMENTS = 48


def suggest_accounts(unknown_accounts: DataFrame, units: DataFrame) -> DataFrame:
    """Pair each unknown account with every unit account that differs from it in one digit."""
    known = get_account_holders(units).selectExpr(
        "account_no AS suggested_account", "unit_id"
    )
    return (
        _generate_digit_masks(unknown_accounts, "account_no")
        .join(_generate_digit_masks(known, "suggested_account"), "mask")
        .select("account_no", "suggested_account", "unit_id", "payments", "amount")
    )


def _generate_digit_masks(df: DataFrame, column: str) -> DataFrame:
    positions = df.selectExpr("*", f"explode(sequence(1, length({column}))) AS place")
    return positions.selectExpr(
        *df.columns, f"overlay({column} PLACING '?' FROM place) AS mask"
    )


def suggest_buildings(dfs: Iterable[DataFrame], buildings: DataFrame) -> DataFrame:
    """List the unknown building names in ``dfs``, with suggestions at edit distance one.

    Masks are hashed to keep the shuffle small for long names; candidate pairs are then verified.
    """
    known = materialize(build_building_lookup(buildings))
    unknown = materialize(
        union_all(
            df.select(normalize_name("building_name").alias("name_key")) for df in dfs
        )
        .dropna()
        .groupBy("name_key")
        .count()
        .join(known, "name_key", "left_anti")
        .selectExpr(
            "name_key AS unknown_name",
            "count AS lines",
            "xxhash64(name_key) AS name_hash",
        )
    )
    suggestions = (
        _generate_name_masks(unknown, "unknown_name", "name_hash", leeway=1)
        .join(_generate_name_masks(known, "name_key", "building_id", leeway=0), "mask")
        .select("name_hash", "building_id")
        .distinct()
        .join(unknown, "name_hash")
        .join(known, "building_id")
        .transform(_filter_one_edit_apart, "unknown_name", "name_key")
        .groupBy("unknown_name")
        .agg(
            count("*").alias("found"),
            F.min("building_id").alias("suggested_building_id"),
        )
    )
    return unknown.join(suggestions, "unknown_name", "left").select(
        "unknown_name",
        "lines",
        zero_if_null("found").alias("candidates"),
        "suggested_building_id",
    )


def _filter_one_edit_apart(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Filter pairs of distinct strings to those that match after their first mismatch.

    Uses binary search, as Spark's ``levenshtein`` takes quadratic time even with a threshold.
    """
    probe = "same + shiftleft(1, power)"
    step = f"(same, power) -> if(left({one}, {probe}) = left({other}, {probe}), {probe}, same)"
    suffix, other_suffix = (
        f"substring({a}, same + if(length({a}) < length({b}), 1, 2))"
        for a, b in ((one, other), (other, one))
    )
    powers = f"sequence(int(ceil(log2(length({one})))), 0)"
    return pairs.filter(
        f"aggregate({powers}, 0, {step}, same -> {suffix} = {other_suffix})"
    )


def _generate_name_masks(
    df: DataFrame, name_col: str, id_col: str, leeway: int
) -> DataFrame:
    """Hash the prefix and suffix around each segment, for lengths within ``leeway`` of the name's.

    A single edit affects one segment of the correct name, leaving the prefix and suffix unchanged.
    """
    sizes = f"sequence(greatest(length({name_col}) - {leeway}, 1), length({name_col}) + {leeway})"
    prefix = f"left({name_col}, piece * size div pieces)"
    suffix = f"right({name_col}, size - (piece + 1) * size div pieces)"
    return (
        df.selectExpr("*", f"explode({sizes}) AS size")
        .selectExpr("*", f"least(size, {NAME_SEGMENTS}) AS pieces")
        .selectExpr("*", "explode(sequence(0L, pieces - 1)) AS piece")
        .selectExpr(id_col, f"xxhash64(size, piece, {prefix}, {suffix}) AS mask")
    )
