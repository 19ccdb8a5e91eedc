"""Licence detection with prioritised regex rules, using only built-in Spark functions.

A single-pass keyword prefilter selects the candidate rules to run on each document. Each match is
an interval of word offsets. A match is suppressed (``overruled``) if it overlaps a higher-priority
match or is contained in one of equal priority. Only matches are shuffled, never the document text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from strataledger.llm.documents import row_key, text
from strataledger.llm.license_rules import CONFIDENCE, RULES, Priority, Rule
from strataledger.operators.keyed import with_optimizer_barrier

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# The Kelvin sign and the dotted capital I, which Spark's lower() converts to ASCII letters.
_NON_ASCII_CAPITALS = "\u212a\u0130"
_RULE_TYPE = "struct<label: string, pattern: string, priority: int, base: boolean, score: double>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licence statements and return one summary row per input row.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` and the
    unsuppressed ``detections``. The base columns cover all base rule matches, with positions given
    as zero-based word offsets. ``labels`` is the union of the base and detection labels; both label
    columns are sorted and comma-separated. ``score`` is the highest detection confidence.

    Words are runs of ASCII letters, digits and non-ASCII characters; text length is unlimited.
    Null, empty or unmatched text yields empty labels, null positions and a score of 0. Ties between
    matches go to the earlier rule. Rows with null or duplicate ids are preserved, each with its own
    result. Empty input returns an empty DataFrame.
    """
    resolved_matches = _resolve_overlaps(
        _find_matches(_prefilter_by_keyword(docs, rules), rules)
    )
    base_filter = "FILTER (WHERE rule.base)"
    detection_filter = "FILTER (WHERE NOT overruled AND rule.label IS NOT NULL)"
    summary = resolved_matches.groupBy("row_key").agg(
        *map(
            expr,
            [
                "max(copies) AS copies",
                "bigint(max(n_words)) AS n_words",
                f"count(*) {base_filter} AS n_base",
                f"min(start) {base_filter} AS first_word",
                f"max(start) {base_filter} AS last_word",
                f"collect_set(rule.label) {base_filter} AS base_labels",
                f"coalesce(max(rule.score) {detection_filter}, 0d) AS score",
                f"sort_array(collect_list(struct(start, end, rule.label)) {detection_filter}) AS detections",
            ],
        )
    )
    return summary.withColumn("copy", expr("explode(sequence(1, copies))")).selectExpr(
        "row_key.doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(sort_array(base_labels), ',') AS base_labels",
        "array_join(sort_array(array_union(base_labels, detections.label)), ',') AS labels",
        "score",
        "detections",
    )


def _prefilter_by_keyword(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per document and candidate rule, selected by keyword.

    A document with no candidates gets a single row with a null rule index. In the ``normal``
    column, each word is preceded by exactly one space, so words can be counted by counting spaces.
    """
    keyword_to_rule_ids: dict[str, list[int]] = {}
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_to_rule_ids.setdefault(keyword, []).append(rule_id)
    keyword_index = _nested_literal(keyword_to_rule_ids, "map<string, array<int>>")

    sanitized = text()
    for letter in _NON_ASCII_CAPITALS:
        sanitized = replace(sanitized, lit(letter), lit("\ufffd"))
    padded = concat(lit(" "), lower(sanitized), lit(" "))
    normalized = regexp_replace(padded, f"[{_SEPARATORS}]+", " ").alias("normal")
    keywords = array_intersect("words", map_keys(keyword_index)).alias("keywords")
    candidate_rule_ids = transform("keywords", lambda word: keyword_index[word])
    return (
        docs.select(with_optimizer_barrier(row_key(), normalized))
        .withColumn("words", split("normal", " "))
        .select(
            with_optimizer_barrier(
                "row_key", "normal", expr("size(words) - 2 AS n_words"), keywords
            )
        )
        .withColumn("numbers", array_distinct(flatten(candidate_rule_ids)))
        .select(
            "row_key", "n_words", "normal", explode_outer("numbers").alias("number")
        )
    )


def _find_matches(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the candidate rules and compute each match's ``start`` and ``end`` word offsets."""
    rule_records = [
        dict(
            rule._asdict(),
            pattern=f" (?:{rule.pattern})(?= )",
            score=CONFIDENCE[rule.priority],
        )
        for rule in rules
    ]
    rule = get(_nested_literal(rule_records, f"array<{_RULE_TYPE}>"), col("number"))

    def count_words(parts: Column) -> Column:
        return transform(
            parts,
            lambda part: octet_length(part) - octet_length(replace(part, lit(" "))),
        )

    match_arrays = candidates.select(
        "row_key",
        "n_words",
        "number",
        count_words(regexp_extract_all("normal", rule.pattern, 0)).alias("length"),
        "normal",
    ).withColumn(
        "gap", when(size("length") > 0, count_words(split("normal", rule.pattern)))
    )
    matches = (
        match_arrays.selectExpr(
            "row_key",
            "n_words",
            "number",
            "posexplode_outer(slice(arrays_zip(gap, length), 1, size(length))) AS (turn, step)",
        )
        .groupBy("row_key", "n_words", "number", "turn", "step.gap", "step.length")
        .agg(count("*").alias("copies"))
        .repartition("row_key")
    )
    cumulative_window = Window.partitionBy("row_key", "number").orderBy("turn")
    return matches.select(
        "*",
        when(col("turn").isNotNull(), rule).alias("rule"),
        F.sum(col("gap") + col("length")).over(cumulative_window).alias("end"),
    ).withColumn("start", col("end") - col("length"))


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Flag suppressed matches using forward and backward interval sweeps for each priority."""
    preceding_window = Window.partitionBy("row_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward = preceding_window.orderBy("start", desc("end"), "number")
    backward = preceding_window.orderBy(desc("start"), "end", desc("number"))
    priority = col("rule.priority")
    is_suppressed = lit(False)
    for level in map(int, Priority):
        is_contained = F.max(when(priority == level, col("end"))).over(forward) >= col(
            "end"
        )
        overlaps_left = F.max(when(priority > level, col("end"))).over(forward) > col(
            "start"
        )
        overlaps_right = F.min(when(priority > level, col("start"))).over(
            backward
        ) < col("end")
        is_suppressed |= (priority == level) & (
            is_contained | overlaps_left | overlaps_right
        )
    return matches.withColumn("overruled", coalesce(is_suppressed, lit(False)))


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal to keep the query plan small."""
    return from_json(lit(json.dumps(value)), data_type)
