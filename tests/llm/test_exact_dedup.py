"""Test that merge-tree deduplication matches a direct group-by on the text."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from strataledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, get_executed_plan, sha256
from tests.support import collect_sorted_rows

LONG_TEXT = "long " * 1_000_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "twice"),
    (4, "twice"),
    (4, "Twice"),
    (5, LONG_TEXT),
    (6, LONG_TEXT + "."),
    (-(2**63), LONG_TEXT),
    (None, " "),
    (None, "alone"),
]


def reference_exact_dedup(rows: list[tuple], select_id) -> list[tuple]:
    ids_by_text = {
        text: [key for key, other_text in rows if other_text == text]
        for _, text in rows
    }
    canonical_ids = {text: select_id(keys) for text, keys in ids_by_text.items()}
    return [
        (
            key,
            canonical_ids[text],
            len(ids_by_text[text]),
            key == canonical_ids[text],
            sha256(text),
        )
        for key, text in rows
    ]


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in", "partitions"),
    [("smallest", min, 2, 11), ("largest", max, 8, 20), ("largest", max, 4, 1)],
)
def test_matches_reference_across_merge_tree_shapes(
    spark, keep, pick, fan_in, partitions
):
    rng = random.Random(partitions)
    rows = [
        (key, f"text {rng.randrange(400) if key % 3 else 0}")
        for key in range(-300, 300)
    ]
    result = find_exact_duplicates(documents(spark, rows, partitions), keep, fan_in)
    assert collect_sorted_rows(result) == reference_exact_dedup(rows, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: lit(7).cast("long"))
    rows = [(1, "ab"), (2, "ba"), (3, "ab")]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows))
    ) == reference_exact_dedup(rows, min)


def test_sixteen_partitions_use_four_sort_merge_rounds_without_python_udfs(spark):
    rows = [(key, str(key % 50)) for key in range(800)]
    plan = get_executed_plan(
        find_exact_duplicates(documents(spark, rows, 16), fan_in=2)
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(holder#\d+, digest_range", plan))
        == 4
    )
    assert not re.search("HashAggregate.*min|Python|Arrow|Pandas", plan)


def test_handles_edge_case_rows(spark):
    result = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), keep="largest")
    assert collect_sorted_rows(result.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 3, 2, False),
        (-(2**63), 5, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        *[(4, 4, 2, True)] * 2,
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs, keep="largest")
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (key, "extra") for key in (None, 2, 3, 4, 4, 5, 6)
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
