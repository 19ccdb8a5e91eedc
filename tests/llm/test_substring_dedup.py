"""Tests that seed-and-extend deduplication removes the same words as checking every window."""

from __future__ import annotations

import random

import pytest

from strataledger.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_words,
    split_words,
)
from tests.support import collect_sorted_rows

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def test_chained_copies_and_shared_passages_match_reference(spark):
    rng = random.Random(1)
    passages = [
        generate_words(rng, n_words) for n_words in (8, 12, 19, 20, 21, 60, 700)
    ]
    texts = [generate_words(rng, 300)]
    for _ in range(120):
        with_passages = (
            generate_words(rng, rng.randrange(3))
            + rng.choice(passages)
            + rng.choice(passages)
        )
        texts.append(
            rng.choice([with_passages, apply_random_edits(rng, rng.choice(texts), 4)])
        )
    rng.shuffle(texts)
    separators = [" ", "\n", " \t"]
    rows = [
        (3 * i - 50, rng.choice(separators).join(words))
        for i, words in enumerate(texts)
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows)), *COLUMNS
    ) == reference_substring_dedup(rows, 20)


@pytest.mark.parametrize(("width", "anchor"), [(12, 3), (9, 9), (20, 8)])
def test_handles_ambiguous_anchors_from_two_word_vocabulary(spark, width, anchor):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(200), vocabulary=2)))
        for doc_id in range(60)
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows), width, anchor)
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_substring_dedup(
        rows, width
    )


def test_handles_edge_cases_and_long_texts(spark):
    passage = " ".join(f"é{i}" for i in range(20))
    long_text = " ".join(f"n{i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, " "),
        (3, passage),
        (3, passage),
        (4, f"before {passage} after"),
        (4, f"before {passage} after"),
        (5, passage.upper()),
        (6, "la " * 30_000),
        (7, f"{long_text} {passage}"),
        (8, long_text),
        (None, passage),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows))
    assert collect_sorted_rows(result_df, *COLUMNS, "repeats") == [
        (None, 20, 0, passage, []),
        (1, 0, 0, "", []),
        (2, 0, 0, "", []),
        *[(3, 20, 0, passage, [])] * 2,
        *[(4, 22, 20, "before after", [(1, 20)])] * 2,
        (5, 20, 0, passage.upper(), []),
        (6, 30_000, 29_999, "la", [(1, 29_999)]),
        (7, 200_020, 20, long_text, [(200_000, 20)]),
        (8, 200_000, 200_000, "", [(0, 200_000)]),
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_texts_are_shuffled_once(spark, small_tables):
    plan = get_executed_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{small_tables}/documents.parquet")
        )
    )
    assert (
        sum(
            "FileScan" in line and "isnotnull(doc_id" in line
            for line in plan.splitlines()
        )
        == 1
    )
