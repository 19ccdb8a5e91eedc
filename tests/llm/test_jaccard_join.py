"""Tests that the parity-sketch join finds the same links as a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataledger.llm import block_join, jaccard_join
from strataledger.llm import documents as shared
from strataledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
)
from strataledger.llm.parity_sketch import ShingleSets, SimilarityConfig
from tests.llm.corpus import documents, apply_random_edits, generate_words, split_words
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_pairs(
    rows: list[tuple], percent: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in rows)
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, n_common, n_total - n_common) for a, b, n_common, n_total in overlaps
    )
    return [pair for pair in pairs if 0 < 100 * pair[2] >= percent * pair[3]]


def reference_components(rows: list[tuple]) -> list[tuple]:
    roots, degrees = {doc_id: doc_id for doc_id, _ in rows}, {
        doc_id: 0 for doc_id, _ in rows
    }
    for a, b, _, _ in reference_jaccard_pairs(rows):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
    return sorted(
        (doc_id, len(shingles(text)), roots[doc_id], degrees[doc_id])
        for doc_id, text in rows
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains of edited copies with sizes around the band boundaries, plus boilerplate texts."""
    rng, texts = random.Random(seed), []
    footer = generate_words(rng, 30)
    for n_words, cluster_size in [
        (8, 6),
        (40, 10),
        (150, 90),
        (515, 14),
        (1_030, 10),
        (2_300, 6),
    ]:
        cluster = [generate_words(rng, n_words)]
        while len(cluster) < cluster_size:
            parent = rng.choice(cluster)
            truncated = parent[: int(len(parent) * rng.uniform(0.72, 1))]
            cluster.append(
                rng.choice(
                    [
                        truncated,
                        apply_random_edits(
                            rng, parent, rng.randrange(n_words // 25 + 1)
                        ),
                    ]
                )
            )
        texts += cluster
    texts += [generate_words(rng, rng.randrange(1, 25)) + footer for _ in range(80)]
    rng.shuffle(texts)
    return [(7 * i - 100, " ".join(words)) for i, words in enumerate(texts)]


def test_components_and_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(1)
    assert collect_sorted_rows(
        find_jaccard_components(documents(spark, rows))
    ) == reference_components(rows)


def test_results_unchanged_with_small_cells_salting_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 1_500)
    monkeypatch.setattr(jaccard_join, "CELL_TEXTS", 10)
    monkeypatch.setattr(block_join, "SHINGLES_PER_BUCKET", 200)
    monkeypatch.setattr(block_join, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(block_join, "FREQUENT_IN_SAMPLE", 4)
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
    rows = generate_near_duplicates(2)
    assert collect_sorted_rows(
        find_jaccard_components(documents(spark, rows))
    ) == reference_components(rows)


def test_links_with_custom_threshold_and_shingle_width(spark):
    distinct_rows = {
        frozenset(shingles(text, 2)): (doc_id, text)
        for doc_id, text in reversed(generate_near_duplicates(3))
    }
    links_df = find_jaccard_links(
        documents(spark, generate_near_duplicates(3)),
        SimilarityConfig(shingle_words=2, percent=50),
    )
    assert collect_sorted_rows(links_df) == reference_jaccard_pairs(
        list(distinct_rows.values()), percent=50, width=2
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\x0bwords "),
    (6, "two\xa0words"),
    (7, "Éa"),
    (8, "éa"),
    (9, "a b c d e f g"),
    (10, "a b c d e f g h"),
    (11, "twice"),
    (11, "twice"),
    (11, "once"),
    (None, "two words"),
    (None, "alone"),
]


def test_handles_edge_cases_exact_threshold_and_long_texts(spark):
    long_doc_words = generate_words(random.Random(4), 300_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(long_doc_words)),
        (21, " ".join(long_doc_words[70_000:])),
    ]
    assert collect_sorted_rows(find_jaccard_components(documents(spark, rows))) == [
        (None, 1, None, 0),
        (None, 1, 4, 2),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 2),
        (5, 1, 4, 2),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 1, 8, 0),
        (9, 3, 9, 1),
        (10, 4, 9, 1),
        (11, 1, 11, 0),
        (11, 1, 11, 1),
        (11, 1, 11, 1),
        (20, 299_996, 20, 1),
        (21, 229_996, 20, 1),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        11,
    ]


def test_block_join_shuffles_once_and_ignores_boilerplate(spark, capsys):
    rng, config = random.Random(5), SimilarityConfig()
    footer = generate_words(rng, 60)
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(generate_words(rng, 100) + footer))
            for doc_id in range(300)
        ],
    )
    sets_df = jaccard_join._deduplicate_sets(
        jaccard_join._profile_documents(docs_df, config)
    )
    groups_df = block_join.find_candidate_groups(
        docs_df.select("text"), sets_df, config
    )
    groups_df.explain()
    assert len(re.findall("Exchange .*bucket", capsys.readouterr().out)) == 1
    assert groups_df.isEmpty()


def test_tiles_cover_each_cell_pair_once_with_bounded_size(spark):
    cells_df = spark.range(40).selectExpr(
        "id AS cell",
        "array(1L, 2L) AS groups",
        f"{jaccard_join.CELL_SHINGLES - 9_000}L AS load",
    )
    assignments = jaccard_join._assign_tiles(cells_df).collect()
    cell_pairs = [
        (row.host, row.cell)
        for row in assignments
        if row.at_home or row.cell != row.host
    ]
    assert sorted(cell_pairs) == list(combinations_with_replacement(range(40), 2))
    assert max(Counter(row.turn for row in assignments).values()) <= 3


def test_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).count() == 0


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 1_500), st.floats(0, 0.3), st.floats(0, 0.3), st.integers(0, 10**6)
)
def test_sketches_have_no_false_negatives(
    n_common, left_only_ratio, right_only_ratio, start
):
    low = start - int(n_common * left_only_ratio)
    high = start + n_common + int(n_common * right_only_ratio)
    texts = [range(low, start + n_common), range(start, high)]
    shingle_sets = ShingleSets(
        pa.array([" ".join(map(str, text)) for text in texts]), SimilarityConfig(1)
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*shingle_sets.sketches())).sum()
        <= high - low - n_common
    )
    if 100 * n_common >= 75 * (high - low):
        assert any(
            len(
                np.intersect1d(
                    left.keys[left.owners == 0], right.keys[right.owners == 1]
                )
            )
            >= max(left.needed[0], right.needed[1])
            for left, right in product(shingle_sets.blocks(), repeat=2)
        )


def test_rejects_threshold_unsupported_by_bands():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=40)
