"""Tests that data mixes reach their targets and quotas match block-by-block allocation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from strataledger.llm import mixing
from strataledger.llm.mixing import plan_mix
from strataledger.llm.queries import plan_standard_mix
from tests.llm.corpus import documents, split_words
from tests.support import collect_sorted_rows


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "Z", "a10", "a9", "é", "\uffff", "😀", None]
    return [
        (doc_id, "w " * rng.randrange(400), rng.choice(sources))
        for doc_id in range(500)
    ]


def reference_mixing_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    return plan_standard_mix(documents(spark, make_corpus()))


def test_sources_are_within_one_block_of_redistributed_targets(mix):
    shares = mix.shares().collect()
    source_sizes = sum_by_key(
        (source, len(split_words(text))) for _, text, source in make_corpus()
    )
    targets = reference_mixing_targets(source_sizes)
    sampled_words = sum_by_key((row.source, row.taken) for row in shares)
    assert len(shares) == 500
    for row in shares:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_words[row.source] - row.target) <= mix.block_words


def test_rows_match_shares_rounded_to_whole_documents(mix):
    shares = mix.shares().filter("size > 0").collect()
    mixed_df = mix.rows()
    assert mixed_df.columns == mix.docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in shares}
    )


def test_spans_pack_sampled_words_into_fixed_size_blocks(mix):
    spans = mix.spans().collect()
    shares = {row.doc_id: row for row in mix.shares().collect()}
    assert sum_by_key((span.doc_id, span.n_words) for span in spans) == sum_by_key(
        (doc_id, row.taken) for doc_id, row in shares.items()
    )
    assert all(
        0 <= span.first_word <= shares[span.doc_id].size - span.n_words
        for span in spans
    )
    block_lengths = sum_by_key((span.place, span.n_words) for span in spans).values()
    assert max(block_lengths) == mix.block_words
    assert (
        sum(length < mix.block_words for length in block_lengths) <= mix.sources.count()
    )


def test_mix_unchanged_by_repartitioning_and_salted_join(spark, mix, monkeypatch):
    expected = collect_sorted_rows(mix.shares())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(
            plan_standard_mix(documents(spark, make_corpus()[::-1], 7)).shares()
        )
        == expected
    )


def test_shard_quotas_match_highest_quotient_allocation(spark):
    weights = {"a": 53, "b": 24, "c": 23.5}
    rows = [(doc_id, "w " * 50, "abcd"[doc_id % 4]) for doc_id in range(80)]
    mix = plan_mix(
        documents(spark, rows), weights, budget=0.1, block_words=10, shard_blocks=7
    )
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(40):
        next_source = max(
            weights,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected[block_index // 7, next_source] += 1
    assert collect_sorted_rows(mix.quotas()) == sorted(
        (*key, n_blocks) for key, n_blocks in expected.items()
    )


def test_handles_edge_cases_and_long_text(spark):
    rows = [
        (None, "a b", "a"),
        (1, None, "a"),
        (2, "a b c", "a"),
        (2, "a b c", "a"),
        (3, "", "b"),
        (4, "w " * 400_000, None),
    ]
    mix = plan_standard_mix(documents(spark, rows))
    *short_docs, long_doc = collect_sorted_rows(
        mix.shares(), "doc_id", "size", "target", "taken"
    )
    assert short_docs == [
        (None, 2, 16, 4),
        (1, 0, 16, 0),
        (2, 3, 16, 6),
        (2, 3, 16, 6),
        (3, 0, 0, 0),
    ]
    assert long_doc == (
        4,
        400_000,
        599_996,
        pytest.approx(599_996, abs=mix.block_words),
    )
    assert (
        collect_sorted_rows(mix.rows().filter("source = 'a'"), "doc_id")
        == [(None,)] * 2 + [(2,)] * 4
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_empty_mix(spark, rows):
    mix = plan_standard_mix(documents(spark, rows))
    assert collect_sorted_rows(mix.shares()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.rows().count() == 0
