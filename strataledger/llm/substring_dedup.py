"""Exact substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the lowest hash in each
window of words as its anchor, so identical windows have identical anchors. Each anchor is joined
only to its earliest occurrence. Seeds on the same alignment diagonal are chained, their context is
fetched from the earlier document, and the match is extended in both directions by comparing words.

A window may duplicate a later occurrence of its anchor whose context differs from the earliest one.
Both windows then fail to match the earliest occurrence. A second pass therefore reseeds all
unmatched windows by their full hash, which finds the correct source and makes the result exact.

Document text is shuffled once, and every step that needs it reuses that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, expr, struct

from strataledger.llm.arrays import (
    interval_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from strataledger.llm.documents import doc_id, text
from strataledger.llm.tasks import map_slices
from strataledger.llm.words import Words
from strataledger.operators.keyed import skew_aware_join
from strataledger.session import materialize_and_release

# Seeds are chained within blocks of this many words, which bounds the size of an excerpt.
CHAIN_WORDS = 256

_SEEDS_SCHEMA = "doc_id long not null, seeds array<struct<seed: long not null, start: int not null>>"
_EXCERPTS_SCHEMA = (
    "source_id long not null, first int not null, end int not null, excerpt string"
)
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    repeats array<struct<first_word: long, n_words: long>>"""


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a span of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by document id, then start position. Spans may overlap and are matched
    against the original input. For each row, returns ``doc_id, n_words, n_removed``, the remaining
    words joined by spaces as ``text``, and the maximal removed spans as ``repeats``.

    Null or blank texts have no words, and long texts are not truncated. Rows with a null id are
    excluded from matching and keep all their words. Rows that share an id are ordered by word
    position only, so duplicate rows get the same result. Empty input produces empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words.")
    matcher = _Matcher(min_words, anchor_words)
    input_docs = docs.select(doc_id(), text())
    docs_with_id = input_docs.filter("doc_id IS NOT NULL")
    # Aliasing the key gives every consumer the same exchange plan, so Spark reuses the shuffle.
    texts = docs_with_id.toDF("key", "text").repartition("key").toDF("doc_id", "text")

    chains = materialize_and_release(
        _chain_seeds(map_slices(docs_with_id, matcher.anchors, _SEEDS_SCHEMA), matcher)
    )
    matches = _gather_candidate_matches(chains, texts)
    fallback_seeds = map_slices(
        texts.join(matches, "doc_id"), matcher.failed_windows, _SEEDS_SCHEMA
    )
    fallback_matches = _gather_candidate_matches(
        _chain_seeds(fallback_seeds.repartition("doc_id"), matcher), texts
    )

    docs_with_matches = (
        texts.join(matches, "doc_id", "left")
        .join(fallback_matches.toDF("doc_id", "further"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "flatten(array_compact(array(matches, further))) AS matches",
        )
    )
    all_docs = docs_with_matches.unionByName(
        input_docs.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return map_slices(all_docs, matcher.cut, _RESULT_SCHEMA)


def _chain_seeds(doc_seeds: DataFrame, matcher: _Matcher) -> DataFrame:
    """Join seeds to their earliest occurrence and chain them by document pair and diagonal."""
    seeds = doc_seeds.selectExpr("doc_id", "inline(seeds)")
    earliest = seeds.groupBy("seed").agg(
        F.min(struct("doc_id", "start")).alias("source"),
        count("*").alias("occurrences"),
    )
    duplicate_seeds = skew_aware_join(
        seeds, earliest.filter("occurrences > 1"), ["seed"]
    ).filter("struct(doc_id, start) > source")
    chains = duplicate_seeds.groupBy(
        "doc_id",
        expr("source.doc_id AS source_id"),
        expr("source.start - start AS shift"),
        expr(f"start div {CHAIN_WORDS} AS stretch"),
    ).agg(collect_set("start").alias("starts"))
    return chains.selectExpr(
        "doc_id",
        "source_id",
        "starts",
        f"greatest(array_min(starts) - {matcher.reach}, -shift, 0) AS low",
        "low + shift AS first",
        f"array_max(starts) + {matcher.min_words} + shift AS end",
    )


def _gather_candidate_matches(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's chains (at most one per word) with their source excerpts.

    Each distinct excerpt is extracted once, regardless of how many documents reference it.
    """
    source_spans = chains.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(struct("first", "end")).alias("wanted")
    )
    excerpts = map_slices(
        texts.join(source_spans, "doc_id"), _extract_excerpts, _EXCERPTS_SCHEMA
    )
    return (
        chains.join(excerpts, ["source_id", "first", "end"])
        .groupBy("doc_id")
        .agg(collect_list(struct("low", "starts", "excerpt")).alias("matches"))
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index of each list element, and the flattened elements."""
    return (
        parent_indices(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _extract_excerpts(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    row_idx, spans = _flatten_lists(batch["wanted"])
    starts = spans.field("first").to_numpy()
    ends = spans.field("end").to_numpy()
    lengths = (np.minimum(ends, words.counts[row_idx]) - starts).clip(0)
    excerpts = words.joined(
        concat_ranges(words.offsets[row_idx] + starts, lengths),
        lengths_to_offsets(lengths),
    )
    return {
        "source_id": batch["doc_id"].take(row_idx),
        "first": starts,
        "end": ends,
        "excerpt": excerpts,
    }


@dataclass(frozen=True)
class _Matcher:
    """Per-batch steps of seed-and-extend matching. Word indices are relative to the whole batch."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window, in words."""
        return self.min_words - self.anchor_words

    def anchors(self, batch: pa.RecordBatch) -> dict:
        """Return each document's anchors as seeds."""
        words = Words(batch["text"])
        _, anchors = self._winnow(words)
        return self._as_seeds(
            batch, words, anchors[run_starts(anchors)], self.anchor_words
        )

    def failed_windows(self, batch: pa.RecordBatch) -> dict:
        """Return seeds for the windows whose anchor occurred earlier in a different context."""
        words = Words(batch["text"])
        windows, anchors = self._winnow(words)
        row_idx, matches = _flatten_lists(batch["matches"])
        match_idx, seed_starts = _flatten_lists(matches.field("starts"))
        is_seed = np.zeros(len(words), bool)
        is_seed[words.offsets[row_idx[match_idx]] + seed_starts.to_numpy()] = True
        match_starts, match_ends = self._extend(words, batch["matches"])
        is_duplicate = interval_mask(
            match_starts, match_ends - self.min_words + 1, len(words)
        )
        unmatched_windows = windows[is_seed[anchors] & ~is_duplicate[windows]]
        return self._as_seeds(batch, words, unmatched_windows, self.min_words)

    def cut(self, batch: pa.RecordBatch) -> dict:
        """Remove all matched spans that extend to at least ``min_words`` words."""
        words = Words(batch["text"])
        is_removed = interval_mask(*self._extend(words, batch["matches"]), len(words))
        retained_idx = np.flatnonzero(~is_removed)
        row_idx = parent_indices(words.counts)
        retained_offsets = np.searchsorted(retained_idx, words.offsets)
        starts = run_starts(is_removed, row_idx)
        lengths = np.diff(starts, append=len(words))[is_removed[starts]]
        starts = starts[is_removed[starts]]
        removed_spans = pa.StructArray.from_arrays(
            [starts - words.offsets[row_idx[starts]], lengths],
            ["first_word", "n_words"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "text": words.joined(retained_idx, retained_offsets),
            "repeats": list_array(
                np.searchsorted(starts, words.offsets), removed_spans
            ),
        }

    def _winnow(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window and of its leftmost minimum-hash n-gram."""
        windows = concat_ranges(
            words.offsets[:-1], (words.counts - self.min_words + 1).clip(0)
        )
        ngram_starts = np.arange(max(len(words) - self.anchor_words + 1, 0))
        min_keys = (
            words.run_hashes(ngram_starts, self.anchor_words).view(np.int64) << 32
            | ngram_starts
        )
        covered = 0
        while covered < self.reach:
            step = min(covered + 1, self.reach - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        return windows, min_keys[windows] & 0xFFFFFFFF

    def _extend(
        self, words: Words, match_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each excerpt and return the bounds of matches of at least ``min_words`` words."""
        row_idx, matches = _flatten_lists(match_lists)
        source_words = Words(matches.field("excerpt"))
        target_starts = matches.field("low").to_numpy()
        lengths = np.clip(words.counts[row_idx] - target_starts, 0, source_words.counts)
        target_idx = concat_ranges(words.offsets[row_idx] + target_starts, lengths)
        source_idx = concat_ranges(source_words.offsets[:-1], lengths)
        is_equal = pc.equal(
            words.strings.take(target_idx), source_words.strings.take(source_idx)
        )
        is_equal = is_equal.to_numpy(zero_copy_only=False)
        starts = run_starts(is_equal, parent_indices(lengths))
        run_lengths = np.diff(starts, append=len(is_equal))
        is_match = is_equal[starts] & (run_lengths >= self.min_words)
        return (
            target_idx[starts[is_match]],
            target_idx[starts[is_match]] + run_lengths[is_match],
        )

    @staticmethod
    def _as_seeds(
        batch: pa.RecordBatch, words: Words, positions: np.ndarray, length: int
    ) -> dict:
        offsets = np.searchsorted(positions, words.offsets)
        starts = positions - np.repeat(words.offsets[:-1], np.diff(offsets))
        hashes = words.run_hashes(positions, length).view(np.int64)
        seeds = pa.StructArray.from_arrays(
            [hashes, starts.astype(np.int32)], ["seed", "start"]
        )
        return {"doc_id": batch["doc_id"], "seeds": list_array(offsets, seeds)}
