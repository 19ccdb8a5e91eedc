"""Shingle sets and parity sketches for near-duplicate detection.

Each shingle flips the sketch bit indexed by its 64-bit hash. Shingles common to two sets cancel
out, so the Hamming distance between two sketches is at most the size of the sets' symmetric
difference. The sketch is partitioned into blocks by hash prefix. If two sets differ in at most
``d`` shingles, at least one of any ``d + 1`` blocks is identical in both (pigeonhole principle).

The number of blocks depends on the size band, i.e. the set size rounded up to a power of two.
Two sets are compared in the smaller set's band, so a set near the lower bound of its band is also
sketched in the band below.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    concat_ranges,
    run_starts,
    mix64,
)
from strataledger.llm.words import Words

# Short texts share one band, with enough blocks to separate boilerplate from other content.
SMALLEST_BAND = 9
BAND_MASK = 63


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length and the minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent is from 50 to 100."
            )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def block_bits(self, band: np.ndarray) -> np.ndarray:
        """Return the number of hash prefix bits that identify a block in each band.

        The block count is at least 1.5 times the symmetric difference allowed for the band's
        largest set.
        """
        blocks_per_shingle = 1.5 * max(100 - self.percent, 1) / self.percent
        return (band + math.ceil(math.log2(blocks_per_shingle))).astype(np.uint64)


class SketchBlocks(NamedTuple):
    """Blocking keys derived from sketches. A set with a match shares at least ``needed`` keys."""

    keys: np.ndarray
    owners: np.ndarray
    needed: np.ndarray


class ShingleSets:
    """The sorted, deduplicated shingle hashes for each text in a batch."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self.similarity = similarity
        words = Words(pc.ascii_lower(texts))
        shingle_words = similarity.shingle_words
        shingle_counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
        )
        set_ids = parent_indices(shingle_counts)
        shingle_lengths = np.minimum(words.counts, shingle_words)[set_ids]
        hashes = words.run_hashes(
            concat_ranges(words.offsets[:-1], shingle_counts), shingle_lengths
        )
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        unique_indices = run_starts(hashes, set_ids)
        self.hashes = hashes[unique_indices]
        self.owners = set_ids[unique_indices]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)
        self.bands = np.maximum(np.frexp(self.sizes - 1)[1], SMALLEST_BAND).astype(
            np.int64
        )

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each set. Different seeds produce independent hashes."""
        return segment_sums(mix64(self.hashes + np.uint64(seed)), self.offsets).view(
            np.int64
        )

    def blocks(self) -> tuple[SketchBlocks, SketchBlocks]:
        """Return blocks for each set's own band and, if it could match there, the band below."""
        percent = self.similarity.percent
        lower_band_max = 1 << (self.bands - 1)
        needs_lower_band = (self.bands > SMALLEST_BAND) & (
            percent * self.sizes <= 100 * lower_band_max
        )
        return (
            self._blocks(self.sizes > 0, self.bands, 100 * self.sizes // percent),
            self._blocks(needs_lower_band, self.bands - 1, lower_band_max),
        )

    def links(
        self, start_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's index, the indices of its matches and their intersection sizes.

        Set ``i`` is compared with the sets from ``start_indices[i]`` onwards. Exact intersections
        are computed only for candidates that pass the sketch Hamming distance filter.
        """
        sketches = self.sketches()
        shingles, shingle_ids = np.unique(self.hashes, return_inverse=True)
        last_seen_in = np.full(len(shingles), -1, np.int32)
        for set_id, start in enumerate(start_indices.tolist()):
            max_diffs = self.similarity.max_difference(self.sizes[set_id], self.sizes)
            distances = np.bitwise_count(sketches[start:] ^ sketches[set_id]).sum(
                1, np.int64
            )
            candidates = start + np.flatnonzero(distances <= max_diffs[start:])
            sizes = self.sizes[candidates]
            last_seen_in[
                shingle_ids[self.offsets[set_id] : self.offsets[set_id + 1]]
            ] = set_id
            is_common = (
                last_seen_in[
                    shingle_ids[concat_ranges(self.offsets[candidates], sizes)]
                ]
                == set_id
            )
            intersection_sizes = segment_sums(is_common, lengths_to_offsets(sizes))
            is_match = (
                self.sizes[set_id] + sizes - 2 * intersection_sizes
                <= max_diffs[candidates]
            )
            yield set_id, candidates[is_match], intersection_sizes[is_match]

    def sketches(self) -> np.ndarray:
        """Return the sketches packed into rows of 64-bit words, with at least two bits per shingle."""
        index_bits = max(int(self.sizes.max(initial=0)).bit_length() + 1, 6)
        positions = (self.hashes >> np.uint64(64 - index_bits)).view(np.int64) + (
            self.owners << index_bits
        )
        starts = run_starts(positions >> 6)
        bit_masks = np.uint64(1) << (positions & 63).view(np.uint64)
        sketches = np.zeros((len(self.sizes), 1 << (index_bits - 6)), np.uint64)
        sketches.flat[positions[starts] >> 6] = np.bitwise_xor.reduceat(
            bit_masks, starts
        )
        return sketches

    def _blocks(
        self, set_mask: np.ndarray, bands: np.ndarray, max_match_sizes: np.ndarray
    ) -> SketchBlocks:
        """Build a key for each non-empty block from the XOR of its hashes and its band.

        All empty blocks in a band share one key. It is emitted only for sets with so few non-empty
        blocks that a matching set could differ in all of them.
        """
        hash_mask = set_mask[self.owners]
        hashes = self.hashes[hash_mask]
        set_ids = self.owners[hash_mask]
        shifts = np.uint64(64) - self.similarity.block_bits(bands)
        starts = run_starts(hashes >> shifts[set_ids], set_ids)
        block_hashes = mix64(np.bitwise_xor.reduceat(hashes, starts))
        set_ids = set_ids[starts]
        keys = block_hashes.view(np.int64) & ~BAND_MASK | bands[set_ids]

        block_counts = np.bincount(set_ids, minlength=len(set_mask))
        min_shared_keys = block_counts - self.similarity.max_difference(
            self.sizes, max_match_sizes
        )
        sparse_ids = np.flatnonzero(set_mask & (min_shared_keys < 1))
        return SketchBlocks(
            np.append(keys, bands[sparse_ids]),
            np.append(set_ids, sparse_ids),
            min_shared_keys.clip(1),
        )
