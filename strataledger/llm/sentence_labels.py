"""Derive sentence-level labels from document-level labels.

All sentences of a clean document are clean. In a toxic document, a sentence is toxic if it contains
a word the label is attributed to: one about as discriminative as any other word in the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from strataledger.llm.arrays import concat_ranges, run_starts, mix64
from strataledger.llm.string_kernel import Sentences

STEM_LETTERS = 5
# Additive smoothing: pseudo-count of documents per word, split in proportion to class frequency.
PRIOR_TEXTS = 4
# A document's label is attributed to words scoring above this fraction of its top word score.
MIN_ATTRIBUTION_SHARE = 0.7
MINHASH_BANDS, MINHASH_ROWS = 6, 5


def score_toxic_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return each word's score, or 0 unless most of its toxic documents are attributed to it."""
    vocab_size = len(sentences.vocabulary)
    word_docs = sentences.text[sentences.sentence]
    has_letters = pc.binary_length(sentences.vocabulary).to_numpy() > 0
    is_valid = (
        _non_duplicate_mask(sentences, is_toxic)[word_docs]
        & has_letters[sentences.word]
    )
    pairs = np.sort(word_docs[is_valid] * vocab_size + sentences.word[is_valid])
    doc_ids, word_ids = np.divmod(pairs[run_starts(pairs)], max(vocab_size, 1))
    if is_toxic[doc_ids].all() or not is_toxic[doc_ids].any():
        return np.zeros(vocab_size)

    stems = pc.utf8_slice_codeunits(
        sentences.vocabulary, 0, STEM_LETTERS
    ).dictionary_encode()
    stem_ids = stems.indices.to_numpy()
    scores = (
        _log_ratio(word_ids, is_toxic[doc_ids], vocab_size)
        + _log_ratio(stem_ids[word_ids], is_toxic[doc_ids], vocab_size)[stem_ids]
    )
    doc_ids, word_ids = doc_ids[is_toxic[doc_ids]], word_ids[is_toxic[doc_ids]]
    max_scores = np.zeros(len(is_toxic))
    np.maximum.at(max_scores, doc_ids, scores[word_ids])
    n_attributed = np.bincount(
        word_ids,
        scores[word_ids] > MIN_ATTRIBUTION_SHARE * max_scores[doc_ids],
        vocab_size,
    )
    return np.where(
        2 * n_attributed > np.bincount(word_ids, minlength=vocab_size), scores, 0
    )


def select_sentences(
    sentences: Sentences,
    is_eligible: np.ndarray,
    priority: np.ndarray,
    max_per_word: int,
) -> np.ndarray:
    """Return eligible sentence ids in descending order of their top word priority, if positive.

    Each word contributes at most ``max_per_word``, so frequent words do not crowd out rare ones.
    """
    occurrences = np.flatnonzero(
        is_eligible[sentences.sentence] & (priority[sentences.word] > 0)
    )
    sentence_ids = sentences.sentence[occurrences]
    word_ids = sentences.word[occurrences]
    max_priority = np.zeros(len(is_eligible), priority.dtype)
    np.maximum.at(max_priority, sentence_ids, priority[word_ids])
    top_idx = np.flatnonzero(priority[word_ids] == max_priority[sentence_ids])
    order = top_idx[np.lexsort((word_ids[top_idx], -priority[word_ids[top_idx]]))]
    ranks = concat_ranges(0, np.diff(run_starts(word_ids[order]), append=len(order)))
    return sentence_ids[order[ranks < max_per_word]]


def _log_ratio(
    term_ids: np.ndarray, is_toxic: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the smoothed log ratio of each term's frequency in toxic versus clean documents."""
    toxic_log_freq, clean_log_freq = (
        np.log1p(
            np.bincount(term_ids[mask], minlength=vocab_size)
            / (PRIOR_TEXTS * mask.mean())
        )
        for mask in (is_toxic, ~is_toxic)
    )
    return toxic_log_freq - clean_log_freq


def _non_duplicate_mask(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Flag documents that are not MinHash near-duplicates of an earlier one with the same label.

    Otherwise, a heavily duplicated toxic document would inflate the scores of all its words.
    """
    is_original = np.ones(len(is_toxic), bool)
    word_docs = sentences.text[sentences.sentence]
    starts = run_starts(word_docs)
    hashes = np.arange(1, len(sentences.vocabulary) + 1, dtype=np.uint64)
    for _ in range(MINHASH_BANDS):
        signature = is_toxic.astype(np.uint64)
        for _ in range(MINHASH_ROWS):
            hashes = mix64(hashes)
            signature[word_docs[starts]] += np.minimum.reduceat(
                hashes[sentences.word], starts
            )
        is_original &= np.isin(
            np.arange(len(is_toxic)), np.unique(signature, return_index=True)[1]
        )
    return is_original
