"""Sentence-level SVM using a landmark approximation of the subsequence kernel.

The Nystroem method (Williams and Seeger, 2001) uses a sentence's whitened kernel values against a
few landmark words as features, so that a linear SVM approximates the kernel SVM.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from strataledger.llm.arrays import concat_ranges, release_memory
from strataledger.llm.sentence_labels import score_toxic_words, select_sentences
from strataledger.llm.string_kernel import LandmarkIndex, Sentences
from strataledger.llm.words import Words

SVM_C = 8.0
TOXIC_SENTENCES_PER_WORD = 12
CLEAN_SENTENCES_PER_WORD = 2
CLEAN_SENTENCES = 4_000
OBFUSCATIONS_PER_WORD = 6
CALIBRATION_FOLDS = 4
CALIBRATION_RIDGE = 0.05
_CACHE_BITS = 21


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted SVM with sigmoid calibration from sentence margins to a document probability."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    calibration: tuple[float, ...] = (1, 0, 0, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences(texts)
        return _sigmoid(
            _pool_margins(sentences, self.margins(sentences)) @ self.calibration
        )

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the SVM decision value for each sentence."""
        return sentences.sums(self.word_values(sentences.vocabulary)) + self.bias

    def word_values(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's contribution to the sentence margin, caching the results."""
        tokens, (cached_hashes, cached_values) = Words(words), self._remembered
        hashes = tokens.run_hashes(tokens.offsets[:-1], tokens.counts)
        slots = (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        values = cached_values[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        chunks = self.landmarks.kernel_rows(words.take(misses))
        values[misses] = np.concatenate([kernel @ self.weights for kernel in chunks])
        cached_hashes[slots[misses]], cached_values[slots[misses]] = (
            hashes[misses],
            values[misses],
        )
        return values

    def without_memory(self) -> SentenceSvm:
        """Return a lightweight copy without the word cache."""
        return replace(self)

    @cached_property
    def _remembered(self) -> tuple[np.ndarray, np.ndarray]:
        """Fixed-size cache of the hashes and values of previously scored words."""
        return np.zeros(1 << _CACHE_BITS, np.uint64), np.zeros(1 << _CACHE_BITS, "f4")


def fit_sentence_svm(
    texts: pa.Array, is_toxic: np.ndarray, landmark_count: int
) -> SentenceSvm:
    """Fit an SVM to labelled texts. The model flags nothing unless both classes contain words."""
    sentences = Sentences(texts)
    release_memory()
    in_toxic_doc = is_toxic[sentences.text]
    word_scores = score_toxic_words(sentences, is_toxic)
    if not word_scores.any():
        odds = min((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1), 1)
        empty_index = LandmarkIndex(sentences.vocabulary[:0])
        return SentenceSvm(empty_index, np.zeros(0), -1, (0, 0, 0, np.log(odds)))

    toxic_word_ids = np.argsort(-word_scores, kind="stable")[
        : min(np.count_nonzero(word_scores), landmark_count // 2)
    ]
    toxic_words = sentences.vocabulary.take(toxic_word_ids)
    similarity = np.concatenate(
        [
            rows.max(axis=1)
            for rows in LandmarkIndex(toxic_words).kernel_rows(sentences.vocabulary)
        ]
    )
    # Use the toxic words and the words most easily confused with them as landmarks.
    priority = similarity * np.log1p(np.bincount(sentences.word)) ** 0.5
    priority[toxic_word_ids] = np.inf
    landmarks = LandmarkIndex(
        sentences.vocabulary.take(np.argsort(-priority, kind="stable")[:landmark_count])
    )

    is_toxic_word = np.isin(np.arange(len(word_scores)), toxic_word_ids)
    train_ids = np.union1d(
        select_sentences(
            sentences,
            in_toxic_doc,
            is_toxic_word / (1 + word_scores),
            TOXIC_SENTENCES_PER_WORD,
        ),
        select_sentences(
            sentences, ~in_toxic_doc, 1 + similarity, CLEAN_SENTENCES_PER_WORD
        )[:CLEAN_SENTENCES],
    )
    release_memory()
    obfuscated_kernel = landmarks.kernel(_generate_obfuscations(toxic_words))
    whitening = _inverse_sqrt(landmarks.kernel(landmarks.words))
    features = (
        np.concatenate(
            [_sentence_kernel(sentences, train_ids, landmarks), obfuscated_kernel]
        )
        @ whitening
    )
    labels = np.append(
        np.where(in_toxic_doc[train_ids], 1.0, -1.0), np.ones(len(obfuscated_kernel))
    )
    weights, bias = _fit_linear_svm(features, labels)
    svm = SentenceSvm(landmarks, whitening @ weights, bias)

    # Calibrate on out-of-fold margins, so no sentence is scored by a model trained on it.
    margins = svm.margins(sentences)
    fold_ids = sentences.text[train_ids] % CALIBRATION_FOLDS
    for held_out in (
        np.flatnonzero(fold_ids == fold) for fold in range(CALIBRATION_FOLDS)
    ):
        train_split = (
            np.delete(array, held_out, axis=0) for array in (features, labels)
        )
        fold_weights, fold_bias = _fit_linear_svm(
            *train_split, start=np.append(weights, bias)
        )
        margins[train_ids[held_out]] = features[held_out] @ fold_weights + fold_bias
    return replace(
        svm, calibration=_fit_sigmoid(_pool_margins(sentences, margins), is_toxic)
    )


def _pool_margins(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Build document features: max margin, soft count and rate of toxic sentences, intercept."""
    max_margin = sentences.highest(margins, floor=-1).clip(max=1)
    toxicity = (margins + 1).clip(0) / 2
    total = np.bincount(
        sentences.text, toxicity * toxicity.clip(max=1) ** 3, len(max_margin)
    )
    rate = 10 * total / (10 + np.bincount(sentences.text, minlength=len(max_margin)))
    return np.column_stack(
        [max_margin, total / (total + 2), rate / (rate + 1), np.ones(len(max_margin))]
    )


def _sentence_kernel(
    sentences: Sentences, sentence_ids: np.ndarray, landmarks: LandmarkIndex
) -> np.ndarray:
    """Return the sentence-landmark kernel matrix. ``sentence_ids`` must be in ascending order."""
    occurrences = np.flatnonzero(
        np.isin(sentences.sentence, sentence_ids, kind="table")
    )
    row_idx = np.searchsorted(sentence_ids, sentences.sentence[occurrences])
    word_ids, inverse = np.unique(sentences.word[occurrences], return_inverse=True)
    word_kernel = landmarks.kernel(sentences.vocabulary.take(word_ids))
    kernel = np.zeros((len(sentence_ids), len(landmarks)), np.float32)
    positions = concat_ranges(0, np.bincount(row_idx))
    for position in range(positions.max(initial=-1) + 1):
        kernel[row_idx[positions == position]] += word_kernel[
            inverse[positions == position]
        ]
    return kernel


def _generate_obfuscations(toxic_words: pa.StringArray) -> pa.StringArray:
    """Generate one-word toxic examples by inserting a random letter into each toxic word."""
    rng = np.random.default_rng(0)
    words = toxic_words.to_pylist()
    letters = sorted(set("".join(words)))
    obfuscations = [
        word[:position] + rng.choice(letters) + word[position:]
        for word in words
        for position in 1 + rng.permutation(len(word) - 1)[:OBFUSCATIONS_PER_WORD]
    ]
    return pa.array(obfuscations, pa.string())


def _inverse_sqrt(kernel: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.astype(float))
    above_tolerance = eigenvalues > 1e-4
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, start: np.ndarray | float = 0.0
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss in the primal by Newton's method; return weights and bias."""
    signed_rows = np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    ridge = np.append(np.ones(features.shape[1]), 1e-6)

    def loss(coef: np.ndarray) -> float:
        return ridge @ coef**2 + SVM_C * np.sum((1 - signed_rows @ coef).clip(0) ** 2)

    coef = np.zeros(len(ridge)) + start
    for _ in range(50):
        support = signed_rows[signed_rows @ coef < 1]
        step = (
            np.linalg.solve(
                support.T @ support + np.diag(ridge / SVM_C), support.sum(0)
            )
            - coef
        )
        while np.abs(step).max() > 1e-3 and loss(coef + step) > loss(coef):
            step /= 2
        coef += step
        if np.abs(step).max() <= 1e-3:
            break
    return coef[:-1], float(coef[-1])


def _fit_sigmoid(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling with balanced class weights and non-negative feature coefficients."""
    class_size = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    targets = np.abs(is_toxic - 1 / (class_size + 2))
    weights = len(is_toxic) / (2 * class_size)
    coef = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (targets - probs)) - CALIBRATION_RIDGE * coef
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        coef += np.linalg.solve(
            hessian + CALIBRATION_RIDGE * np.eye(len(coef)), gradient
        )
    if coef[:-1].min() < 0:
        return _fit_sigmoid(
            features * (np.arange(len(coef)) != coef[:-1].argmin()), is_toxic
        )
    return tuple(coef.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
