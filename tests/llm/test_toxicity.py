"""Tests that the string-kernel SVM flags insults, including obfuscated ones, but not clean text."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strataledger.llm import string_kernel, toxicity
from strataledger.llm.string_kernel import LandmarkIndex
from strataledger.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import frame, collect_sorted_rows

# Test texts are synthetic: made-up words, with mild insults inserted into some documents.
INSULTS = ["idiot", "moron", "stupid", "pathetic", "worthless", "imbécil"]
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el or th".split()


def generate_text(rng: random.Random, insults: int = 0, n_words: int = 80) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    words += rng.choices(INSULTS, k=insults)
    rng.shuffle(words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_labels_df(spark, rows):
    return with_clashing_columns(frame(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    rows = [
        (doc_id, generate_text(rng, toxic * rng.randint(1, 2)))
        for doc_id, toxic in labels
    ]
    edge_case_rows = [(None, "idiot"), (600, None), rows[0]]
    edge_case_labels = [(None, 1), (1, None), (600, 1)]
    docs_df = documents(spark, rows + edge_case_rows)
    return fit_toxicity(docs_df, create_labels_df(spark, labels * 2 + edge_case_labels))


def test_kernel_matches_brute_force_subsequence_enumeration():
    def vectorize(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if (gaps := c - a - 2) <= string_kernel.MAX_GAPS:
                weights[padded[a], padded[b], padded[c]] += (
                    string_kernel.GAP_DECAY**gaps
                )
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    words = ["idiot", "idxiot", "idiom", "banana", "ñandú", "a", ""]
    vectors = list(map(vectorize, words))
    cosines = np.array(
        [[sum(x[key] * y[key] for key in x) for y in vectors] for x in vectors]
    )
    kernel = LandmarkIndex(pa.array(words)).kernel(pa.array(words))
    assert kernel == pytest.approx(cosines**2, abs=1e-5)


def test_classifies_unseen_texts(model):
    rng = random.Random(1)
    clean, toxic = (
        pa.array([generate_text(rng, insults) for _ in range(400)])
        for insults in (0, 1)
    )
    assert (model.score(clean) < THRESHOLD).mean() >= 0.99
    assert (model.score(toxic) >= THRESHOLD).mean() >= 0.99


@pytest.mark.parametrize(
    "disguise",
    [
        "i d i o t",
        *"M.O.R.O.N $tup1d stuuupid worthxless pathhetic idxiot mo\u200bron".split(),
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    assert model.score(pa.array([f"bade kale {disguise} mino."]))[0] >= THRESHOLD


def test_handles_edge_cases_and_insult_at_end_of_long_text(spark, model):
    long_text = "bade kale mino. " * 200_000
    rows = [
        (None, "moron"),
        (1, None),
        (2, ""),
        *[(3, "bade")] * 2,
        (4, long_text),
        (5, long_text + "idiot"),
    ]
    docs_df = documents(spark, [*rows, (6, "x" * 1_000_000)])
    scores = [score for _, score in collect_sorted_rows(score_toxicity(docs_df, model))]
    assert (
        scores[1] == scores[2] == min(scores) > 0
        and scores[3] == scores[4]
        and max(scores) <= 1
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted_rows(non_toxic_df, "doc_id")] == [
        1,
        2,
        3,
        3,
        4,
        6,
    ]
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(2, 0)], [(2, 0), (3, 1)]])
def test_flags_nothing_when_a_class_has_no_training_text(spark, labels):
    docs_df = documents(spark, [(1, "idiot"), (2, "hello"), (3, None)])
    model = fit_toxicity(docs_df, create_labels_df(spark, labels))
    scores = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert len(scores) == 1 and scores.pop() <= 0.5


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "idiot"), (2, "hello")])
    model = fit_toxicity(docs_df, create_labels_df(spark, [(1, 1), (2, 0)]))
    toxic_score, clean_score = model.score(pa.array(["idiot", "hello"]))
    assert 1 >= toxic_score >= clean_score >= 0


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_sentence_svm", lambda texts, toxic, _: Counter(toxic)
    )
    docs_df = documents(
        spark, [(doc_id, "x" * (100 if doc_id % 2 else 10)) for doc_id in range(99)]
    )
    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(99)])
    assert fit_toxicity(docs_df, labels_df, max_rows=20, max_bytes=750) == {
        False: 20,
        True: 7,
    }
