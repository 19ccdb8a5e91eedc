"""Toxicity scoring and filtering with a string-kernel support vector machine (SVM).

A single task trains the SVM on a bounded sample of the labelled documents. The model holds only a
few hundred words and coefficients, so it is broadcast to score every sentence without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from strataledger.llm.arrays import release_memory
from strataledger.llm.documents import MAX_BROADCAST_ROWS, doc_id, valid_text
from strataledger.llm.sentence_svm import SentenceSvm, fit_sentence_svm
from strataledger.llm.tasks import map_slices, prepare_session, iter_slices
from strataledger.operators.keyed import union_all

THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 6 << 20,
    num_landmarks: int = 384,
) -> SentenceSvm:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Samples at most ``max_rows`` whole documents and ``max_bytes`` of text per class, selected by id
    hash. Text is the only feature. Rows with a null id or label are ignored. Documents are
    deduplicated by id, and conflicting labels resolve to toxic. If either class has no words, the
    model returns a constant score of at most 0.5.
    """
    if not 1 <= 2 * max_rows <= MAX_BROADCAST_ROWS or num_landmarks < 2:
        raise ValueError(
            "max_rows is out of range, or there are fewer than two landmarks."
        )
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).select(doc_id(), "toxic")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    class_dfs = valid_labels.filter("toxic"), valid_labels.filter("NOT toxic")
    sampled_labels = union_all(
        df.orderBy(*sample_order).limit(max_rows) for df in class_dfs
    )
    train_df = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(valid_text()).alias("text"))
        .filter(octet_length("text") <= max_bytes)
        .withColumn(
            "so_far",
            F.sum(octet_length("text")).over(
                Window.partitionBy("toxic").orderBy(*sample_order)
            ),
        )
        .filter(col("so_far") <= max_bytes)
    )

    def fit_model(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit_sentence_svm(
            table["text"].combine_chunks(), table["toxic"].to_numpy(), num_landmarks
        )
        release_memory()
        return pa.table({"model": [pickle.dumps(model)]})

    prepare_session(docs.sparkSession)
    if (
        model_rows := train_df.groupBy()
        .applyInArrow(fit_model, "model binary")
        .collect()
    ):
        return pickle.loads(model_rows[0].model)
    return fit_sentence_svm(pa.array([], pa.string()), np.zeros(0, bool), num_landmarks)


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Return ``doc_id, score`` for every row, where ``score`` is the toxicity probability (0 to 1).

    Null or empty texts get the lowest score, and long texts are not truncated. Identical texts get
    identical scores. Null and duplicate ids pass through, and empty input yields an empty result.
    """
    broadcast_model = _broadcast_model(docs, model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": broadcast_model.value.score(batch["text"]),
        }

    return map_slices(
        docs.select(doc_id(), valid_text()), score_batch, "doc_id long, score double"
    )


def drop_toxic(
    docs: DataFrame, model: SentenceSvm, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``score_toxicity`` is below the threshold."""
    broadcast_model = _broadcast_model(docs, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                broadcast_model.value.score(texts[row_slice])
                for row_slice in iter_slices(texts)
            ]
            yield pa.array(np.concatenate([[], *scores]))

    return docs.filter(score(valid_text()) < threshold)


def _broadcast_model(docs: DataFrame, model: SentenceSvm) -> Broadcast:
    prepare_session(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(model.without_memory())
