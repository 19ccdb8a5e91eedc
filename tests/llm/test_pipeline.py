"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents
from tests.llm.test_bpe import TIKTOKEN
from tests.llm.test_toxicity import generate_text, create_labels_df
from tests.support import collect_sorted_rows


def write_tables(spark, input_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    create_labels_df(spark, labels).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_end_to_end_with_toxic_duplicate_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(200)]
    rows = [
        (doc_id, generate_text(rng, 2 * toxic), "abc"[doc_id % 3])
        for doc_id, toxic in labels
    ]
    injected_rows = [
        (200, generate_text(rng, insults=3), "a"),
        (201, rows[0][1], "a"),
        (202, rows[1][1].upper() + " bade", "a"),
        (203, None, None),
        (204, "", "a"),
        (None, generate_text(rng), None),
        rows[2],
    ]
    input_dir = write_tables(spark, tmp_path, rows + injected_rows, labels)
    tokens_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")

    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == documents(spark, []).columns for df in stage_dfs)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [doc_id for doc_id, in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert non_toxic_ids == [None, 0, 1, 2, *range(2, 150), 201, 202, 203, 204]
    assert exact_dedup_ids == [None, *range(1, 150), 201, 202, 204]
    assert near_dedup_ids == [None, *range(1, 150), 201, 204]
    assert set(mixed_ids) < set(near_dedup_ids) and len(mixed_ids) == pytest.approx(
        1.5 * 151, abs=2
    )
    assert collect_sorted_rows(tokens_df, "doc_id", "token_ids") == [
        (doc_id, TIKTOKEN.encode_ordinary(text))
        for doc_id, text in collect_sorted_rows(stage_dfs[-1], "doc_id", "text")
    ]


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
