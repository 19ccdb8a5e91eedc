"""Queries that run each corpus operator with production parameters on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from strataledger.llm.bpe import encode_documents, read_ranks
from strataledger.llm.documents import text
from strataledger.llm.exact_dedup import find_exact_duplicates
from strataledger.llm.html_extraction import extract_main_text
from strataledger.llm.jaccard_join import find_jaccard_components
from strataledger.llm.license_scan import scan_licenses
from strataledger.llm.mixing import MixPlan, plan_mix
from strataledger.llm.sentence_svm import SentenceSvm
from strataledger.llm.sharding import write_shards
from strataledger.llm.substring_dedup import remove_duplicate_substrings
from strataledger.llm.top_k import quantize, top_k_search
from strataledger.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from strataledger.sources.files import create_temp_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB SQL that tests use as the reference for a query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with cyclic source weights 5, 2, 1 and up to two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def load_standard_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> SentenceSvm:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_jaccard_components(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the one with identical text and the largest id."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_standard_mix(read_table(spark, sf_dir, "documents")).shares()


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).drop("detections")


def document_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write shards to ``output`` (a temp folder by default) and return each document's shard."""
    output = output or create_temp_folder(spark, "shards")
    directory = write_shards(read_table(spark, sf_dir, "documents"), output)
    n_bytes = octet_length(text("doc.text")).cast("long").alias("n_bytes")
    sharded_docs = spark.read.parquet(f"{output}/data").select(
        "doc.doc_id", n_bytes, col("shard").cast("long")
    )
    shards = directory.selectExpr(
        "shard",
        "depth",
        "prefix",
        "n_docs AS shard_docs",
        "n_bytes AS shard_bytes",
        "oversized",
    )
    return sharded_docs.join(shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 vectors by inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=64)
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(), "score", predicted)


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(
        docs, load_standard_ranks(tokenizer_dir), decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 20 or more words, keeping the first, and hash each remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_words=20
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")
