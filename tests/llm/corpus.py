"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally.
CLASHING_NAMES = """row row_key count size score keeper kept keep_id shard hash doc slot draw epochs
source_key last_draw stays seed start matches number rule labels n_words token_ids node""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build documents from (id, text[, source]) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = frame(spark, "doc_id long, text string, source string", padded_rows)
    return with_clashing_columns(docs.repartition(num_partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
