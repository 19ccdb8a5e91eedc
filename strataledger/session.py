"""Spark session configuration and the shared directory for checkpoints and scratch tables."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings only tune performance and skew handling; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_LOCK = threading.RLock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``spark-submit`` may set the master."""
    builder = SparkSession.builder.appName("strataledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder of ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="strataledger-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``materialize`` and have Spark delete its shuffle files immediately.

    Shuffle files otherwise remain on executor disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    cleanup_key = _SHUFFLE_CLEANUP_KEY
    previous_value = conf.get(cleanup_key)
    conf.set(cleanup_key, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df = df.select("*")
    finally:
        conf.set(cleanup_key, previous_value)
    return materialize(df)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Allow ``count`` concurrent partition writers per task to avoid sorting before a write.

    The setting is session-wide, so a lock serializes access across threads.
    """
    with _MAX_WRITERS_LOCK:
        previous_value = spark.conf.get(_MAX_WRITERS_KEY)
        spark.conf.set(_MAX_WRITERS_KEY, count)
        try:
            yield
        finally:
            spark.conf.set(_MAX_WRITERS_KEY, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster.

    Wait for all steps to finish, then return their results or raise the first error in step order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
