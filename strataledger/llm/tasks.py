"""Helpers for running Arrow and NumPy code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strataledger.llm.arrays import lengths_to_offsets, run_starts
from strataledger.sources.files import Folder, create_temp_folder

SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "strataledger-tasks.zip"
_PACKAGE_UPLOAD_LOCK = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Distribute this package to the executors and limit the Arrow batch size.

    Spark's default batches are costly because several copies are held off-heap. A batch size
    already configured on the session is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    sc = spark.sparkContext
    with _PACKAGE_UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            folder = Folder(spark, create_temp_folder(spark, "code"))
            folder.publish(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(folder.path_of(_ARCHIVE_NAME))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` string bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.append(run_starts(starts // size), len(values))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a column dict, to slices of about ``size`` in column ``by``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch[by], size):
                yield pa.record_batch(func(batch[chunk]))

    prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
