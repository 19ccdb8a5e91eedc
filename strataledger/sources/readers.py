"""Batch and streaming readers for raw feeds, always using the declared schema.

A feed comes in one of two forms. A *landed* feed is Parquet that already has ``line_no`` and
``received_at``. A *delivered* feed is the raw CSV or JSON files, read recursively and assigned line
numbers here. A file's ``received_at`` is the timestamp in its path, such as ``20250131T080000Z``,
falling back to its modification time. A path is treated as landed if it ends in ``.parquet`` or
contains such files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    struct,
    to_json,
    translate,
    try_to_timestamp,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from strataledger.functions.dates import bank_date, to_utc_date
from strataledger.functions.text import clean
from strataledger.session import materialize
from strataledger.sources import tables
from strataledger.sources.deliveries import number_lines
from strataledger.sources.feeds import Feed, to_ddl, strings
from strataledger.sources.files import Folder
from strataledger.sources.ledger import Ledger

log = logging.getLogger(__name__)

# A path, or a DataFrame already read from one.
Source = str | DataFrame

_FILE_NAME_YEAR_PATTERN = "(?<![0-9=])((?:19|2[0-9])[0-9]{2})(?![0-9])"
_PATH_YEAR_PATTERN = "year=(-?[0-9]+)"
_PATH_TIMESTAMP_PATTERN = r"[0-9]{8}T[0-9]{6}(?:\.[0-9]{6})?Z"


def find_feed_path(spark: SparkSession, input_dir: str, feed: Feed) -> str | None:
    """Return a path or glob matching all files and subdirectories prefixed with the feed name."""
    inputs = Folder(spark, input_dir)
    pattern = f"{feed.name}{{,[!a-zA-Z]*}}"
    names = inputs.names(pattern)
    if len(names) < 2:
        return inputs.path_of(names[0]) if names else None
    is_parquet = [name.endswith(".parquet") for name in names]
    if any(is_parquet) != all(is_parquet):
        raise ValueError(
            f"{input_dir} holds {feed.name} both as Parquet and as delivered files."
        )
    return inputs.path_of(f"{pattern}.parquet" if all(is_parquet) else pattern)


def require_feed_path(spark: SparkSession, input_dir: str, feed: Feed) -> str:
    """Like ``find_feed_path``, but raise ``FileNotFoundError`` if the feed is missing."""
    path = find_feed_path(spark, input_dir, feed)
    if path is None:
        raise FileNotFoundError(f"{input_dir} holds no {feed.name}.")
    return path


def read_feed(
    spark: SparkSession, feed: Feed, path: str, year: int | None = None
) -> DataFrame:
    """Read a file or directory, numbering delivered lines from 1 in file order.

    Delivered cost files use ``year``, falling back to the year in their path. Corrupt input raises
    an error instead of being quarantined.
    """
    df = _load(spark, spark.read, feed, path, year)
    if _may_be_corrupt(feed, df):
        df = materialize(df)
        if corrupt_record := df.filter("damaged IS NOT NULL").select("file").first():
            raise ValueError(f"{corrupt_record.file} is not well-formed JSON.")
    if _needs_line_numbers(feed, df):
        df, _ = number_lines(feed, df, tables.deliveries_table(feed).empty(spark))
    return _repartition_bulk_feed(feed, df.select(*feed.columns))


def ingest_feed(
    ledger: Ledger, feed: Feed, source: Source, year: int | None = None
) -> DataFrame:
    """Ingest a feed within a job's transaction. Numbered lines include their source ``file``.

    Line numbers are used as ids, so the ledger persists them: a new file continues the sequence,
    and a reprocessed file keeps its original numbers. Duplicate files yield no rows. Corrupt
    records are quarantined with their raw text.
    """
    spark = ledger.spark
    df = (
        source
        if isinstance(source, DataFrame)
        else _load(spark, spark.read, feed, source, year)
    )
    if _may_be_corrupt(feed, df):
        df = materialize(df)
        _quarantine_corrupt_records(ledger, feed, df)
    if _needs_line_numbers(feed, df):
        deliveries = tables.deliveries_table(feed)
        df, new_files = number_lines(feed, df, ledger.read(deliveries))
        ledger.append(deliveries, new_files)
    if "damaged" in df.columns:
        df = df.filter("damaged IS NULL")
    lineage_cols = ["file"] if {"file", "line_no"} <= set(df.columns) else []
    return _repartition_bulk_feed(feed, df.select(*feed.columns, *lineage_cols))


def stream_feed(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream. ``ingest_feed`` numbers each micro-batch's delivered lines."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = str(path).rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").is_file(name):
        # File streams require a directory or glob, so express a single file as a glob.
        path = f"{parent or '.'}/[{name[0]}]{name[1:]}"
    return _load(spark, reader, feed, path, year=None)


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    feed: Feed,
    path: str,
    year: int | None,
) -> DataFrame:
    path = str(path).rstrip("/")
    if path.endswith(".parquet") or Folder(spark, path).has("*.parquet"):
        return reader.schema(to_ddl(feed.columns)).parquet(path)

    source_names = {name: feed.json_keys.get(name, name) for name in feed.fields}
    schema = {
        source_names[name]: dtype for name, dtype in feed.fields.items()
    } | strings(*feed.marks)
    reader = reader.format(feed.file_format).options(
        **feed.options, recursiveFileLookup=True
    )
    columns = {
        name: _decode_code_page(col(f"`{key}`"), feed.code_page)
        for name, key in source_names.items()
    }
    columns |= _build_metadata_columns(feed, year) | {
        "damaged": lit(None).cast("string")
    }
    if feed.file_format == "json":
        reader = reader.option("columnNameOfCorruptRecord", "damaged")
        schema["damaged"], columns["damaged"] = "string", col("damaged")
    df = reader.schema(to_ddl(schema)).load(path)
    df = df.select(*(column.alias(name) for name, column in columns.items()))
    return _recover_corrupt_json(
        feed, df.withColumns({name: _parse_marker_date(name) for name in feed.marks})
    )


def _build_metadata_columns(feed: Feed, year: int | None) -> dict[str, Column]:
    """Build the metadata columns describing each row's source file."""
    file_path = col("_metadata.file_path")
    path_timestamp = try_to_timestamp(
        regexp_substr(file_path, lit(_PATH_TIMESTAMP_PATTERN)),
        lit("yyyyMMdd'T'HHmmss[.SSSSSS]X"),
    )
    metadata_cols = {
        "file": file_path,
        "block": col("_metadata.file_block_start"),
        "states_time": path_timestamp.isNotNull(),
        "received_at": coalesce(path_timestamp, "_metadata.file_modification_time"),
    }
    if "period_year" in feed.stamps:
        metadata_cols["period_year"] = coalesce(
            lit(year),
            regexp_extract(file_path, _PATH_YEAR_PATTERN, 1).try_cast("int"),
            regexp_extract("_metadata.file_name", _FILE_NAME_YEAR_PATTERN, 1).try_cast(
                "int"
            ),
        )
    return metadata_cols


def _parse_marker_date(name: str) -> Column:
    """Parse a marker column as a date, falling back to the delivery date if it is unparseable."""
    marker_date = coalesce(
        clean(name).try_cast("date"), bank_date(name), to_utc_date("received_at")
    )
    return when(clean(name).isNotNull(), marker_date)


def _recover_corrupt_json(feed: Feed, df: DataFrame) -> DataFrame:
    """Extract required fields from malformed JSON. A row is corrupt only if any are missing."""
    if not feed.salvaged:
        return df
    for name in feed.salvaged:
        raw_value = regexp_extract("damaged", rf'"{name}"\s*:\s*"?([^",}}]+)[",}}]', 1)
        df = df.withColumn(name, coalesce(name, raw_value.try_cast(feed.fields[name])))
    has_missing_fields = expr(" OR ".join(f"{name} IS NULL" for name in feed.salvaged))
    record_text = coalesce("damaged", to_json(struct(*feed.fields)))
    return df.withColumn("damaged", when(has_missing_fields, record_text))


def _may_be_corrupt(feed: Feed, df: DataFrame) -> bool:
    is_permissive = feed.file_format == "json" and feed.options["mode"] == "PERMISSIVE"
    return is_permissive and "damaged" in df.columns


def _quarantine_corrupt_records(ledger: Ledger, feed: Feed, df: DataFrame) -> None:
    corrupt_records = df.filter("damaged IS NOT NULL").selectExpr(
        "file", "damaged AS text", "'malformed_json' AS reason"
    )
    table = tables.corrupt_records_table(feed)
    if count := ledger.insert_absent(table, corrupt_records.distinct()):
        log.warning("%d damaged files or lines were set aside in %s", count, table.name)


def _decode_code_page(text: Column, code_page: str | None) -> Column:
    """Re-decode text read as Latin-1, since Spark does not support Windows code pages."""
    if code_page is None:
        return text
    c1_bytes = [bytes([byte]) for byte in range(0x80, 0xA0)]
    latin1_chars = [byte.decode("latin-1") for byte in c1_bytes]
    target_chars = [
        byte.decode(code_page, "ignore") or byte.decode("latin-1") for byte in c1_bytes
    ]
    return translate(text, "".join(latin1_chars), "".join(target_chars))


def _repartition_bulk_feed(feed: Feed, df: DataFrame) -> DataFrame:
    """Repartition a large feed if too few partitions would leave most cores idle during parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if feed.is_bulky and 2 * df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "line_no")
    return df


def _needs_line_numbers(feed: Feed, df: DataFrame) -> bool:
    return "line_no" in feed.stamps and "line_no" not in df.columns
