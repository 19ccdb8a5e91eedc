"""Ledger storage: partitioned Parquet directories tracked by a commit manifest.

Jobs need atomic multi-table writes, which Parquet alone does not provide. Every write therefore
goes to a new directory, and a transaction commits by publishing a small manifest that lists each
partition's directories. Only the affected partitions are replaced.
"""

from __future__ import annotations

import copy
import hashlib
import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from strataledger.operators.keyed import MAX_BROADCAST_KEYS, build_key_set
from strataledger.session import materialize, open_files
from strataledger.sources.feeds import to_ddl
from strataledger.sources.files import UNIQUE_SUFFIX, Folder
from strataledger.sources.tables import Partitioning, Table

# An append compacts any partition that exceeds this many directories.
MAX_FOLDERS = 64
# A task writing to more partitions than this falls back to sorting the remaining rows.
MAX_OPEN_FILES = 64
# Parquet v2 delta-encodes ids and amounts, and prefix-compresses account numbers.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class LedgerError(RuntimeError):
    """The operation is invalid in the ledger's current state. The ledger is left unchanged."""


class LedgerConflict(LedgerError):
    """Another job committed concurrently. This job is safe to retry."""


class Ledger:
    """Transactional table store at ``path``, supporting a single writer and concurrent readers.

    ``initial`` provides seed DataFrames that are read as stored tables until first modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version = 0
        self._commits = Folder(spark, self.folder.path_of("_commits"))
        self._initial = {table.name: df for table, df in (initial or {}).items()}
        self._state = {"tables": {}, "properties": {}}
        self._uncommitted: list[str] | None = None
        self._load()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically.

        Nested blocks join the outer transaction, even from another thread writing other tables.
        """
        if self._uncommitted is not None:
            yield
            return
        self._load()
        old_state = copy.deepcopy(self._state)
        staged_dirs = self._uncommitted = []
        try:
            yield
        except BaseException:
            self.folder.discard(*staged_dirs)
            raise
        finally:
            new_state, self._state, self._uncommitted = self._state, old_state, None
        if new_state != old_state:
            self._commit(new_state, staged_dirs)

    @property
    def properties(self) -> dict:
        """Small JSON values; changes made inside a transaction are committed with the tables."""
        return self._state["properties"]

    @property
    def tables(self) -> dict[str, Table]:
        """The stored table definitions, keyed by name."""
        return {
            name: Table(
                name, tuple(table["key"]), table["columns"], Partitioning(*table["by"])
            )
            for name, table in self._state["tables"].items()
        }

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions, including the open transaction's changes."""
        partitioning = table.partitioning
        if self._is_initial(table):
            df = self._initial[table.name]
            return (
                df if partitions is None else df.filter(partitioning.holds(partitions))
            )
        if not (dirs := self._folders(table, partitions)):
            return table.empty(self.spark)
        reader = self.spark.read.schema(
            to_ddl(table.stored_columns | {"write": "string"})
        )
        paths = map(self.folder.path_of, dirs)
        df = reader.option("basePath", self.folder.path_of(table.name)).parquet(*paths)
        if partitions is not None:
            df = df.filter(partitioning.holds(partitions, stored=True))
        return df.select(*table.columns)

    def partitions(self, table: Table) -> list[str] | None:
        """List the non-empty partitions, or return None if the table is still only seed data."""
        return None if self._is_initial(table) else list(self._layout(table))

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is empty, using metadata only."""
        return self.partitions(table) == []

    def revision(self, table: Table, partitions: Collection[str] | None = None) -> str:
        """Return a fingerprint that changes whenever the table or any given partition changes."""
        return hashlib.sha256(
            str(self._folders(table, partitions)).encode()
        ).hexdigest()[:16]

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        with self.transaction():
            self._set_layout(table, {})

    def replace(self, table: Table, df: DataFrame, in_place: bool = False) -> int:
        """Overwrite the table with ``df`` and return the row count.

        Set ``in_place`` to skip the shuffle when ``df`` is a narrow transformation of the table.
        """
        with self.transaction():
            return self._write(
                table, df, {}, in_place=in_place and not self._is_initial(table)
            )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows and return the row count. Their keys must not already exist."""
        with self.transaction():
            if self._is_initial(table):
                self.replace(table, self.read(table))
            count = self._write(table, df, self._layout(table))
            layout = self._layout(table)
            if to_compact := [
                name for name in layout if len(layout[name]) > MAX_FOLDERS
            ]:
                self._write(
                    table,
                    self.read(table, to_compact),
                    self._layout(table, without=to_compact),
                )
            return count

    def insert_absent(
        self, table: Table, df: DataFrame, key: Sequence[str] = ()
    ) -> int:
        """Insert rows whose ``key`` (default: the table key) is new, and return the row count."""
        key = key or table.key
        existing_keys = self.read(table).selectExpr(
            *(f"{name} AS _stored_{name}" for name in key)
        )
        join_condition = expr(
            " AND ".join(f"{name} <=> _stored_{name}" for name in key)
        )
        return self.append(table, df.join(existing_keys, join_condition, "left_anti"))

    def upsert(self, table: Table, df: DataFrame, removed: str = "false") -> int:
        """Upsert rows by key within their own partitions only, and return the input row count.

        Rows matching the SQL predicate ``removed`` are treated as deletes. To move a key to
        another partition, pass a delete for the old row along with the new row.
        """
        with self.transaction():
            if self.is_empty(table):
                return self.append(table, df.filter(f"NOT ({removed})"))
            df = materialize(table.conform(df, f"{removed} AS _removed"))
            counts = table.partitioning.counts(df)
            if counts:
                affected_partitions = None if self._is_initial(table) else list(counts)
                existing = self.read(table, affected_partitions)
                unchanged = existing.join(
                    build_key_set(df, table.key), list(table.key), "left_anti"
                )
                # Broadcasting the keys preserves the partitioning and order of unchanged rows.
                in_place = (
                    sum(counts.values()) <= MAX_BROADCAST_KEYS
                    and affected_partitions is not None
                )
                upserts = df.filter("NOT _removed")
                upserts = (
                    _repartition_for_write(table, upserts) if in_place else upserts
                )
                merged = unchanged.unionByName(upserts.select(*table.columns))
                self._write(
                    table,
                    merged,
                    self._layout(table, without=counts),
                    in_place=in_place,
                )
            return sum(counts.values())

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        where: str = "true",
        partitions: Collection[str] | None = None,
        rewrite: bool = False,
    ) -> int:
        """Apply ``transform`` to rows in ``partitions`` matching ``where``; count changed rows.

        ``transform`` must return every input row and flag modified ones in a ``changed`` column.
        Only partitions with changes are written. Set ``rewrite`` if all partitions will change.
        """
        with self.transaction():
            if not rewrite and not self._is_initial(table):
                updated = transform(self.read(table, partitions).filter(where))
                return self.upsert(table, updated.filter("changed"))
            df = self.read(table)
            unmatched = df.filter(f"({where}) IS NOT TRUE")
            merged = transform(df.filter(where)).unionByName(
                unmatched, allowMissingColumns=True
            )
            return self._write(table, merged, {}, counted="changed")

    def folders(self, table: Table) -> list[str]:
        """List the table's data directories."""
        return [self.folder.path_of(name) for name in self._folders(table)]

    def superseded_folders(self) -> list[str]:
        """List directories that have been superseded, or orphaned by a killed job.

        They are retained for readers of earlier commits and must be cleaned up manually.
        """
        active_dirs = {
            name for table in self.tables.values() for name in self._folders(table)
        }
        active_parents = {name.rpartition("/")[0] for name in active_dirs}
        candidates = []
        for table in self.folder.names("*"):
            for write_dir in self.folder.names(f"{table}/write=id-{UNIQUE_SUFFIX}"):
                write_dir = f"{table}/{write_dir}"
                subdirs = (
                    self.folder.names(f"{write_dir}/*=*")
                    if write_dir in active_parents
                    else []
                )
                candidates += [f"{write_dir}/{name}" for name in subdirs] or [write_dir]
        return [
            self.folder.path_of(name) for name in candidates if name not in active_dirs
        ]

    def _is_initial(self, table: Table) -> bool:
        return table.name in self._initial and table.name not in self._state["tables"]

    def _layout(
        self, table: Table, without: Collection[str] = ()
    ) -> dict[str, list[str]]:
        """Map each partition to its data directories."""
        metadata = self._state["tables"].get(
            table.name, {"columns": table.columns, "layout": {}}
        )
        if metadata["columns"] != table.columns:
            raise LedgerError(
                f"Table {table.name} is stored with the columns {', '.join(metadata['columns'])}."
                " If these are encrypted, decrypt the ledger first."
            )
        return {
            name: dirs
            for name, dirs in metadata["layout"].items()
            if name not in without
        }

    def _set_layout(self, table: Table, layout: dict[str, list[str]]) -> None:
        metadata = {
            "key": list(table.key),
            "columns": table.columns,
            "by": list(table.partitioning),
        }
        self._state["tables"][table.name] = metadata | {
            "layout": dict(sorted(layout.items()))
        }

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        layout = self._layout(table)
        selected = layout if partitions is None else partitions
        return [directory for name in selected for directory in layout.get(name, [])]

    def _write(
        self,
        table: Table,
        df: DataFrame,
        layout: dict[str, list[str]],
        counted: str = "true",
        in_place: bool = False,
    ) -> int:
        """Set the table to ``layout`` plus ``df``; count the written rows matching ``counted``.

        With ``in_place``, rows are already grouped by partition and are not shuffled or sorted.
        """
        write_dir = self.folder.new_name(f"{table.name}/write=id")
        partition_col = table.partitioning.name
        self._uncommitted.append(write_dir)
        observation = Observation()
        metrics = (expr("count(*) AS rows"), expr("count_if(_counted) AS counted"))
        df = table.conform(df, f"{counted} AS _counted")
        df = df if in_place else _repartition_for_write(table, df)
        writer = (
            df.observe(observation, *metrics)
            .drop("_counted")
            .write.options(**_FILE_OPTIONS)
        )
        with (
            open_files(self.spark, MAX_OPEN_FILES)
            if partition_col and in_place
            else nullcontext()
        ):
            writer.parquet(
                self.folder.path_of(write_dir), partitionBy=partition_col or None
            )

        if not observation.get["rows"]:
            self._uncommitted.remove(write_dir)
            self.folder.discard(write_dir)
        elif partition_col:
            for partition_dir in self.folder.names(f"{write_dir}/{partition_col}=*"):
                name = partition_dir.partition("=")[2]
                layout[name] = [*layout.get(name, []), f"{write_dir}/{partition_dir}"]
        else:
            layout[""] = [*layout.get("", []), write_dir]
        if layout or table.name in self._state["tables"] or table.name in self._initial:
            self._set_layout(table, layout)
        return observation.get["counted"]

    def _load(self) -> None:
        self.version = self._commits.last_number("{:010}.json", self.version)
        if self.version:
            self._state = json.loads(
                self._commits.read_text(f"{self.version:010}.json")
            )

    def _commit(self, state: dict, staged_dirs: list[str]) -> None:
        try:
            content = json.dumps(state, indent=1).encode()
            self._commits.publish(f"{self.version + 1:010}.json", content)
        except FileExistsError as error:
            self.folder.discard(*staged_dirs)
            raise LedgerConflict(
                "Another job changed the ledger meanwhile; run again."
            ) from error
        self.version, self._state = self.version + 1, state


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by partition column to avoid small files, then sort by the clustering columns."""
    partition_col = table.partitioning.name
    return (
        df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, *table.clustered_by
        )
        if partition_col
        else df
    )
