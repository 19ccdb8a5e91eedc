"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import atexit
import uuid
from contextlib import suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from strataledger.session import get_checkpoint_dir

# Glob pattern matching the UUID suffix added by ``Folder.new_name``.
UNIQUE_SUFFIX = "[0-9a-f]" * 32


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def last_number(self, template: str, last_known: int = 0) -> int:
        """Find the highest entry number without a listing; assumes contiguous numbering from 1."""
        step = 1
        while step:
            if self._fs.exists(self._entry(template.format(last_known + step))):
                last_known, step = last_known + step, 2 * step
            else:
                step //= 2
        return last_known

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def is_file(self, name: str) -> bool:
        """Return whether an entry is a regular file."""
        return self._fs.isFile(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = self.new_name(".draft")
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, temp_name: str, name: str) -> None:
        """Move an entry named by ``new_name`` to its final name, failing if the target exists."""
        target_path = self._entry(name)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._entry(temp_name), target_path
        ):
            self.discard(temp_name)
            raise FileExistsError(self.path_of(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name. Only these names can be passed to ``discard``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, *names: str) -> None:
        """Recursively delete the given entries, whose names must come from ``new_name``."""
        for name in names:
            self._own_names.remove(name)
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared checkpoint directory, cleaned up on exit."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    name = checkpoint_dir.new_name(prefix)

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            checkpoint_dir.discard(name)

    return checkpoint_dir.path_of(name)
