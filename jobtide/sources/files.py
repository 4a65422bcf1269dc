"""File and directory utilities for any file system Spark is configured to use."""

import os
import re
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A local, HDFS or object store directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, _HADOOP_PATH)
        self._folder = self._hadoop_path(path)
        self._file_system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._folder)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._file_system.isDirectory(self._folder)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._folder).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._file_system.getContentSummary(self._folder).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, if any."""
        matches = self._file_system.globStatus(
            self._hadoop_path(escape_glob(self.path), pattern)
        )
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(
            self._file_system.open(self._hadoop_path(self._folder, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists.

        Only one concurrent writer succeeds on HDFS, where rename does not overwrite, and on mounted
        file systems that support hard links. Object stores offer no such guarantee.
        """
        temp_path = self._hadoop_path(self._folder, f"_draft-{uuid4().hex}")
        target_path = self._hadoop_path(self._folder, name)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._file_system.getUri().getScheme() == "file":
            try:
                os.link(*(self._local_path(path) for path in (temp_path, target_path)))
            except FileExistsError:
                return False
            except OSError:
                return self._rename(temp_path, target_path)
            self._file_system.delete(temp_path, False)
            return True
        return self._rename(temp_path, target_path)

    def _local_path(self, path: JavaObject) -> str:
        return self._file_system.makeQualified(path).toUri().getPath()

    def _rename(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        return not self._file_system.exists(target_path) and self._file_system.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``.

    It is deleted when the application ends, or on exit from a ``with`` block. These are the only
    directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent.rstrip('/')}/jobtide-{purpose}-{uuid4().hex}")
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *error: object) -> None:
        self._file_system.cancelDeleteOnExit(self._folder)
        self._file_system.delete(self._folder, True)
