"""Path utilities for any file system that Spark can write to."""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession

_PATHS_PER_CALL = 10_000


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path)

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._glob(pattern)
        jvm = self._spark._jvm
        if not len(statuses):
            return
        path_array = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(path_array)
        # Py4J calls are slow, so fetch paths in batches.
        for offset in range(0, len(statuses), _PATHS_PER_CALL):
            for path in (
                paths.slice(offset, offset + _PATHS_PER_CALL).mkString("\0").split("\0")
            ):
                yield "/".join(path.split("/")[-depth:])

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def usage(self) -> tuple[int, int]:
        """Return the directory's recursive file count and total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._system.create(self._path).close()

    def write(self, content: bytes) -> None:
        """Write a small file, creating any missing parent directories."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(content)

    def copy_to(self, path: str) -> None:
        """Copy the file, preserving its modification time. The destination must not exist."""
        target = Location(self._spark, path)
        hadoop_conf = self._system.getConf()
        self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            hadoop_conf,
        )
        mtime = self._system.getFileStatus(self._path).getModificationTime()
        target._system.setTimes(target._path, mtime, -1)

    def remove(self) -> None:
        """Recursively delete the path. Use only on paths the caller has just created."""
        self._system.delete(self._path, True)

    def _glob(self, pattern: str) -> JavaArray | list:
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri())
        glob_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{escaped_uri}/{pattern}"
        )
        return self._system.globStatus(glob_path) if self.is_folder() else []
