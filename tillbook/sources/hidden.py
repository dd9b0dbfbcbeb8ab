"""Read files that Spark skips because a file or directory name starts with ``_`` or ``.``.

Upstream sources do use such names, e.g. ``_retry/week7.csv``, and Spark has no option to read
them. They are listed separately and read from copies with visible names. Only known marker
files and other jobs' staging directories are excluded.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import count

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode, when

from tillbook.sources.filesystem import Location
from tillbook.workspace import new_folder

# Marker, checksum and staging paths that file systems and committers write alongside the data.
MARKER_PATTERNS = (
    "_SUCCESS",
    "_committed_*",
    "_spark_metadata",
    "_started_*",
    "_temporary",
    "__magic*",
    ".*.crc",
    ".spark-staging-*",
)
# Hidden files are listed and copied on the driver, which does not scale to many files.
MAX_HIDDEN_FILES = 10_000

_VISIBLE_PREFIX = "v"


class HiddenFilesError(ValueError):
    """Raised when a directory contains hidden data files that the job cannot read."""


def hidden_files(spark: SparkSession, base_dir: str) -> list[str]:
    """List the files that Spark skips, relative to ``base_dir`` and excluding markers."""
    hidden_paths = []
    for depth in count():
        any_visible = False
        for path in Location(spark, base_dir).matches("[^_.]*/" * depth + "*"):
            if not path.rpartition("/")[2].startswith(("_", ".")):
                any_visible = True
                continue
            for file_path in _files_under(spark, base_dir, path):
                hidden_paths.append(file_path)
                if len(hidden_paths) > MAX_HIDDEN_FILES:
                    raise HiddenFilesError(
                        f"too many hidden files in {base_dir}; rename {path}"
                    )
        if not any_visible:
            return hidden_paths


class FileTree:
    """A batch job's input directory, including its hidden ``*.csv`` files.

    Attributes:
        roots: Directories to scan: the input and, if needed, one with visible copies.
        unread: Hidden non-CSV files, such as in-progress uploads.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        hidden_paths = hidden_files(spark, base_dir)
        self._spark = spark
        self.unread = [path for path in hidden_paths if not path.endswith(".csv")]
        self.roots = [base_dir]
        if csv_paths := [path for path in hidden_paths if path.endswith(".csv")]:
            self.roots.append(new_folder(spark, "revealed"))
        for path in csv_paths:
            visible_path = "/".join(_VISIBLE_PREFIX + name for name in path.split("/"))
            Location(spark, f"{base_dir}/{path}").copy_to(
                f"{self.roots[1]}/{visible_path}"
            )

    def path(self, uri_col: str = "_metadata.file_path") -> Column:
        """Map scanned file URIs to their original paths, relative to the input directory."""
        path = relative_path(self._spark, self.roots[0], uri_col)
        for staging_dir in self.roots[1:]:
            original_path = regexp_replace(
                relative_path(self._spark, staging_dir, uri_col),
                f"(^|/){_VISIBLE_PREFIX}",
                "$1",
            )
            path = when(
                col(uri_col).contains(staging_dir.rpartition("/")[2]), original_path
            ).otherwise(path)
        return path


def relative_path(
    spark: SparkSession, base_dir: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Convert file URIs to paths relative to ``base_dir``. Paths outside it remain absolute."""
    root = Location(spark, base_dir).absolute_path().rstrip("/") + "/"
    encoded_path = regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    # Escape plus signs, which url_decode would otherwise convert to spaces.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return regexp_replace(path, rf"\A{re.escape(root)}", "")


def _files_under(spark: SparkSession, base_dir: str, path: str) -> Iterator[str]:
    if any(
        fnmatchcase(path.rpartition("/")[2], pattern) for pattern in MARKER_PATTERNS
    ):
        return
    location = Location(spark, f"{base_dir}/{path}")
    if not location.is_folder():
        yield path
        return
    for name in location.names():
        yield from _files_under(spark, base_dir, f"{path}/{name}")
