"""Read text files as numbered lines or whole files, with paths relative to the source folder."""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.readwriter import DataFrameReader

from tillbook.operators.joins import join_stored_lookup
from tillbook.session import changed_settings
from tillbook.sources.hidden import FileTree
from tillbook.workspace import checkpoint

CSV_FILES = "*.csv"

_BLOCK = ["_file", "_block_start"]
_LISTING_TASKS_PER_CORE = 4
# Spark's 4 MB default packs only 32 files per task, and downstream steps inherit the task count.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "32k"}
_SMALL_FILE_BYTES = 8 * 2**20


class EmptySourceError(ValueError):
    """Raised when a source folder has no input, to avoid overwriting data with an empty result."""


def has_files(scan_df: DataFrame) -> bool:
    """Check whether a file scan has any input files, without copying the listing into Python."""
    return len(scan_df._jdf.inputFiles()) > 0


def block_columns() -> list[Column]:
    """Return a file scan's file path and block offset columns, as needed by ``number_lines``."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block_start"),
    ]


def arrival_time() -> Column:
    """Return the scanned file's modification time in UTC, regardless of the session time zone."""
    epoch_micros = unix_micros("_metadata.file_modification_time")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", epoch_micros, epoch).alias("arrived_at")


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Replace a file scan's ``block_columns`` with ``line_no``, starting at 1 in each file.

    Rows are numbered within their block and offset by the row count of the preceding blocks, so a
    large file stays distributed across tasks. Checkpointing keeps the numbers stable and avoids
    reopening every file in downstream steps.
    """
    lines_df = checkpoint(scan_df.withColumn("_row", monotonically_increasing_id()))
    running_count = F.sum(count("*")).over(
        Window.partitionBy("_file").orderBy("_block_start")
    )
    offsets_df = lines_df.groupBy(*_BLOCK).agg(
        (running_count - F.max("_row")).alias("_shift")
    )
    return (
        join_stored_lookup(lines_df, checkpoint(offsets_df), _BLOCK)
        .withColumn("line_no", col("_row") + col("_shift"))
        .drop(*_BLOCK, "_row", "_shift")
    )


def read_lines(spark: SparkSession, tree: FileTree, pattern: str = "*") -> DataFrame:
    """Recursively read matching files as ``path``, ``line_no`` and ``line``, split on LF or CRLF.

    Small CSV files are read whole, which opens them much faster and numbers their lines without
    a join. All other files are read in blocks, so they can be compressed or of any size.
    """
    is_csv = col("_metadata.file_name").endswith(".csv")
    is_small_csv = is_csv & (col("_metadata.file_size") <= _SMALL_FILE_BYTES)
    path = tree.path().alias("path")
    line = regexp_replace("value", r"\r\z", "").alias("line")
    text = regexp_replace(col("content").cast("string"), r"\A\x{FEFF}", "")
    raw_lines = regexp_extract_all(text, lit(r"(?!\z)([^\n]*+)\n?")).alias("values")
    with _limit_listing_tasks(spark), changed_settings(spark, _MANY_FILES_PER_TASK):
        files_df = _reader(spark, pattern).format("binaryFile").load(tree.roots)
        lines_df = checkpoint(
            files_df.filter(is_small_csv)
            .select(path, raw_lines)
            .select("path", posexplode("values").alias("place", "value"))
            .select("path", line, (col("place") + 1).cast("long").alias("line_no"))
        )
        if files_df.filter(~is_small_csv).isEmpty():
            return lines_df
        scan_df = _reader(spark, pattern).option("lineSep", "\n").text(tree.roots)
        return lines_df.union(
            number_lines(
                scan_df.filter(~is_small_csv).select(path, line, *block_columns())
            )
        )


def list_files(spark: SparkSession, tree: FileTree) -> DataFrame:
    """Recursively list the ``path`` of every file, including empty files, which scans skip.

    Uses the listing that Spark builds when planning a scan of the folder. No files are opened, and
    the listed paths are loaded into the DataFrame without leaving the JVM.
    """
    with _limit_listing_tasks(spark):
        uris = _reader(spark).text(tree.roots)._jdf.inputFiles()
    listing = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    unread_df = spark.createDataFrame(
        pa.table({"path": pa.array(tree.unread, pa.string())})
    )
    return (
        DataFrame(listing.toDF(), spark)
        .select(tree.path("value").alias("path"))
        .union(unread_df)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files of up to 2 GB each as ``path``, ``arrived_at`` and ``content``.

    Hidden files that do not match ``*.csv`` are returned with empty content.
    """
    tree = FileTree(spark, folder)
    contents_df = (
        _reader(spark)
        .format("binaryFile")
        .load(tree.roots)
        .select(
            tree.path().alias("path"), arrival_time(), col("content").cast("string")
        )
    )
    return (
        list_files(spark, tree)
        .join(contents_df, "path", "left")
        .fillna({"content": ""})
    )


def _limit_listing_tasks(spark: SparkSession) -> AbstractContextManager:
    """Cap listing parallelism. Spark's default task per folder costs far more than the listing."""
    max_tasks = str(_LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return changed_settings(spark, {config_key: max_tasks})


def _reader(spark: SparkSession, pattern: str = "*") -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
