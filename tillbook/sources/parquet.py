"""Plain Parquet storage for fully overwritten results and tables updated by partition."""

import secrets
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, extract, lit, month, weekofyear, year
from pyspark.sql.types import IntegerType, StructField, StructType

from tillbook.session import changed_settings
from tillbook.sources.filesystem import Location
from tillbook.workspace import unique_name

Periods = Collection[int | None]

# Settings for writes in which each task covers only a few table partitions.
PERIOD_WRITE_SETTINGS = {
    # Keep one file open per partition. Otherwise each task would sort and spill all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Prevent a union of periods with one task each from collapsing into a single task.
    "spark.sql.unionOutputPartitioning": "false",
}

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Determines an append's temporary folder. Appends share one by default, so a rerun would commit
# the completed task output of a killed run along with its own.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


def save(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with ``df`` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_saved(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``save``, or return an empty DataFrame if the folder does not exist."""
    exists = Location(spark, folder).exists()
    return (
        spark.read.schema(schema).parquet(folder)
        if exists
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_cols).limit(0)


@dataclass(frozen=True)
class Period:
    """A low-cardinality partition column and the transform deriving it from a date or other key."""

    name: str
    of: Callable[[Column], Column]


YEAR = Period("year", year)
MONTH = Period("year_month", lambda date: year(date) * 100 + month(date))
WEEK = Period(
    "year_week", lambda date: extract(lit("YEAROFWEEK"), date) * 100 + weekofyear(date)
)


class DiskUsage(NamedTuple):
    """A partition's file count and total size in bytes."""

    files: int
    size: int


@dataclass(frozen=True)
class PeriodTable:
    """A Parquet table partitioned by period, so that updates read and write few partitions.

    The table works with any Parquet reader. Concurrent writers are not supported.

    Attributes:
        schema: The table schema, excluding the partition column.
        period: ``YEAR``, ``MONTH`` or ``WEEK``. With shorter periods, corrections rewrite less.
        by: The SQL expression from which the period is derived. Nulls get their own partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Period = MONTH
    by: str = "date"

    def periods_of(self, df: DataFrame) -> Periods:
        """Collect the distinct periods in ``df``. Its date range bounds the result size."""
        return [period for (period,) in df.select(self._period()).distinct().collect()]

    def periods(self) -> Periods:
        """List the periods stored in the table."""
        return list({*self._folders()}.union(*self._interrupted_rewrites().values()))

    def usage(self) -> dict[int | None, DiskUsage]:
        """Return each partition's data file count and total size in bytes."""
        folders = self._folders().items()
        return {
            period: DiskUsage(*self._location(name).usage()) for period, name in folders
        }

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the given periods (all by default) without listing files in other partitions.

        Partitions whose swap was interrupted are read from their staged copy, so none is missing.
        """
        periods_to_read = set(self.periods() if periods is None else periods)
        staged_dfs = []
        for staging_dir, staged_periods in self._interrupted_rewrites().items():
            matched_periods = lit(list(periods_to_read & staged_periods)).cast(
                "array<int>"
            )
            is_matched = F.exists(
                matched_periods, lambda period: period.eqNullSafe(self._period())
            )
            staged_dfs.append(self._read_copy(staging_dir).filter(is_matched))
            periods_to_read -= staged_periods
        paths = [
            f"{self.path}/{name}"
            for key, name in self._folders().items()
            if key in periods_to_read
        ]
        read_schema = StructType(
            [*self.schema, StructField(self.period.name, IntegerType())]
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        committed_df = (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )
        return reduce(
            DataFrame.union, staged_dfs, committed_df.select(self.schema.names)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Fail if the folder contains data in a different layout."""
        self._folders()
        self._write(self._gathered(df), "overwrite", partitionOverwriteMode="static")

    def overwrite_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, leaving the others untouched.

        Use this for data that can be recomputed. Use ``rewrite`` for data derived from this table.
        """
        self.finish_interrupted_rewrites()
        self._write(self._gathered(df), "overwrite", partitionOverwriteMode="dynamic")

    def extend(
        self, periods: Periods, get_new_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Call ``get_new_rows`` on the given periods' rows, then append and return the result."""
        self.finish_interrupted_rewrites()
        new_df = get_new_rows(self.read(periods))
        attempt_options = {_ATTEMPT_SETTING: str(secrets.randbits(31))}
        self._write(self._gathered(new_df), "append", **attempt_options)
        return new_df

    def rewrite(
        self,
        periods: Periods,
        transform: Callable[[DataFrame], DataFrame],
        max_files: Mapping[int | None, int] | None = None,
    ) -> None:
        """Rewrite the given periods with ``transform``, which must not leave a partition empty.

        The new rows are fully staged before anything is replaced, so a failed transform leaves
        the table unchanged. If the application crashes while Spark swaps the partitions,
        ``read`` uses the staged copy and the next write completes the swap first.
        ``max_files`` caps the file count of each partition, compacting it without a shuffle.
        """
        self.finish_interrupted_rewrites()
        if not periods:
            return
        staging_dir = f"_pending/{unique_name('rewrite')}"
        transformed_df = transform(self.read(periods))
        if max_files:
            self._write_to(
                f"{self.path}/{staging_dir}",
                self._dated(transformed_df),
                "errorifexists",
            )
        else:
            transformed_df.to(self.schema).write.parquet(f"{self.path}/{staging_dir}")
        for period in periods:
            value = _NULL_PARTITION if period is None else period
            self._location(
                staging_dir, "_periods", f"{self.period.name}={value}"
            ).touch()
        self._location(staging_dir, "_READY").touch()
        self._swap_in(staging_dir, max_files)
        # Remove the marker first, so that a partially deleted copy is never treated as ready.
        self._location(staging_dir, "_READY").remove()
        self._location(staging_dir).remove()

    def finish_interrupted_rewrites(self) -> None:
        """Complete interrupted partition swaps, so that any Parquet reader sees all rows."""
        for staging_dir in self._interrupted_rewrites():
            self._swap_in(staging_dir)

    def _interrupted_rewrites(self) -> dict[str, set[int | None]]:
        """Map each fully written but uncommitted staging folder to its periods."""
        staging_dirs = [
            f"_pending/{name}" for name in self._location("_pending").names()
        ]
        return {
            staging_dir: set(self._folders(staging_dir, "_periods"))
            for staging_dir in staging_dirs
            if self._location(staging_dir, "_READY").exists()
            and not self._location(staging_dir, "_DONE").exists()
        }

    def _read_copy(self, staging_dir: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/{staging_dir}")
        return df.select(self.schema.names)

    def _swap_in(
        self, staging_dir: str, max_files: Mapping[int | None, int] | None = None
    ) -> None:
        if max_files:
            df = self._merged(staging_dir, max_files)
        else:
            df = self._gathered(self._read_copy(staging_dir))
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        self._location(staging_dir, "_DONE").touch()

    def _folders(self, *parts: str) -> dict[int | None, str]:
        """Map periods to partition folders. Raise on any other layout instead of ignoring it."""
        folders = {}
        for name in self._location(*parts).names():
            column, _, value = name.partition("=")
            if column == self.period.name:
                folders[None if value == _NULL_PARTITION else int(value)] = name
            elif not name.startswith(("_", ".")):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.period.name}: {name}"
                )
        return folders

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).select("*", self._period())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it for writing."""
        # Rebalancing puts a small partition in one file and splits a large one across tasks.
        return self._dated(df).hint("rebalance", self.period.name)

    def _merged(
        self, staging_dir: str, max_files: Mapping[int | None, int]
    ) -> DataFrame:
        """Like ``_gathered``, but coalesce a partitioned staged copy without a shuffle."""
        partition_dfs = [
            self._read_copy(f"{staging_dir}/{name}").coalesce(max_files.get(period, 1))
            for period, name in self._folders(staging_dir).items()
        ]
        return self._dated(
            reduce(
                DataFrame.union, partition_dfs, empty_dataframe(self.spark, self.schema)
            )
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        self._write_to(self.path, df, mode, **options)

    def _write_to(self, folder: str, df: DataFrame, mode: str, **options: str) -> None:
        with changed_settings(df.sparkSession, PERIOD_WRITE_SETTINGS):
            df.write.mode(mode).options(**options).partitionBy(
                self.period.name
            ).parquet(folder)

    def _period(self) -> Column:
        return self.period.of(expr(self.by)).alias(self.period.name)

    def _location(self, *parts: str) -> Location:
        return Location(self.spark, "/".join([self.path, *parts]))
