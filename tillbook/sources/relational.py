"""Parallel reads and atomic writes for relational databases over JDBC.

Spark's JDBC writer commits per task: a failed job leaves partial output, and a task whose
executor is lost after committing writes duplicates on retry. Rows are therefore loaded into a
staging table, validated by row count, and inserted into the target in one database transaction.
"""

import datetime
import math
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.parquet import empty_dataframe
from tillbook.workspace import checkpoint, unique_name

JDBC_SETTINGS = "spark.tillbook.jdbc."

_STAGING_ATTEMPTS = 3


class StagingError(RuntimeError):
    """Raised when a staging table has the wrong row count after every load attempt."""


@dataclass(frozen=True)
class Database:
    """A relational database that all executors can reach.

    Attributes:
        options: Spark JDBC options: ``url`` and any other connection properties, such as
            ``user`` and ``password``. They are never printed or stored.
        connections: The maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def read(
        self, table: str, id_cols: Sequence[str], date_col: str | None = None
    ) -> DataFrame:
        """Read the whole table in parallel and lowercase its column names.

        With ``date_col``, per-date row counts from the database partition the read into ranges of
        similar size; one old outlier would skew equal-width ranges. Oversized ranges, and tables
        read without ``date_col``, are split by modulo on the integer ``id_cols``.
        """
        columns = self._columns(table)
        quoted_ids = [columns[name] for name in id_cols]
        if date_col is None:
            predicates = modulo_predicates(quoted_ids, self.connections)
        else:
            quoted_date = columns[date_col]
            counts_df = self._query(
                f"SELECT {quoted_date}, COUNT(*) AS n FROM {table} GROUP BY {quoted_date}"
            )
            predicates = date_predicates(
                quoted_date, dict(counts_df.collect()), quoted_ids, self.connections
            )
        properties = {"fetchsize": "10000", **self.options}
        df = self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=properties
        )
        return df.toDF(*columns).coalesce(self.connections)

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]

    def create_table(self, table: str, schema: StructType) -> None:
        """Create the table if it does not exist. An existing table keeps its types and indexes."""
        empty_dataframe(self.spark, schema).write.jdbc(
            self._url, table, "ignore", dict(self.options)
        )

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Atomically replace the table's rows with ``df``, leaving it unchanged on failure."""
        self.create_table(table, df.schema)
        with self.staged(table, df) as insert_sql:
            self.transaction(f"DELETE FROM {table}", insert_sql)

    @contextmanager
    def staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Stage each row exactly once and yield the INSERT statement for the target table."""
        df = checkpoint(df)
        staging_table = unique_name(f"{table}_staging")
        self.create_table(staging_table, df.schema)
        try:
            self._fill(staging_table, df)
            target_cols = self._columns(table)
            source_cols = self._columns(staging_table)
            yield (
                f"INSERT INTO {table} ({', '.join(target_cols[name] for name in source_cols)}) "
                f"SELECT {', '.join(source_cols.values())} FROM {staging_table}"
            )
        finally:
            self.transaction(f"DROP TABLE {staging_table}")

    def transaction(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction, rolling back on failure."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            df.write.jdbc(self._url, staging_table, "append", properties)
            # Task retries can only add rows, so a matching count means each row was written once.
            if self.count(staging_table) == expected_count:
                return
            self.transaction(f"DELETE FROM {staging_table}")
        raise StagingError(
            f"{staging_table} did not hold the {expected_count} rows sent to it"
        )

    def _query(self, statement: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, query=statement)
            .load()
        )

    def _columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to their quoted database identifiers."""
        names = self.spark.read.jdbc(
            self._url, table, properties=dict(self.options)
        ).columns
        return {name.lower(): f"{self._quote}{name}{self._quote}" for name in names}

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            if name not in ("url", "driver"):
                properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self._url, properties)

    @property
    def _url(self) -> str:
        return self.options["url"]

    @cached_property
    def _quote(self) -> str:
        with closing(self._connect()) as connection:
            return connection.getMetaData().getIdentifierQuoteString().strip()


def scratch_database(spark: SparkSession) -> Database:
    """Return a scratch database for trial runs. Callers should use unique table names.

    Uses the session's ``spark.tillbook.jdbc.<option>`` settings if present. Otherwise creates an
    embedded Derby database, which is visible only to this process and therefore works only in
    local mode.
    """
    options = {
        name.removeprefix(JDBC_SETTINGS): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_SETTINGS)
    }
    if options:
        return Database(spark, options)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {JDBC_SETTINGS}url to a database that all executors can reach"
        )
    derby_dir = tempfile.mkdtemp(prefix="tillbook-derby-")
    properties = spark._jvm.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{derby_dir}/derby.log")
    # Derby blocks on disk I/O whenever the log buffer fills, which is every 32 KB by default.
    properties.putIfAbsent("derby.storage.logBufferSize", str(2**20))
    return Database(spark, {"url": f"jdbc:derby:{derby_dir}/database;create=true"})


def modulo_predicates(id_cols: Sequence[str], num_partitions: int) -> list[str]:
    """Build SQL predicates that partition rows by modulo on integer IDs, even null or negative."""
    sum_expr = " + ".join(
        f"COALESCE(ABS(MOD({column}, {num_partitions})), 0)" for column in id_cols
    )
    return [
        f"MOD({sum_expr}, {num_partitions}) = {remainder}"
        for remainder in range(num_partitions)
    ]


def date_predicates(
    date_col: str,
    counts: Mapping[datetime.date | None, int],
    id_cols: Sequence[str],
    num_partitions: int,
) -> list[str]:
    """Build SQL predicates for similarly sized partitions from per-date row counts.

    Every possible row matches exactly one predicate, including rows inserted after counting.
    """
    target_size = max(1, math.ceil(sum(counts.values()) / num_partitions))
    ranges = [(f"{date_col} IS NULL", counts.get(None, 0))]
    lower_bound = f"{date_col} IS NOT NULL"
    row_count = 0
    for date in sorted(date for date in counts if date is not None):
        if row_count and row_count + counts[date] > target_size:
            ranges.append((f"{lower_bound} AND {date_col} < {{d '{date}'}}", row_count))
            lower_bound = f"{date_col} >= {{d '{date}'}}"
            row_count = 0
        row_count += counts[date]
    ranges.append((lower_bound, row_count))

    predicates = []
    for condition, row_count in ranges:
        if row_count <= target_size:
            predicates.append(condition)
        else:
            id_predicates = modulo_predicates(
                id_cols, math.ceil(row_count / target_size)
            )
            predicates.extend(
                f"{condition} AND {id_predicate}" for id_predicate in id_predicates
            )
    return predicates
