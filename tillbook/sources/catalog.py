"""Create, register and update tables in the Spark catalog."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from tillbook.session import changed_settings
from tillbook.sources.filesystem import Location
from tillbook.sources.parquet import MONTH, PERIOD_WRITE_SETTINGS, PeriodTable
from tillbook.workspace import shared_folder, unique_name

SALES_TABLE = "sales_data"
FEATURES_TABLE = "features_data"
STORES_TABLE = "store_data"
CLEAN_STORES_TABLE = "stores_clean"
ENRICHED_SALES_TABLE = "sales_enriched"
HISTORY_TABLE = "sales_history"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse."""
    if location is None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    else:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, location],
        )


def create_scratch_catalog_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory and return its name."""
    database = unique_name("tillbook")
    create_database(spark, database, f"{shared_folder(spark)}/{database}")
    return database


def publish(
    df: DataFrame, database: str, table: str, overwrite: bool = True
) -> DataFrame:
    """Save the DataFrame as a Parquet table, creating the database if needed, and return the table.

    If ``overwrite`` is false and the table exists, raise an error and leave it unchanged.
    """
    spark = df.sparkSession
    create_database(spark, database)
    mode = "overwrite" if overwrite else "errorifexists"
    df.write.format("parquet").mode(mode).saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def publish_by_month(df: DataFrame, database: str, table: str) -> None:
    """Overwrite a table, partitioning by the month of ``date`` so ``updating`` can modify it."""
    create_database(df.sparkSession, database)
    monthly_df = df.withColumn(MONTH.name, MONTH.of(col("date"))).hint(
        "rebalance", MONTH.name
    )
    writer = (
        monthly_df.write.format("parquet").mode("overwrite").partitionBy(MONTH.name)
    )
    with changed_settings(df.sparkSession, PERIOD_WRITE_SETTINGS):
        writer.saveAsTable(f"{database}.{table}")


@contextmanager
def updating(spark: SparkSession, database: str, table: str) -> Iterator[PeriodTable]:
    """Yield a ``PeriodTable`` for a month-partitioned table, then refresh its catalog metadata."""
    full_name = f"{database}.{table}"
    yield PeriodTable(
        spark,
        _location(spark, full_name),
        spark.table(full_name).drop(MONTH.name).schema,
    )
    _refresh(spark, full_name)


def register(source: PeriodTable, database: str, table: str) -> DataFrame:
    """Register or refresh a partitioned directory as an external table, without copying data.

    An existing table with the same name but a different location is replaced.
    """
    spark = source.spark
    full_name = f"{database}.{table}"
    uri = Location(spark, source.path).uri()
    create_database(spark, database)
    source.finish_interrupted_rewrites()
    if (
        not spark.catalog.tableExists(full_name)
        or Location(spark, _location(spark, full_name)).uri() != uri
    ):
        schema = StructType(
            [*source.schema, StructField(source.period.name, IntegerType())]
        )
        table_ddl = (
            f"({schema.toDDL()}) USING parquet PARTITIONED BY ({source.period.name})"
        )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [full_name])
        spark.sql(
            f"CREATE TABLE IDENTIFIER(?) {table_ddl} LOCATION ?", [full_name, uri]
        )
    _refresh(spark, full_name)
    return spark.table(full_name)


def add_columns(
    spark: SparkSession, database: str, table: str, columns: StructType
) -> None:
    """Add any missing columns to the table schema. New columns are null for existing rows."""
    full_name = f"{database}.{table}"
    existing_types = {
        column.name.lower(): column.dataType for column in spark.table(full_name).schema
    }
    for column in columns:
        data_type = existing_types.get(column.name.lower())
        if data_type is None:
            column_ddl = StructType([column]).toDDL()
            spark.sql(f"ALTER TABLE IDENTIFIER(?) ADD COLUMN {column_ddl}", [full_name])
        elif data_type != column.dataType:
            raise ValueError(
                f"{full_name} already has {column.name} as {data_type.simpleString()}"
            )


def _location(spark: SparkSession, full_name: str) -> str:
    [[description]] = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [full_name]
    ).collect()
    return json.loads(description)["location"]


def _refresh(spark: SparkSession, full_name: str) -> None:
    spark.catalog.recoverPartitions(full_name)
    spark.catalog.refreshTable(full_name)
