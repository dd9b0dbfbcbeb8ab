"""Read the retail tables from a data directory, one ``<name>.parquet`` file or directory each.

Pass ``catalog:<database>`` in place of a data directory to read that database's tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.schemas import as_string_schema, with_source_metadata
from tillbook.sources.catalog import (
    FEATURES_TABLE,
    SALES_TABLE,
    STORES_TABLE,
    create_scratch_catalog_database,
)
from tillbook.sources.filesystem import Location

_CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    @property
    def sales(self) -> DataFrame:
        """Loaded sales, normally one row per store, department and week."""
        return self._read(SALES_TABLE, schemas.SALES)

    @property
    def features(self) -> DataFrame:
        """Loaded regional indicators and markdown spend, normally one row per store and week."""
        return self._read(FEATURES_TABLE, schemas.FEATURES)

    @property
    def stores(self) -> DataFrame:
        """Loaded store master data, normally one row per store."""
        return self._read(STORES_TABLE, schemas.STORES)

    @property
    def sales_lines(self) -> DataFrame:
        """Raw sales records as strings, with source metadata."""
        return self._read(
            "sales_raw", with_source_metadata(as_string_schema(schemas.SALES))
        )

    @property
    def feature_lines(self) -> DataFrame:
        """Raw feature records as strings, with source metadata."""
        return self._read(
            "features_raw", with_source_metadata(as_string_schema(schemas.FEATURES))
        )

    @property
    def store_lines(self) -> DataFrame:
        """Raw store master records as strings, with source metadata."""
        return self._read(
            "store_raw", with_source_metadata(as_string_schema(schemas.STORES))
        )

    @property
    def sales_files(self) -> DataFrame:
        """Backfilled sales files, one row per file."""
        return self._read("sales_files", schemas.LANDED_FILES)

    @property
    def processed_files(self) -> DataFrame:
        """Files staged for loading by previous cleaning runs, one row per file."""
        return self._read("processed_files", schemas.PROCESSED_FILES)

    def database(self) -> str:
        """Return a database with the three loaded tables, registering files as external tables."""
        if self.folder.startswith(_CATALOG_PREFIX):
            return self.folder.removeprefix(_CATALOG_PREFIX)
        database = create_scratch_catalog_database(self.spark)
        for table, schema in (
            (SALES_TABLE, schemas.SALES),
            (FEATURES_TABLE, schemas.FEATURES),
            (STORES_TABLE, schemas.STORES),
        ):
            # Use a full URI: the catalog resolves relative paths against the warehouse directory.
            uri = Location(self.spark, self._path(table)).uri()
            self.spark.catalog.createTable(
                f"{database}.{table}", uri, "parquet", schema
            )
        return database

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self.folder.startswith(_CATALOG_PREFIX):
            return self.spark.table(f"{self.database()}.{table}").to(schema)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
