"""Entry points that run jobs against the tables in a data directory.

The data directory is treated as read-only. All writes go to a new location in the session's shared
directory, so these functions act as dry runs that leave live tables untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from tillbook.analyses.reports import total_sales
from tillbook.operators.cleaning import nullify_non_finite_measures
from tillbook.operators.stores import deduplicate_stores, store_history
from tillbook.plans import maintenance
from tillbook.schemas import STORE_WEEK_KEY
from tillbook.sources.catalog import (
    CLEAN_STORES_TABLE,
    ENRICHED_SALES_TABLE,
    publish,
    create_scratch_catalog_database,
)
from tillbook.sources.dataset import Dataset
from tillbook.sources.parquet import MONTH, YEAR, Period, PeriodTable, save
from tillbook.sources.relational import scratch_database
from tillbook.workspace import new_folder, unique_name


def store_table_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store table to one row per store, publish it to the catalog and return it."""
    stores = deduplicate_stores(Dataset(spark, data_dir).stores)
    return publish(stores, create_scratch_catalog_database(spark), CLEAN_STORES_TABLE)


def store_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each store's type and size."""
    history = store_history(Dataset(spark, data_dir).store_lines)
    return save(history, new_folder(spark, "store_history"))


def sales_append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the incoming rows that are not already in the sales table."""
    dataset = Dataset(spark, data_dir)
    return maintenance.append_new_sales(
        _working_copy(dataset.sales), dataset.sales_lines
    )


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming sales lines into the sales table and return the full table."""
    dataset = Dataset(spark, data_dir)
    table = _working_copy(dataset.sales)
    maintenance.upsert_sales(table, dataset.sales_lines, new_folder(spark, "set_aside"))
    return table.read()


def features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming feature lines into the features table and return the full table."""
    dataset = Dataset(spark, data_dir)
    table = _working_copy(nullify_non_finite_measures(dataset.features))
    maintenance.upsert_features(table, dataset.feature_lines)
    return table.read()


def sales_double_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated sales table and return each store's overstated sales amount."""
    sales = Dataset(spark, data_dir).sales
    return maintenance.repair_duplicate_loads(
        sales, new_folder(spark, "repaired_sales")
    )


def dept_month_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly department totals, apply the incoming batch and return the changed totals."""
    dataset = Dataset(spark, data_dir)
    totals = maintenance.dept_month_table(spark, new_folder(spark, "dept_months"))
    return maintenance.refresh_dept_months(
        _working_copy(dataset.sales), totals, dataset.sales_lines
    )


def _working_copy(df: DataFrame, period: Period = MONTH) -> PeriodTable:
    spark = df.sparkSession
    table = PeriodTable(spark, new_folder(spark, "table"), df.schema, period)
    table.overwrite(df)
    return table
