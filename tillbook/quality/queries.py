"""Entry points that run each data quality check on a dataset with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import files, tables
from tillbook.sources.dataset import Dataset


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check backfilled files for bad extensions, bad headers, ragged lines and duplicates."""
    return files.sales_file_audit(Dataset(spark, data_dir).sales_files)


def feature_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-weeks with multiple feature rows and list the conflicting columns."""
    dataset = Dataset(spark, data_dir)
    return tables.feature_key_conflicts(dataset.features, dataset.sales)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales per store that inner joins would drop or duplicate."""
    dataset = Dataset(spark, data_dir)
    return tables.join_loss_audit(dataset.sales, dataset.features, dataset.stores)


def holiday_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-weeks whose sales holiday flag differs from the chain-wide flag in features."""
    dataset = Dataset(spark, data_dir)
    return tables.holiday_flag_conflicts(dataset.sales, dataset.features)


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weeks with no loaded sales for a store."""
    return tables.store_reporting_gaps(Dataset(spark, data_dir).sales)


def incomplete_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-weeks that were loaded with some departments missing."""
    return tables.incomplete_store_weeks(Dataset(spark, data_dir).sales)
