"""Commands that create and maintain stored tables."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.analyses.conditions import enriched_sales
from tillbook.cli.arguments import (
    DATA_ARG,
    DATABASE_ARG,
    PERIOD_ARG,
    PERIODS,
    SHOW_ARG,
    SOURCE_ARGS,
    argument,
    command,
    read_source_lines,
    landing,
    landing_arguments,
    show,
)
from tillbook.operators import stores
from tillbook.operators.cleaning import nullify_non_finite_measures
from tillbook.plans import chains, maintenance
from tillbook.schemas import FEATURES, SALES, STORES
from tillbook.sources.catalog import CLEAN_STORES_TABLE, ENRICHED_SALES_TABLE, publish
from tillbook.sources.dataset import Dataset
from tillbook.sources.parquet import YEAR, PeriodTable, save
from tillbook.sources.textfiles import CSV_FILES

logger = logging.getLogger(__name__)

_TABLE = argument("table", "the folder of the partitioned table")
_TARGET = argument("target", "the Parquet folder to replace")


def _get_period_table(
    spark: SparkSession, args: Namespace, schema: StructType = SALES
) -> PeriodTable:
    return PeriodTable(spark, args.table, schema, PERIODS[args.period])


@command(
    argument("kind", "the table to copy", choices=["sales", "features"]),
    DATA_ARG,
    _TABLE,
    PERIOD_ARG,
)
def partition(spark: SparkSession, args: Namespace) -> None:
    """Write loaded sales or features as a partitioned table that supports incremental updates."""
    dataset = Dataset(spark, args.data)
    df = (
        dataset.sales
        if args.kind == "sales"
        else nullify_non_finite_measures(dataset.features)
    )
    _get_period_table(spark, args, df.schema).overwrite(df)


@command(*SOURCE_ARGS, _TABLE, PERIOD_ARG)
def append_sales(spark: SparkSession, args: Namespace) -> None:
    """Append incoming sales rows that are not already in the table."""
    appended_df = maintenance.append_new_sales(
        _get_period_table(spark, args), landing(args).read(spark, SALES)
    )
    logger.info("appended %d rows", appended_df.count())


@command(
    *SOURCE_ARGS,
    _TABLE,
    argument("set_aside", "the folder for unusable lines"),
    PERIOD_ARG,
)
def upsert_sales(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected records into the sales table, keeping the latest per key."""
    maintenance.upsert_sales(
        _get_period_table(spark, args),
        read_source_lines(spark, args, SALES),
        args.set_aside,
    )


@command(*SOURCE_ARGS, _TABLE, PERIOD_ARG)
def upsert_features(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and revised records into the features table, keeping the latest per key."""
    source = landing(args)
    lines = source.numbered(source.read(spark, FEATURES, CSV_FILES))
    maintenance.upsert_features(_get_period_table(spark, args, FEATURES), lines)


@command(*SOURCE_ARGS, _TABLE, argument("year", "the year to rebuild", type=int))
def rebuild_year(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one partition of a year-partitioned sales table without rewriting the others."""
    table = PeriodTable(spark, args.table, SALES, YEAR)
    maintenance.rebuild_year(table, landing(args).read(spark, SALES), args.year)


@command(
    *SOURCE_ARGS,
    _TABLE,
    argument("totals", "the folder of the monthly totals"),
    SHOW_ARG,
)
def refresh_dept_months(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into a month-partitioned sales table and refresh affected monthly totals."""
    changed_df = maintenance.refresh_dept_months(
        PeriodTable(spark, args.table, SALES),
        maintenance.dept_month_table(spark, args.totals),
        read_source_lines(spark, args, SALES),
    )
    show(changed_df, args)


@command(
    *SOURCE_ARGS,
    _TABLE,
    DATABASE_ARG,
    argument("report", "the folder of the yearly report"),
    argument("run", "a folder for this refresh alone; name it again to resume"),
    argument("--stop-after", "the last stage to run: clean, load, publish or report"),
    PERIOD_ARG,
)
def refresh_sales(spark: SparkSession, args: Namespace) -> None:
    """Append a batch, then refresh the catalog table and yearly report. Runs can be resumed."""
    lines = landing(args).read(spark, SALES)
    chains.refresh_sales(
        lines,
        _get_period_table(spark, args),
        args.database,
        args.report,
        args.run,
        args.stop_after,
    )


@command(DATA_ARG, DATABASE_ARG)
def start_catalog(spark: SparkSession, args: Namespace) -> None:
    """Publish loaded tables to a catalog database, partitioning sales and features by month."""
    chains.start_catalog(Dataset(spark, args.data), args.database)


@command(
    *landing_arguments(
        sales="the delivered sales files", features="the delivered feature files"
    ),
    DATABASE_ARG,
    argument("folder", "the folder for the reports and the lines set aside"),
    SHOW_ARG,
)
def refresh_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into the month-partitioned catalog tables and rebuild the eleven reports."""
    sources = landing(args, "sales"), landing(args, "features")
    show(chains.refresh_catalog(spark, *sources, args.database, args.folder), args)


@command(
    _TABLE,
    PERIOD_ARG,
    argument("--file-mib", "the size to aim for", type=int, default=128),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by appends and streaming writes, preserving all columns."""
    existing_df = spark.read.option("mergeSchema", True).parquet(args.table)
    table = _get_period_table(
        spark, args, existing_df.drop(PERIODS[args.period].name).schema
    )
    logger.info(
        "compacted periods: %s", maintenance.compact(table, args.file_mib * 2**20)
    )


@command(DATA_ARG, _TARGET, SHOW_ARG)
def repair_sales(spark: SparkSession, args: Namespace) -> None:
    """Write sales with duplicate loads removed; list the stores with the most overstated sales."""
    overstated_stores = maintenance.repair_duplicate_loads(
        Dataset(spark, args.data).sales, args.target
    )
    show(overstated_stores.orderBy("sales_removed", ascending=False), args)


@command(*SOURCE_ARGS, _TARGET)
def store_history(spark: SparkSession, args: Namespace) -> None:
    """Write each store's type and size history from master files, with validity periods."""
    save(stores.store_history(read_source_lines(spark, args, STORES)), args.target)


@command(DATA_ARG, DATABASE_ARG)
def publish_stores(spark: SparkSession, args: Namespace) -> None:
    """Publish the store table, deduplicated to one row per store."""
    deduplicated_df = stores.deduplicate_stores(Dataset(spark, args.data).stores)
    publish(deduplicated_df, args.database, CLEAN_STORES_TABLE)


@command(DATA_ARG, DATABASE_ARG)
def publish_enriched(spark: SparkSession, args: Namespace) -> None:
    """Publish sales joined with their features and store type."""
    dataset = Dataset(spark, args.data)
    enriched_df = enriched_sales(dataset.sales, dataset.features, dataset.stores)
    publish(enriched_df, args.database, ENRICHED_SALES_TABLE)
