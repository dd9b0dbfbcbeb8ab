"""Commands that load landed files into processed folders, the relational database and catalog."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillbook.cli.arguments import (
    DATA_ARG,
    DATABASE_ARG,
    EXTRA_ARG,
    SHOW_ARG,
    SOURCE_ARGS,
    argument,
    command,
    connection_arguments,
    parse_extra_columns,
    flag,
    read_source_lines,
    landing,
    landing_arguments,
    build_database,
    show,
)
from tillbook.plans import backfill, chains, history, ingest, loading, monitoring
from tillbook.quality.files import sales_file_audit
from tillbook.schemas import SALES
from tillbook.sources.catalog import FEATURES_TABLE, SALES_TABLE, STORES_TABLE
from tillbook.sources.dataset import Dataset
from tillbook.sources.parquet import save
from tillbook.sources.textfiles import read_files

_BACKFILL = argument("source", "the folder of back-filled files")
_PROCESSED = argument("target", "the processed CSV folder to replace")
_SKIPPED = argument("skipped", "the folder for what is left out")
_WORK_FOLDER = argument("folder", "the folder for the run's files")
_SALES_TABLE = argument(
    "--sales-table", "the relational sales table", default=SALES_TABLE
)
_STORES_TABLE = argument(
    "--stores-table", "the relational store table", default=STORES_TABLE
)
_DELIVERIES = {
    "sales": "the landed sales files",
    "features": "the landed feature files",
}


@command(
    *SOURCE_ARGS,
    _PROCESSED,
    flag("--single-file", "write one file, through one task"),
    argument(
        "--quarantine",
        "a folder for the lines with unreadable values, as they were sent",
    ),
    EXTRA_ARG,
)
def clean_sales(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate sales files into one processed CSV folder."""
    ingest.clean_sales_folder(
        spark,
        landing(args),
        args.target,
        args.single_file,
        parse_extra_columns(args),
        args.quarantine,
    )


@command(
    *SOURCE_ARGS,
    argument("accepted", "the folder for the usable lines"),
    argument("quarantine", "the folder for the faulty lines"),
)
def quarantine_sales(spark: SparkSession, args: Namespace) -> None:
    """Write valid sales lines and quarantine invalid ones with lineage and rejection reasons."""
    monitoring.quarantine_sales(
        read_source_lines(spark, args, SALES), args.accepted, args.quarantine
    )


@command(_BACKFILL, argument("report", "the folder for the findings"), SHOW_ARG)
def audit_files(spark: SparkSession, args: Namespace) -> None:
    """Audit sales files for invalid names or headers, ragged lines and duplicate files."""
    audit = save(sales_file_audit(read_files(spark, args.source)), args.report)
    show(audit.groupBy("status").count(), args)


@command(_BACKFILL, _PROCESSED, _SKIPPED, EXTRA_ARG)
def merge_backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge sales files with different schemas, matching columns by name."""
    extra_schema = parse_extra_columns(args)
    backfill.merge_sales_by_header(
        spark, args.source, args.target, args.skipped, extra_schema
    )


@command(_BACKFILL, DATABASE_ARG, _SKIPPED, EXTRA_ARG)
def append_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append new backfill rows to the catalog's monthly sales table, adding --extra columns."""
    backfill.append_backfill(
        spark, args.source, args.database, args.skipped, parse_extra_columns(args)
    )


@command(
    argument("prefix", "the folder of old processed files"),
    argument("backfill", "the folder of back-filled files"),
    DATA_ARG,
    *SOURCE_ARGS,
    DATABASE_ARG,
    argument(
        "report", "the folder for rows set aside, refused files and skipped lines"
    ),
)
def consolidate_history(spark: SparkSession, args: Namespace) -> None:
    """Publish one sales record per store, department and week from all sources, with lineage."""
    loaded_sales = Dataset(spark, args.data).sales
    history.consolidate_history(
        spark,
        args.prefix,
        args.backfill,
        loaded_sales,
        landing(args),
        args.database,
        args.report,
    )


@command(
    *SOURCE_ARGS,
    DATABASE_ARG,
    argument("--table", "the catalog table", default=FEATURES_TABLE),
    EXTRA_ARG,
)
def publish_features(spark: SparkSession, args: Namespace) -> None:
    """Clean feature files and overwrite the catalog's features table."""
    extra_schema = parse_extra_columns(args)
    ingest.publish_features(
        spark, landing(args), args.database, args.table, extra=extra_schema
    )


@command(
    argument("prefix", "the folder of processed CSV files"),
    *connection_arguments(),
    _SALES_TABLE,
    argument("--report", "a folder for the outcome of each file"),
    SHOW_ARG,
)
def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Append processed files to the relational sales table, loading each in full and only once."""
    load_report = loading.load_processed_sales(
        spark,
        args.prefix,
        build_database(spark, args),
        args.sales_table,
        report_folder=args.report,
    )
    show(load_report.groupBy("status").count(), args)


@command(*SOURCE_ARGS, *connection_arguments(), _STORES_TABLE)
def load_stores(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the relational store table with the latest master record for each store."""
    ingest.load_stores(
        spark, landing(args), build_database(spark, args), args.stores_table
    )


@command(
    DATABASE_ARG,
    *connection_arguments(),
    _SALES_TABLE,
    _STORES_TABLE,
    flag("--replace", "replace catalog tables that exist, instead of refusing"),
)
def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Copy the relational sales and store tables into the catalog."""
    source_db = build_database(spark, args)
    loading.import_sales(source_db, args.database, args.sales_table, args.replace)
    loading.import_stores(source_db, args.database, args.stores_table, args.replace)


@command(
    *landing_arguments(**_DELIVERIES, stores="the landed store master files"),
    DATABASE_ARG,
    _WORK_FOLDER,
    *connection_arguments(),
    _STORES_TABLE,
    SHOW_ARG,
)
def ingest_all(spark: SparkSession, args: Namespace) -> None:
    """Clean sales, publish features and load stores, logging metrics for each stage."""
    sources = [landing(args, name) for name in ("sales", "features", "stores")]
    metrics = monitoring.ingest_with_metrics(
        spark,
        *sources,
        build_database(spark, args),
        args.database,
        args.folder,
        args.stores_table,
    )
    show(metrics, args)


@command(
    *landing_arguments(**_DELIVERIES),
    DATABASE_ARG,
    _WORK_FOLDER,
    *connection_arguments(),
    _SALES_TABLE,
    _STORES_TABLE,
    SHOW_ARG,
)
def run_chain(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline, from landed files to the eleven reports."""
    totals = chains.run_chain(
        spark,
        landing(args, "sales"),
        landing(args, "features"),
        build_database(spark, args),
        args.database,
        args.folder,
        args.sales_table,
        args.stores_table,
    )
    show(totals, args)
