"""Commands that run reports, queries, quality checks and planning on the loaded tables."""

import importlib
import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.cli.arguments import (
    DATA_ARG,
    DATABASE_ARG,
    SHOW_ARG,
    argument,
    command,
    connection_arguments,
    date_argument,
    flag,
    build_database,
    show,
)
from tillbook.models import planning, stock
from tillbook.plans import monitoring, suite
from tillbook.sources.dataset import Dataset
from tillbook.sources.parquet import save

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(package: str) -> dict[str, Query]:
    module = importlib.import_module(f"tillbook.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = {
    name: function
    for package in ("analyses", "quality", "models", "plans")
    for name, function in _discover_queries(package).items()
}


@command(
    DATABASE_ARG,
    argument("output", "the folder under which each report is written"),
    flag("--cache", "hold the three tables in the executors while the reports run"),
    *connection_arguments(required=False),
    SHOW_ARG,
)
def reports(spark: SparkSession, args: Namespace) -> None:
    """Write and preview the eleven standard reports; with --jdbc, also write them as tables."""
    reports_by_name = suite.write_reports(
        spark, args.database, args.output, cache=args.cache
    )
    for name, df in reports_by_name.items():
        if args.jdbc:
            build_database(spark, args).replace_rows(name, df)
        print(name)
        show(suite.in_presentation_order(name, df), args)


@command(
    argument("name", "one of: %(choices)s", choices=QUERIES, metavar="name"),
    DATA_ARG,
    argument("--output", "a folder for the whole result, as Parquet"),
    *connection_arguments(required=False),
    argument(
        "--table", "the relational table for the result; by default the query's name"
    ),
    SHOW_ARG,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and print the result, optionally saving it to Parquet or a JDBC table."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result = save(result, args.output)
    if args.jdbc:
        build_database(spark, args).replace_rows(args.table or args.name, result)
    show(result, args)


@command(
    DATA_ARG,
    argument("log", "the Parquet folder to append the counts to"),
    argument(
        "--max-share",
        "fail if a fault affects more of a table",
        type=float,
        default=1.0,
    ),
    SHOW_ARG,
)
def check_quality(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on the three loaded tables and log the violation counts."""
    show(
        monitoring.check_quality(Dataset(spark, args.data), args.log, args.max_share),
        args,
    )


@command(
    DATA_ARG,
    argument("output", "the folder under which demand and stock are written"),
    date_argument(
        "--as-of", "the last week to learn from; by default the last trading week"
    ),
    argument(
        "--service-level", "how often stock should suffice", type=float, default=0.95
    ),
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Write the 13-week demand plan and the stock levels as of a date."""
    dataset = Dataset(spark, args.data)
    demand = planning.demand_plan(
        dataset.sales, dataset.features, dataset.stores, as_of=args.as_of
    )
    save(demand, f"{args.output}/demand")
    stock_levels = stock.stock_levels(
        dataset.sales, dataset.features, args.as_of, service_level=args.service_level
    )
    save(stock_levels, f"{args.output}/stock")
