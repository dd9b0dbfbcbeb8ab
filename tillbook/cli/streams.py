"""Streaming commands that update tables, dashboards and alerts as files arrive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tillbook.cli.arguments import (
    DATA_ARG,
    SHOW_ARG,
    SOURCE_ARGS,
    argument,
    command,
    date_argument,
    landing,
    landing_arguments,
    show,
)
from tillbook.models.scoring import train_sales_model
from tillbook.sources.dataset import Dataset
from tillbook.streaming.boards import HolidayAverages, StoreWeekTotals, WeeklyTopStore
from tillbook.streaming.job import StreamJob
from tillbook.streaming.monitors import WindowedQualityMonitor, StoreInactivityMonitor
from tillbook.streaming.offers import OfferSales
from tillbook.streaming.scores import SalesScores
from tillbook.streaming.tables import FeaturesUpsert, SalesIngest

_JOBS = {
    "sales-ingest": SalesIngest,
    "features-upsert": FeaturesUpsert,
    "store-week-totals": StoreWeekTotals,
    "weekly-top-store": WeeklyTopStore,
    "quality-windows": WindowedQualityMonitor,
    "silent-stores": StoreInactivityMonitor,
}
_RUN = [
    argument("folder", "the job's own folder, for its progress and tables"),
    argument(
        "--every",
        "keep running at this interval, such as '1 minute', instead of stopping",
    ),
    SHOW_ARG,
]


def _run(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        show(job.catch_up().result(), args)


@command(argument("job", "the job to run", choices=_JOBS), *SOURCE_ARGS, *_RUN)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    _run(_JOBS[args.job](spark, landing(args), args.folder), args)


@command(*SOURCE_ARGS, DATA_ARG, *_RUN)
def stream_holiday_averages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update average holiday sales per store type, using the dataset's stores."""
    stores = Dataset(spark, args.data).stores
    _run(HolidayAverages(spark, landing(args), stores, args.folder), args)


@command(
    *landing_arguments(sales="landing sales files", features="landing feature files"),
    *_RUN,
)
def stream_offer_sales(spark: SparkSession, args: Namespace) -> None:
    """Join the sales and offer streams on store and week, regardless of arrival order."""
    _run(
        OfferSales(
            spark, landing(args, "sales"), landing(args, "features"), args.folder
        ),
        args,
    )


@command(
    DATA_ARG,
    argument("model", "the folder to replace"),
    date_argument("before", "the cut-off"),
)
def learn_model(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model of expected sales per store department, using sales before a date."""
    train_sales_model(Dataset(spark, args.data).sales, args.before, args.model)


@command(
    *SOURCE_ARGS,
    argument("model", "the folder of the stored model"),
    date_argument("since", "the first date to score"),
    *_RUN,
)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming sales against a saved model, without retraining."""
    _run(SalesScores(spark, landing(args), args.model, args.since, args.folder), args)
