"""Helpers for declaring CLI commands, and argument definitions shared between them."""

import datetime
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import EMPTY_SCHEMA
from tillbook.sources.landing import Landing
from tillbook.sources.parquet import MONTH, WEEK, YEAR
from tillbook.sources.relational import Database

Argument = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]

PERIODS = {"year": YEAR, "month": MONTH, "week": WEEK}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The action's name and docstring supply its name and help text."""

    action: Action
    arguments: Sequence[Argument]

    @property
    def name(self) -> str:
        """The subcommand name, in kebab case."""
        return self.action.__name__.replace("_", "-")


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Return a decorator that wraps a ``(spark, args)`` function in a ``Command``."""
    return lambda action: Command(action, arguments)


def argument(name: str, help_text: str, **kwargs: object) -> Argument:
    """Declare an argument; ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def flag(name: str, help_text: str) -> Argument:
    """Declare a boolean flag."""
    return argument(name, help_text, action="store_true")


def pairs(name: str, help_text: str) -> Argument:
    """Declare a repeatable ``KEY=VALUE`` option."""
    return argument(
        name, help_text, action="append", type=_pair, default=[], metavar="KEY=VALUE"
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def landing_arguments(**help_by_name: str) -> list[Argument]:
    """Declare arguments for landing folders and their file format; see ``landing``."""
    return [
        *[argument(name, help_text) for name, help_text in help_by_name.items()],
        flag(
            "--bundled",
            "each line starts with its own file_name, line_no and arrived_at",
        ),
        pairs("--csv", "an option of Spark's CSV source, such as sep=;"),
    ]


def connection_arguments(required: bool = True) -> list[Argument]:
    """Declare the JDBC connection arguments; see ``build_database``."""
    return [
        argument(
            "--jdbc", "a JSON file of Spark JDBC options", required=required, type=Path
        ),
        argument(
            "--connections",
            "the most connections to open at a time",
            type=int,
            default=8,
        ),
    ]


SOURCE_ARGS = landing_arguments(source="the folder of landed CSV files")
DATA_ARG = argument("data", "a folder of <table>.parquet, or catalog:<database>")
DATABASE_ARG = argument("database", "the catalog database")
PERIOD_ARG = argument(
    "--period", "how the table is partitioned", choices=PERIODS, default="month"
)
EXTRA_ARG = argument(
    "--extra", "further columns of the files, such as 'remark string, till int'"
)
SHOW_ARG = argument("--show", "how many rows to print", type=int, default=20)


def landing(args: Namespace, arg_name: str = "source") -> Landing:
    """Build a ``Landing`` for the folder given by the ``arg_name`` argument."""
    return Landing(getattr(args, arg_name), args.bundled, dict(args.csv))


def date_argument(name: str, help_text: str) -> Argument:
    """Declare a date argument in ISO format (yyyy-mm-dd)."""
    return argument(name, help_text, type=datetime.date.fromisoformat)


def parse_extra_columns(args: Namespace) -> StructType:
    """Parse the ``--extra`` DDL string into a schema, which is empty if the option is unset."""
    return StructType.fromDDL(args.extra) if args.extra else EMPTY_SCHEMA


def read_source_lines(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    """Read the lines in the ``source`` folder with their full lineage metadata."""
    source = landing(args)
    return source.numbered(source.read(spark, schema))


def build_database(spark: SparkSession, args: Namespace) -> Database:
    """Build a ``Database``, reading options from a file to keep passwords out of process lists."""
    options = json.loads(args.jdbc.read_text())
    return Database(
        spark, {name: str(value) for name, value in options.items()}, args.connections
    )


def show(df: DataFrame, args: Namespace) -> None:
    """Print up to ``--show`` rows."""
    if args.show:
        df.show(args.show, truncate=False)
