"""CLI entry point. Job exceptions propagate, so the process exits with a non-zero status."""

import logging
import time
from argparse import ArgumentParser
from collections.abc import Sequence

import tillbook
from tillbook.cli import loads, results, streams, tables
from tillbook.cli.arguments import Command, pairs
from tillbook.session import start_session

# Use a persistent metastore so that tables published by one command are visible to the next.
_PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}

COMMANDS = [
    member
    for module in (loads, tables, results, streams)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser(
    commands: Sequence[Command] = COMMANDS,
    program: str = "tillbook",
    description: str = tillbook.__doc__,
) -> ArgumentParser:
    """Build a parser that stores the selected subcommand's handler in ``action``."""
    parser = ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in commands:
        help_text = command.action.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(action=command.action)
        for add_argument in [*command.arguments, pairs("--conf", "a Spark setting")]:
            add_argument(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger(tillbook.__name__)
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    with start_session(_PERSISTENT_CATALOG_CONF | dict(args.conf)) as spark:
        args.action(spark, args)
    logger.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)
