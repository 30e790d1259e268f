"""Parse the command line and run one command."""

import argparse
import logging
import re
from collections.abc import Sequence
from itertools import permutations
from pathlib import PurePosixPath

from pyspark.errors import StreamingQueryException

import tillwatch
from tillwatch.cli import commands
from tillwatch.cli.options import Command
from tillwatch.errors import SetupError, TillwatchError
from tillwatch.scratch import temporary_scratch
from tillwatch.session import build_session

log = logging.getLogger("tillwatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 on an input, configuration or validation failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _check_no_nested_locations(args.command.locations(args))
        spark = build_session(f"tillwatch {args.command.name}")
        with temporary_scratch(spark):
            args.command.run(spark, args)
    except (TillwatchError, StreamingQueryException) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tillwatch", description=tillwatch.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in vars(commands).values():
        if isinstance(command, Command):
            subparser = subparsers.add_parser(
                command.name, help=command.run.__doc__, description=command.run.__doc__
            )
            subparser.set_defaults(command=command)
            for name, settings in command.options:
                subparser.add_argument(f"--{name}", **settings)
    return parser


def _check_no_nested_locations(locations: Sequence[str]) -> None:
    """Raise ``SetupError`` if any locations are equal or nested, since overwriting a folder deletes its contents."""
    paths = [
        PurePosixPath(re.sub(r"^(csv|multiline-csv|export):", "", location))
        for location in locations
    ]
    for inner, outer in permutations(paths, 2):
        if inner.is_relative_to(outer):
            raise SetupError(
                f"Give each input and output a place of its own: {inner} is within {outer}"
            )
