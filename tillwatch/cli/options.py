"""Decorators and helpers for declaring a command's locations and other options."""

from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

FOLDER = "FOLDER"
TABLE = "TABLE"
CSV = "CSV"
ROWS = "ROWS"
FILE_ROWS = "FILE_ROWS"
TOPIC = "TOPIC"
NAMESPACE = "NAMESPACE"
LOCATION_KINDS = {
    FOLDER: "a path",
    TABLE: "a Parquet folder, db:SCHEMA.NAME or catalog:NAME",
    CSV: "a path with raw CSV files, or multiline-csv:PATH if their values may span lines",
    ROWS: "a TABLE, csv:PATH, multiline-csv:PATH or export:PATH",
    FILE_ROWS: "a TABLE with row_id and file_id, csv:PATH or multiline-csv:PATH",
    TOPIC: "kafka://SERVERS/NAME or a folder",
    NAMESPACE: "a folder, db:SCHEMA or catalog:DATABASE that holds tables",
}

Handler = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    """An option's name and its ``argparse`` settings."""

    name: str
    settings: Mapping[str, object]


@dataclass(frozen=True)
class Command:
    """A command handler and the options it accepts."""

    run: Handler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The handler's name, with underscores replaced by dashes."""
        return self.run.__name__.replace("_", "-")

    def locations(self, args: Namespace) -> list[str]:
        """Return the locations passed to the command."""
        values = [
            getattr(args, name)
            for name, settings in self.options
            if settings.get("metavar") in LOCATION_KINDS
        ]
        return [location for location in values if location]


def option(name: str, **settings: object) -> Option:
    """Declare the option ``--name`` with the given ``argparse`` settings."""
    return Option(name, settings)


def command(*options: Option, **locations: str) -> Callable[[Handler], Command]:
    """Decorate a handler as a command with required locations of the given kinds and any additional options."""
    location_options = [
        option(name, required=True, metavar=kind, help=LOCATION_KINDS[kind])
        for name, kind in locations.items()
    ]
    return lambda handler: Command(handler, (*location_options, *options))


def stream_command(*options: Option, **locations: str) -> Callable[[Handler], Command]:
    """Like ``command``, but adds the options common to all streaming jobs."""
    interval = option(
        "interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    batch_size = option(
        "batch-size", type=int, help="the most Kafka messages, or files, in one batch"
    )
    return command(interval, batch_size, *options, **locations, progress=FOLDER)
