"""Command registration and shared CLI options."""

import json
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

_PREVIEW_ROWS = 50


class Option(NamedTuple):
    name: str
    settings: dict


class Command(NamedTuple):
    name: str
    run: Callable[..., int | None]
    options: tuple[Option, ...]


class CommandRegistry(list[Command]):
    def add(self, *options: Option) -> Callable:
        """Return a decorator that registers a function as a command.

        The function receives the SparkSession and the given options. Its docstring is used as the help text.
        """

        def register(handler: Callable[..., int | None]) -> Callable[..., int | None]:
            self.append(Command(handler.__name__.replace("_", "-"), handler, options))
            return handler

        return register


def option(name: str, description: str, **settings: object) -> Option:
    return Option(name, {"help": description, **settings})


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def deliver(df: DataFrame, output: str | None) -> None:
    """Write the DataFrame to a new Parquet directory, or show a preview if no output path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(_PREVIEW_ROWS, truncate=60)


ROOT_OPTION = option("--root", "the lakehouse's folder", required=True)
HUB_OPTION = option("--hub", "a folder, or kafka://HOST:PORT/TOPIC", required=True)
HUB_CONFIG_OPTION = option(
    "--hub-options", "a JSON file of Kafka options, such as credentials", type=json_file
)
OUTPUT_OPTION = option(
    "--output",
    "a new Parquet folder for the whole result; without it, the first rows are shown",
)
