"""Command-line interface: ``python -m skystrata COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from skystrata.cli import analysis, pipeline, recovery
from skystrata.plans.bronze import ReconciliationError
from skystrata.plans.lakehouse import RefreshError
from skystrata.runtime.session import session_builder

logger = logging.getLogger("skystrata")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skystrata", description="Run and inspect a flight-event lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*pipeline.commands, *recovery.commands, *analysis.commands):
        description = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 if it fails or finds the lakehouse unhealthy."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    handler = options.pop("run")
    try:
        return handler(spark or session_builder().getOrCreate(), **options) or 0
    except (
        AnalysisException,
        OSError,
        ReconciliationError,
        RefreshError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return 1
