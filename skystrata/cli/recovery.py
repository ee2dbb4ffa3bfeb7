"""Operational commands for fault injection and recovery."""

import logging
from collections import defaultdict
from datetime import datetime

from pyspark.sql import SparkSession

from skystrata.cli.options import (
    HUB_OPTION,
    HUB_CONFIG_OPTION,
    ROOT_OPTION,
    CommandRegistry,
    deliver,
    moment,
    option,
)
from skystrata.operators.expectations import Expectations
from skystrata.plans import drills, evolution, silver
from skystrata.plans.gate import SchemaDriftGate
from skystrata.plans.lakehouse import Lakehouse
from skystrata.plans.repair import build_airport_code_lookup, repair_quarantine
from skystrata.plans.tightening import enforce_new_expectations
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import FIELD_TYPES, MESSAGE_SCHEMA, Field
from skystrata.sources.hub import open_hub
from skystrata.tables.versioned import VersionedTable

_SINCE_OPTION = option(
    "--since", "leave out the messages enqueued before this time", type=moment
)
_RENAME_OPTION = option(
    "--rename",
    "a field and its new name",
    nargs=2,
    metavar=("FIELD", "NEW"),
    action="append",
    default=[],
)
_SPELLING_OPTION = option(
    "--spelling",
    "a field, a text that is now sent, and the text that it means",
    nargs=3,
    metavar=("FIELD", "SENT", "MEANT"),
    action="append",
    default=[],
)

commands = CommandRegistry()
logger = logging.getLogger(__name__)


@commands.add(HUB_OPTION, HUB_CONFIG_OPTION)
def probe(spark: SparkSession, hub: str, hub_options: dict | None) -> None:
    """Send four invalid events, BAD_001 to BAD_004, which the next refresh must quarantine."""
    open_hub(spark, hub, hub_options).send(drills.build_probe_events(spark))


@commands.add(
    ROOT_OPTION,
    option("--start", "the first enqueue time to replay", type=moment, required=True),
    option("--end", "the first enqueue time not to replay", type=moment, required=True),
)
def backfill(spark: SparkSession, root: str, start: datetime, end: datetime) -> None:
    """Backfill Silver from a time range of Bronze without overwriting newer data."""
    lakehouse = Lakehouse(spark, root)
    logger.info(
        "%s",
        silver.backfill(
            lakehouse.replayed(lakehouse.raw.read()), lakehouse.silver, start, end
        ),
    )


@commands.add(ROOT_OPTION)
def rebuild(spark: SparkSession, root: str) -> None:
    """Rebuild Silver from a full replay of Bronze. Flights that exist only in the initial snapshot are dropped."""
    lakehouse = Lakehouse(spark, root)
    logger.info(
        "%s", silver.rebuild(lakehouse.replayed(lakehouse.raw.read()), lakehouse.silver)
    )


@commands.add(ROOT_OPTION)
def repair(spark: SparkSession, root: str) -> None:
    """Merge quarantined events whose airport code can be looked up by ID; list the rest in ROOT/unrepairable."""
    lakehouse = Lakehouse(spark, root)
    quarantined_events = lakehouse.replayed(lakehouse.router.quarantine.read())
    airport_codes = build_airport_code_lookup(lakehouse.silver.read())
    outcomes_df = repair_quarantine(
        quarantined_events,
        airport_codes,
        lakehouse.silver,
        VersionedTable(spark, f"{root}/unrepairable"),
    )
    outcomes_df.groupBy("outcome").count().show()


@commands.add(ROOT_OPTION)
def gate(spark: SparkSession, root: str) -> int:
    """Alternative to 'merge': merge new messages up to the first breaking schema drift, and fail until it is resolved.

    Observed schemas, alerts and held messages are stored in ROOT/drift. Use 'replay' to release the held days.
    """
    lakehouse = Lakehouse(spark, root)
    drift_gate = SchemaDriftGate(lakehouse.silver, f"{root}/drift")
    process_available_batches(
        lakehouse.raw.stream().select(*MESSAGE_SCHEMA.names),
        f"{root}/checkpoints/gate",
        drift_gate.admit,
    )
    if (verdicts_df := drift_gate.records.read().get("verdicts")) is not None:
        deliver(verdicts_df.orderBy("enqueue_date", ascending=False), output=None)
    return int(drift_gate.held_from is not None)


@commands.add(ROOT_OPTION, _RENAME_OPTION, _SPELLING_OPTION)
def replay(
    spark: SparkSession, root: str, rename: list[list[str]], spelling: list[list[str]]
) -> int:
    """Update the field mapping and replay the days held by the drift gate; fail if breaking drift remains."""
    lakehouse = Lakehouse(spark, root)
    drift_gate = SchemaDriftGate(lakehouse.silver, f"{root}/drift")
    logger.info(
        "%s",
        drift_gate.replay(
            dict(rename), _group_value_mappings(spelling), lakehouse.gold
        ),
    )
    return int(drift_gate.held_from is not None)


@commands.add(
    option("name", "the expectation's name"),
    option("condition", "SQL on Bronze's columns"),
    ROOT_OPTION,
)
def adopt_expectation(
    spark: SparkSession, name: str, condition: str, root: str
) -> None:
    """Add a data quality expectation and retract already loaded events that fail it from all downstream layers."""
    lakehouse = Lakehouse(spark, root)
    new_expectations = Expectations(
        {name: condition},
        reason=f"Failed bronze validation: {name} or an earlier expectation",
    )
    enforce_new_expectations(
        new_expectations, lakehouse.router, lakehouse.silver, lakehouse.gold
    ).groupBy("outcome").count().show()


@commands.add(
    option("member", "the new member's name in the events"),
    option("column", "its column's name in Silver and Gold"),
    option("data_type", "the column's type", choices=FIELD_TYPES),
    ROOT_OPTION,
    _SINCE_OPTION,
)
def adopt_field(
    spark: SparkSession,
    member: str,
    column: str,
    data_type: str,
    root: str,
    since: datetime,
) -> None:
    """Add a new source field to Silver and Gold, and include it in all future refreshes."""
    lakehouse = Lakehouse(spark, root)
    field = Field(member, column, FIELD_TYPES[data_type])
    messages = lakehouse.messages(since)
    logger.info(
        "%s",
        evolution.add_silver_field(
            messages, field, lakehouse.silver, lakehouse.gold, fill_stored=True
        ),
    )


@commands.add(ROOT_OPTION, _SINCE_OPTION, _RENAME_OPTION, _SPELLING_OPTION)
def remap(
    spark: SparkSession,
    root: str,
    since: datetime,
    rename: list[list[str]],
    spelling: list[list[str]],
) -> None:
    """Handle a source field rename or type change: reprocess Silver and Gold, and persist the new mapping."""
    lakehouse = Lakehouse(spark, root)
    fields = evolution.remap_fields(
        lakehouse.silver.fields, dict(rename), _group_value_mappings(spelling)
    )
    messages = lakehouse.messages(since)
    logger.info(
        "%s", evolution.reprocess(messages, fields, lakehouse.silver, lakehouse.gold)
    )


def _group_value_mappings(spelling: list[list[str]]) -> dict[str, dict[str, str]]:
    value_mappings = defaultdict(dict)
    for source_field, raw_value, canonical_value in spelling:
        value_mappings[source_field][raw_value] = canonical_value
    return value_mappings
