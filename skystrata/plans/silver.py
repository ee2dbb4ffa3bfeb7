"""Silver layer: one typed row per flight, holding its latest version."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skystrata.functions.times import ENQUEUE_DATE, timestamp_literal
from skystrata.operators.events import parse_flight_messages, select_usable_flights
from skystrata.operators.newest import get_latest_per_key
from skystrata.runtime.scratch import staged
from skystrata.runtime.session import run_concurrently
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import (
    BIGINT,
    BRONZE_LINEAGE_COLUMNS,
    BRONZE_RECENCY_ORDER,
    BUSINESS_KEY,
    RECENCY_ORDER,
    ROW_NUMBER,
    SILVER_SCHEMA,
    SOURCE_FIELDS,
    Field,
    raw_bronze_schema,
    silver_schema,
)
from skystrata.tables.keyed import KeyedTable, MergeReport, read_table_key


class SilverTable(KeyedTable):
    """Flights deduplicated on ``key``, which defaults to the table's existing key, or else the business key."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] | None = None
    ):
        super().__init__(
            spark,
            path,
            key or read_table_key(spark, path) or BUSINESS_KEY,
            SILVER_SCHEMA,
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        """The event-to-column mapping. It is stored with the table, so later jobs pick up any change."""
        stored_fields = self.version().notes.get("fields")
        return (
            tuple(map(Field.from_json, stored_fields))
            if stored_fields
            else SOURCE_FIELDS
        )

    def set_fields(self, fields: Sequence[Field]) -> None:
        """Update the mapping. Columns can only be added; existing rows are not rewritten and read them as null."""
        base = self.version()
        new_schema = silver_schema(fields)
        if incompatible := [
            column.name
            for column in silver_schema(self.fields)
            if column not in new_schema
        ]:
            raise ValueError(
                f"the mapping drops or retypes the Silver columns {incompatible}"
            )
        _validate_unique_names(new_schema.names)
        _validate_unique_names(
            [
                *raw_bronze_schema([ROW_NUMBER]).names,
                *(field.bronze for field in fields),
            ]
        )
        notes = base.notes | {"fields": [field.to_json() for field in fields]}
        self._commit(
            replace(
                base, number=base.number + 1, schema=new_schema.jsonValue(), notes=notes
            )
        )

    def flights_of(self, events: DataFrame) -> DataFrame:
        """Map the usable Bronze rows to this table's columns, keeping ``ingest_ts``."""
        return select_usable_flights(events, self.fields, keep=BRONZE_LINEAGE_COLUMNS)

    def merge_events(self, events: DataFrame) -> MergeReport:
        """Upsert Bronze rows. An event replaces the stored row only if it is newer, regardless of arrival order."""
        return self.merge(
            self.flights_of(events), RECENCY_ORDER, tiebreak=["ingest_ts"]
        )

    def merge_messages(
        self, messages: DataFrame, ties_replace: bool = False
    ) -> MergeReport:
        """Upsert hub messages directly, using the same recency order as ``merge_events``."""
        return self.merge(
            parse_flight_messages(messages, self.fields),
            RECENCY_ORDER,
            ties_replace=ties_replace,
        )


@dataclass(frozen=True)
class RebuildReport:
    """Rebuild row counts. Each Bronze row read is rejected as unusable, superseded by a newer row, or written."""

    read: int
    rejected: int
    superseded: int
    written: int


@dataclass(frozen=True)
class CompactionReport:
    """Counts of active data files and of the superseded rows in them, before and after compaction."""

    files_before: int
    files_after: int
    superseded_before: int
    superseded_after: int


def merge_stream(events: DataFrame, silver: SilverTable, checkpoint: str) -> None:
    """Merge each new micro-batch of a Bronze stream into Silver. Replaying a batch is idempotent."""
    process_available_batches(
        events, checkpoint, lambda batch, _name: silver.merge_events(batch)
    )


def backfill(
    events: DataFrame, silver: SilverTable, start: datetime, end: datetime
) -> MergeReport:
    """Replay the Bronze rows enqueued in ``[start, end)`` without overwriting newer data."""
    in_window = f"eh_enqueued_time >= {timestamp_literal(start)} AND eh_enqueued_time < {timestamp_literal(end)}"
    if start > end:
        raise ValueError(f"the window starts at {start}, after its end at {end}")
    return silver.merge_events(events.where(in_window))


def rebuild(events: DataFrame, silver: SilverTable) -> RebuildReport:
    """Rebuild Silver from a full replay of Bronze. Readers see the previous version until the rebuild commits.

    The number of events per flight is stored in the audit column ``event_count``.
    """
    flights = get_latest_per_key(
        silver.flights_of(events),
        silver.key,
        BRONZE_RECENCY_ORDER,
        event_count="count(*)",
    )
    version, read = run_concurrently(
        silver.spark, lambda: silver.rebuild(flights.drop("ingest_ts")), events.count
    )
    stored = silver.read(version, event_count=BIGINT)
    written, usable = stored.selectExpr(
        "count(*)", "coalesce(sum(event_count), 0)"
    ).first()
    return RebuildReport(
        read, rejected=read - usable, superseded=usable - written, written=written
    )


def merge_by_week(events: DataFrame, silver: SilverTable) -> None:
    """Load a Bronze backlog with one merge per UTC week (Monday to Sunday) that has usable events.

    Bronze is read and cast once for all weeks.
    """
    with_week = silver.flights_of(events).selectExpr(
        "*", f"string(trunc({ENQUEUE_DATE}, 'week')) AS monday"
    )
    latest = staged(
        get_latest_per_key(
            with_week, ["monday", *silver.key], BRONZE_RECENCY_ORDER
        ).sortWithinPartitions("monday")
    )
    for (week_start,) in sorted(latest.select("monday").distinct().collect()):
        silver.merge_distinct(latest.where(f"monday = '{week_start}'"), RECENCY_ORDER)


def compact(table: KeyedTable, min_superseded_bytes: int = 0) -> CompactionReport:
    """Compact the merged batches into one set of files per month. Readers see the same rows throughout."""
    before = table.footprint()
    table.compact(min_superseded_bytes)
    after = table.footprint()
    return CompactionReport(
        before.files, after.files, before.superseded, after.superseded
    )


def _validate_unique_names(names: Sequence[str]) -> None:
    if invalid_names := [
        name for name in names if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(f"{invalid_names} cannot be column names")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError("the mapping gives two columns the same name")
