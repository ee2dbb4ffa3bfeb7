"""The pipeline jobs as functions of a session and a data folder.

Each runs its job on the folder's tables, writing to new scratch storage, and returns what a reader finds there
afterwards. The data folder is never changed.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skystrata.operators.expectations import BRONZE_EXPECTATIONS, PROPOSED_EXPECTATIONS
from skystrata.operators.joins import Lookup
from skystrata.operators.layout import FILE_NUMBER
from skystrata.plans import bronze, drills, evolution, gold, repair
from skystrata.plans.gate import SchemaDriftGate
from skystrata.plans.lakehouse import Lakehouse
from skystrata.plans.publish import REJECT_SCHEMA, Exports, publish
from skystrata.plans.silver import (
    SilverTable,
    backfill,
    compact,
    merge_by_week,
    merge_stream,
    rebuild,
)
from skystrata.plans.tightening import KEPT, REMOVED, enforce_new_expectations
from skystrata.plans.trace import load_and_trace
from skystrata.reports.star import (
    FACT_TABLE,
    denormalize_flights,
    dim_airport,
    dim_carrier,
    dim_date,
    fact_flights,
)
from skystrata.runtime.scratch import scratch_folder
from skystrata.schema import (
    BIGINT,
    BRONZE_SCHEMA,
    BUSINESS_KEY,
    INT,
    LINEAGE_COLUMNS,
    Field,
    raw_bronze_schema,
)
from skystrata.sources.datasets import (
    BRONZE_EVENTS,
    CSV_LINES,
    HUB_MESSAGES,
    SILVER_FLIGHTS,
)
from skystrata.sources.exports import CRLF, read_export_lines, write_export_files
from skystrata.sources.hub import FolderHub
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import WRITTEN_IN
from skystrata.tables.versioned import TableSet, VersionedTable

YEAR = Field("YEAR", "flight_year", INT)

# How the producers' events have changed: the delay has a new name, and CANCELLED has become a boolean.
_RENAMES = {"DEP_DELAY_NEW": "DEP_DELAY_MINUTES"}
_SPELLINGS = {"CANCELLED": {"true": "1", "false": "0"}}
_MIN_FACT_FILES = 16
_FACT_ROWS_PER_FILE = 20_000_000

logger = logging.getLogger(__name__)


def publish_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports; one row per record, describing its event as the hub holds it."""
    hub = FolderHub(spark, scratch_folder(spark))
    rejects = AppendTable(spark, scratch_folder(spark), REJECT_SCHEMA)
    logger.info(
        "%s",
        publish(
            Exports(
                read_export_lines(spark, _stage_export_files(spark, data_dir), CRLF)
            ),
            hub,
            rejects,
        ),
    )

    events = hub.table.read().selectExpr(
        "*", "from_json(payload, 'map<string,string>') AS members"
    )
    published = events.selectExpr(
        "file_id",
        "row_num",
        "true AS published",
        "payload",
        "size(members) AS member_count",
        "size(members) - size(array_compact(map_values(members))) AS null_members",
        "members['ORIGIN_CITY_NAME'] AS origin_city_name",
        "members['DEP_DELAY_NEW'] AS dep_delay_new",
    )
    rejected = rejects.read().selectExpr("file_id", "row_num", "false AS published")
    return published.unionByName(rejected, allowMissingColumns=True)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the message stream into an empty Bronze table, losing nothing."""
    table = AppendTable(spark, scratch_folder(spark), raw_bronze_schema())
    bronze.ingest(HUB_MESSAGES.stream(spark, data_dir), table, scratch_folder(spark))
    return table.read()


def bronze_validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each Bronze row to the valid table or to quarantine, and show where it went."""
    router = bronze.QuarantineRouter(spark, scratch_folder(spark), BRONZE_SCHEMA)
    router.route_stream(BRONZE_EVENTS.stream(spark, data_dir), scratch_folder(spark))
    return router.read().select(
        *LINEAGE_COLUMNS,
        "ingest_ts",
        "row_num",
        "month_num",
        "origin",
        "dest",
        "routed_to",
        "quarantine_reason",
        "quarantine_ts",
    )


def bronze_resume_after_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume capture into existing Bronze through a source outage and an interrupted run."""
    table = drills.run_source_outage_drill(
        spark,
        BRONZE_EVENTS.path(data_dir),
        lambda: HUB_MESSAGES.stream(spark, data_dir),
        scratch_folder(spark),
    )
    columns = ["month_num", "origin", "dest", "row_num", "appended"]
    return table.read_with_origin().select(*LINEAGE_COLUMNS, *columns)


def silver_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Bronze stream into Silver, so that each flight keeps its newest version."""
    silver = _load_existing_silver(spark, data_dir)
    merge_stream(BRONZE_EVENTS.stream(spark, data_dir), silver, scratch_folder(spark))
    return silver.read()


def silver_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze, with the number of events behind each flight."""
    silver = SilverTable(spark, scratch_folder(spark))
    logger.info("%s", rebuild(BRONZE_EVENTS.read(spark, data_dir), silver))
    return silver.read(event_count=BIGINT)


def silver_backfill_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 8, 25, tzinfo=UTC),
    end: datetime = datetime(2025, 8, 30, tzinfo=UTC),
) -> DataFrame:
    """Replay a window of Bronze into Silver, and show what that did to each flight."""
    silver = _load_existing_silver(spark, data_dir)
    report = backfill(BRONZE_EVENTS.read(spark, data_dir), silver, start, end)
    logger.info("%s", report)
    return silver.read_outcomes(report).select(
        *BUSINESS_KEY,
        "dep_delay_minutes",
        "arr_delay_minutes",
        "cancelled",
        *LINEAGE_COLUMNS,
        "outcome",
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into Silver week by week and compact it; the flights, with the table's files before and after."""
    silver = _load_existing_silver(spark, data_dir)
    merge_by_week(BRONZE_EVENTS.read(spark, data_dir), silver)
    figures = asdict(compact(silver))
    return silver.read().selectExpr(
        "*", *(f"{count}L AS {name}" for name, count in figures.items())
    )


def gold_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, and read the fact back through its dimensions."""
    star = TableSet(spark, scratch_folder(spark))
    gold.refresh_star(_load_existing_silver(spark, data_dir), star)
    return denormalize_flights(star.read())


def gold_dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the carrier dimension."""
    return _materialize_dimension(spark, data_dir, dim_carrier)


def gold_dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport dimension, with each airport's latest id and city name."""
    return _materialize_dimension(spark, data_dir, dim_airport)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, with one weekday per date even where flights disagree."""
    return _materialize_dimension(spark, data_dir, dim_date)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily route mart, merge Bronze into Silver, and refresh only what changed."""
    silver = _load_existing_silver(spark, data_dir)
    mart = gold.open_route_mart(spark, scratch_folder(spark))
    gold.refresh_route_mart(silver, mart)
    first_build = mart.version().number
    silver.merge_events(BRONZE_EVENTS.read(spark, data_dir))
    gold.refresh_route_mart(silver, mart)
    return (
        mart.read(written_in=INT)
        .selectExpr("*", f"{WRITTEN_IN} > {first_build} AS refreshed")
        .drop(WRITTEN_IN)
    )


def gold_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ten business reports; one row per report with its size and headline figure."""
    fact = fact_flights(SILVER_FLIGHTS.read(spark, data_dir))
    return gold.publish_reports(fact, TableSet(spark, scratch_folder(spark)))


def fact_clustered_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fact by month and origin; each flight with the number of its new file."""
    fact = fact_flights(SILVER_FLIGHTS.read(spark, data_dir))
    files = max(_MIN_FACT_FILES, math.ceil(fact.count() / _FACT_ROWS_PER_FILE))
    star = TableSet(spark, scratch_folder(spark))
    ranges = gold.cluster_fact(fact, star, ["month_num", "origin_code"], files)
    VersionedTable(spark, f"{star.path}/file_ranges").replace(ranges)
    return star.table(FACT_TABLE).selectExpr("*", f"{FILE_NUMBER} AS file_no")


def workflow_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the message stream through to Gold, and validate every table's counts."""
    lakehouse = Lakehouse(spark, scratch_folder(spark))
    lakehouse.silver.start_from(SILVER_FLIGHTS.path(data_dir))
    lakehouse.refresh(lambda: HUB_MESSAGES.stream(spark, data_dir))
    return lakehouse.validate().counts


def workflow_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    failure_from: datetime = datetime(2025, 11, 20, tzinfo=UTC),
) -> DataFrame:
    """Show that a failed refresh keeps the last good tables, and that the next one catches up."""
    messages = HUB_MESSAGES.read(spark, data_dir)
    return drills.run_failed_refresh_drill(
        messages, failure_from, scratch_folder(spark)
    )


def csv_to_gold_double_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the CSV exports to Gold twice, and show that the fact holds each flight once."""
    exports = Exports(
        read_export_lines(spark, _stage_export_files(spark, data_dir), CRLF)
    )
    return drills.run_duplicate_send_drill(exports, spark, scratch_folder(spark))


def csv_record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the existing Silver, and show where each record ended up."""
    lakehouse = Lakehouse(spark, scratch_folder(spark))
    lakehouse.silver.start_from(SILVER_FLIGHTS.path(data_dir))
    return load_and_trace(
        _stage_export_files(spark, data_dir),
        FolderHub(spark, scratch_folder(spark)),
        lakehouse,
        CRLF,
    )


def quarantine_fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send four traceable bad events with the traffic, and count where everything was routed."""
    hub = FolderHub(spark, scratch_folder(spark))
    hub.table.start_from(HUB_MESSAGES.path(data_dir))
    return drills.run_bad_events_drill(hub, Lakehouse(spark, scratch_folder(spark)))


def quarantine_repair_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing airport codes from airport ids, and merge the recovered events into Silver."""
    events = BRONZE_EVENTS.read(spark, data_dir)
    silver = _load_existing_silver(spark, data_dir)
    codes = repair.build_airport_code_lookup(silver.read())
    silver.merge_events(events)
    remaining = VersionedTable(spark, scratch_folder(spark))
    return repair.repair_quarantine(
        BRONZE_EXPECTATIONS.quarantined(events), codes, silver, remaining
    )


def schema_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each day's schema, and merge only the days before the first breaking drift."""
    gate = SchemaDriftGate(
        SilverTable(spark, scratch_folder(spark)), scratch_folder(spark)
    )
    gate.admit(HUB_MESSAGES.read(spark, data_dir))
    return gate.records.table("verdicts")


def drift_replay_held_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the messages, fix the mapping and replay the held days; Silver, with the flights that came by replay."""
    silver = SilverTable(spark, scratch_folder(spark))
    gate = SchemaDriftGate(silver, scratch_folder(spark))
    gate.admit(HUB_MESSAGES.read(spark, data_dir))
    report = gate.replay(_RENAMES, _SPELLINGS, TableSet(spark, scratch_folder(spark)))
    replayed = f"{WRITTEN_IN} > {report.version_before} AS replayed"
    return silver.read(written_in=INT).selectExpr("*", replayed).drop(WRITTEN_IN)


def silver_adopt_day_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze, then demand a day of month of all events; what became of each flight that had been loaded."""
    router = bronze.QuarantineRouter(spark, scratch_folder(spark), BRONZE_SCHEMA)
    silver = SilverTable(spark, scratch_folder(spark))
    star = TableSet(spark, scratch_folder(spark))
    router.route_batch(BRONZE_EVENTS.read(spark, data_dir), "first-load")
    silver.merge_events(router.valid.read())
    gold.refresh_star(silver, star)

    affected = enforce_new_expectations(PROPOSED_EXPECTATIONS, router, silver, star)
    flights = silver.read().select(
        *BUSINESS_KEY, "dep_delay_minutes", "cancelled", *LINEAGE_COLUMNS
    )
    remaining = (
        Lookup(affected, BUSINESS_KEY)
        .join(flights, "left")
        .fillna({"withdrawn_events": 0, "outcome": KEPT})
    )
    return remaining.unionByName(
        affected.where(f"outcome = '{REMOVED}'"), allowMissingColumns=True
    )


def silver_adopt_year_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new YEAR field to Silver and Gold without reprocessing stored flights."""
    silver = _load_existing_silver(spark, data_dir)
    star = TableSet(spark, scratch_folder(spark))
    evolution.add_silver_field(
        HUB_MESSAGES.read(spark, data_dir), YEAR, silver, star, required=False
    )
    return silver.read().select(
        *BUSINESS_KEY, YEAR.silver, "dep_delay_minutes", "cancelled", *LINEAGE_COLUMNS
    )


def silver_recover_breaking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct Silver after producers renamed the delay and began to send CANCELLED as a boolean."""
    messages = HUB_MESSAGES.read(spark, data_dir)
    silver = SilverTable(spark, scratch_folder(spark))
    silver.merge_messages(messages)
    fields = evolution.remap_fields(silver.fields, _RENAMES, _SPELLINGS)
    report = evolution.reprocess(
        messages, fields, silver, TableSet(spark, scratch_folder(spark))
    )
    repaired = f"{WRITTEN_IN} > {report.version_before} AS repaired"
    return silver.read(written_in=INT).selectExpr(
        *BUSINESS_KEY, "dep_delay_minutes", "cancelled", *LINEAGE_COLUMNS, repaired
    )


def _stage_export_files(spark: SparkSession, data_dir: str) -> str:
    """A scratch folder with the CSV files that the table of lines stands for."""
    folder = scratch_folder(spark)
    write_export_files(CSV_LINES.read(spark, data_dir), folder)
    return folder


def _load_existing_silver(spark: SparkSession, data_dir: str) -> SilverTable:
    silver = SilverTable(spark, scratch_folder(spark))
    silver.start_from(SILVER_FLIGHTS.path(data_dir))
    return silver


def _materialize_dimension(
    spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table = VersionedTable(spark, scratch_folder(spark))
    return table.read(table.replace(build(SILVER_FLIGHTS.read(spark, data_dir))))
