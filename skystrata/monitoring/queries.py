"""Entry points that run the monitoring reports on a data directory's tables with default parameters."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skystrata.monitoring import (
    capacity,
    completeness,
    drift,
    duplicates,
    health,
    plausibility,
    quality,
    runs,
)
from skystrata.runtime.scratch import scratch_folder
from skystrata.sources.datasets import (
    BRONZE_EVENTS,
    CSV_LINES,
    HUB_LINEAGE,
    HUB_MESSAGES,
    SILVER_FLIGHTS,
    TASK_RUNS,
)
from skystrata.tables.versioned import VersionedTable


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested Bronze rows, to confirm that ingestion works."""
    return quality.bronze_preview(BRONZE_EVENTS.read(spark, data_dir))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily passes and failures per expectation, including the proposed ``day_of_month`` not-null rule."""
    return quality.expectation_metrics(BRONZE_EVENTS.read(spark, data_dir))


def quarantine_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per carrier and day and flag spikes, to identify broken feeds."""
    return quality.quarantine_growth(BRONZE_EVENTS.read(spark, data_dir))


def null_growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per source field and day, to catch fields that silently stop being populated."""
    return quality.null_growth_profile(BRONZE_EVENTS.read(spark, data_dir))


def silver_value_audit(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Count Silver flights that violate business rules, by month and rule."""
    return quality.silver_value_audit(SILVER_FLIGHTS.read(spark, data_dir), year)


def quarantine_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reason codes for each bad message: malformed payload, missing field, invalid number or unknown field."""
    return drift.reason_codes(HUB_MESSAGES.read(spark, data_dir))


def drift_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that producers send but Silver silently ignores, and when each was first seen."""
    return drift.new_fields(HUB_MESSAGES.read(spark, data_dir))


def drift_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source fields missing from each day's messages, with the new name for likely renames."""
    return drift.missing_fields(HUB_MESSAGES.read(spark, data_dir))


def drift_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Bronze values that casting would silently turn into null."""
    return drift.type_mismatches(BRONZE_EVENTS.read(spark, data_dir))


def layer_freshness_and_lag(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 12, 12, tzinfo=UTC),
) -> DataFrame:
    """Report freshness and lag per partition for the hub, Bronze and Silver."""
    layers = {
        "hub": HUB_LINEAGE.read(spark, data_dir),
        "bronze": BRONZE_EVENTS.read(spark, data_dir),
        "silver": SILVER_FLIGHTS.read(spark, data_dir),
    }
    return completeness.layer_freshness_and_lag(layers, as_of)


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between Bronze and Silver, to show which days need a backfill."""
    return completeness.layer_count_reconciliation(
        BRONZE_EVENTS.read(spark, data_dir), SILVER_FLIGHTS.read(spark, data_dir)
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both Bronze and the hub, which may indicate data loss."""
    return completeness.offset_gaps(
        BRONZE_EVENTS.read(spark, data_dir), HUB_LINEAGE.read(spark, data_dir)
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Profile how many days after the flight date events arrive, to show how long metrics keep changing."""
    return completeness.late_arrival_profile(
        BRONZE_EVENTS.read(spark, data_dir), SILVER_FLIGHTS.read(spark, data_dir), year
    )


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Report how late-arriving data and corrections have changed the monthly metrics since publication."""
    events = BRONZE_EVENTS.read(spark, data_dir)
    flights = SILVER_FLIGHTS.read(spark, data_dir)
    return completeness.late_data_restatement(events, flights, published_at)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates in Bronze, counting the flights that were corrected rather than just resent."""
    return duplicates.duplicate_profile(BRONZE_EVENTS.read(spark, data_dir))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's versions with their validity intervals, for point-in-time audits of Silver."""
    return duplicates.flight_version_history(BRONZE_EVENTS.read(spark, data_dir))


def distinct_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct flights in Bronze, as a cheap check on Silver's row count."""
    return duplicates.estimated_flights(BRONZE_EVENTS.read(spark, data_dir))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CSV exports that fully or partly duplicate earlier ones, to avoid resending them."""
    return duplicates.detect_resent_files(CSV_LINES.read(spark, data_dir))


def run_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tasks that ran out of dependency order or exceeded the time limit."""
    return runs.run_order_audit(TASK_RUNS.read(spark, data_dir))


def runs_without_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded by each successful ingest, and flag runs with no new data."""
    return runs.runs_without_new_data(
        TASK_RUNS.read(spark, data_dir), BRONZE_EVENTS.read(spark, data_dir)
    )


def workflow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a postmortem timeline of consecutive task failures, their recovery and the messages they delayed."""
    return runs.workflow_incidents(
        TASK_RUNS.read(spark, data_dir), BRONZE_EVENTS.read(spark, data_dir)
    )


def event_to_gold_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure end-to-end latency from the hub to the first Gold refresh that could include each message."""
    return runs.event_to_gold_latency(
        TASK_RUNS.read(spark, data_dir), BRONZE_EVENTS.read(spark, data_dir)
    )


def hub_capacity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hub's daily peak per-second throughput and the capacity it requires."""
    return capacity.hub_capacity_peaks(HUB_MESSAGES.read(spark, data_dir))


def hub_retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each day's messages came to expiring under a one-day hub retention period."""
    return capacity.hub_retention_risk(BRONZE_EVENTS.read(spark, data_dir))


def workflow_compute_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily task runtime and the share of it that was wasted."""
    return capacity.workflow_compute_costs(
        TASK_RUNS.read(spark, data_dir), BRONZE_EVENTS.read(spark, data_dir)
    )


def daily_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five health check results for every day on which a task started."""
    report = VersionedTable(spark, scratch_folder(spark))
    health.run_health_check(
        BRONZE_EVENTS.read(spark, data_dir), TASK_RUNS.read(spark, data_dir), report
    )
    return report.read().drop("failed_checks")


def refresh_count_plausibility(
    spark: SparkSession,
    data_dir: str,
    rule: plausibility.GrowthRule = plausibility.GrowthRule(),
) -> DataFrame:
    """Write a per-run report comparing each layer's row growth with its expected range."""
    task_runs, events, flights = (
        table.read(spark, data_dir)
        for table in (TASK_RUNS, BRONZE_EVENTS, SILVER_FLIGHTS)
    )
    report = VersionedTable(spark, scratch_folder(spark))
    report.replace(
        plausibility.check_counts_after_runs(task_runs, events, flights, rule)
    )
    return report.read().drop("fewest_expected", "most_expected")
