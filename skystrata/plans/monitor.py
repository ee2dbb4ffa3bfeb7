"""Monitoring job: the operational reports for a lakehouse, stored together."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from skystrata.models.ingest_volume import flag_implausible_days
from skystrata.monitoring import (
    capacity,
    completeness,
    drift,
    duplicates,
    quality,
    runs,
)
from skystrata.plans.lakehouse import Lakehouse


def get_monitoring_report_builders(
    lakehouse: Lakehouse, as_of: datetime, year: int
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report, bound to the current lakehouse tables; ``year`` is the flight data's year."""
    events = lakehouse.raw.read()
    messages = lakehouse.messages()
    task_runs = lakehouse.workflow.task_runs.read()
    flights = lakehouse.silver.read()
    fields = lakehouse.silver.fields
    month_start = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return {
        "bronze_preview": partial(quality.bronze_preview, events),
        "expectation_metrics": partial(quality.expectation_metrics, events),
        "quarantine_growth": partial(quality.quarantine_growth, events),
        "null_growth_profile": partial(quality.null_growth_profile, events),
        "silver_value_audit": partial(quality.silver_value_audit, flights, year),
        "ingest_volume_model": partial(flag_implausible_days, events),
        "quarantine_reason_codes": partial(drift.reason_codes, messages, fields),
        "drift_new_fields": partial(drift.new_fields, messages, fields),
        "drift_missing_fields": partial(drift.missing_fields, messages, fields),
        "drift_type_mismatches": partial(drift.type_mismatches, events, fields),
        "layer_freshness_and_lag": partial(
            completeness.layer_freshness_and_lag,
            {"bronze": events, "silver": flights},
            as_of,
        ),
        "layer_count_reconciliation": partial(
            completeness.layer_count_reconciliation, events, flights
        ),
        "offset_gap_audit": partial(completeness.offset_gaps, events),
        "late_arrival_profile": partial(
            completeness.late_arrival_profile, events, flights, year
        ),
        "late_data_restatement": partial(
            completeness.late_data_restatement,
            events,
            flights,
            published_at=month_start,
        ),
        "duplicate_profile": partial(duplicates.duplicate_profile, events),
        "flight_version_history": partial(duplicates.flight_version_history, events),
        "distinct_flights_approx": partial(duplicates.estimated_flights, events),
        "run_order_audit": partial(runs.run_order_audit, task_runs),
        "runs_without_new_data": partial(runs.runs_without_new_data, task_runs, events),
        "workflow_incidents": partial(runs.workflow_incidents, task_runs, events),
        "event_to_gold_latency": partial(runs.event_to_gold_latency, task_runs, events),
        "hub_capacity_peaks": partial(capacity.hub_capacity_peaks, messages),
        "hub_retention_risk": partial(capacity.hub_retention_risk, events),
        "workflow_compute_costs": partial(
            capacity.workflow_compute_costs, task_runs, events
        ),
    }
