"""Capacity planning and cost reports: hub throughput, hub retention and workflow compute."""

from datetime import timedelta

from pyspark.sql import DataFrame

from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import ENQUEUE_DATE, seconds_between, utc_date
from skystrata.monitoring.runs import get_first_captures, runs_without_new_data
from skystrata.schema import CANCELED, FAILED, LINEAGE_COLUMNS, SKIPPED, SUCCESS


def hub_capacity_peaks(
    messages: DataFrame, unit_messages: int = 1_000, unit_bytes: int = 1024**2
) -> DataFrame:
    """Return daily traffic, peak per-second throughput and the capacity units needed to handle the peak.

    One unit handles ``unit_messages`` messages and ``unit_bytes`` bytes per second. Redeliveries are deduplicated
    because each message entered the hub only once.
    """
    deduplicated = messages.selectExpr(
        *LINEAGE_COLUMNS, "coalesce(octet_length(payload), 0) AS bytes"
    ).distinct()
    required_units = f"ceil(greatest(messages / {unit_messages}, bytes / {unit_bytes}))"
    aggs = aliased_columns(
        messages="sum(messages)",
        payload_bytes="sum(bytes)",
        peak_messages_per_second="max(messages)",
        peak_bytes_per_second="max(bytes)",
        capacity_units=f"max({required_units})",
    )
    return (
        deduplicated.groupBy(
            *aliased_columns(
                enqueue_date=ENQUEUE_DATE, second="unix_seconds(eh_enqueued_time)"
            )
        )
        .agg(*aliased_columns(messages="count(*)", bytes="sum(bytes)"))
        .groupBy("enqueue_date")
        .agg(*aggs)
    )


def hub_retention_risk(
    events: DataFrame, retention: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compare the lag from enqueue to first capture with the hub's retention period, per enqueue date.

    A hub with this retention would have dropped the ``expired_messages``. The ``at_risk_messages`` waited more than
    half the retention period, so one more missed run could have lost them.
    """
    capture_lag = seconds_between("eh_enqueued_time", "captured_at")
    retention_seconds = retention.total_seconds()
    aggs = aliased_columns(
        messages="count(*)",
        longest_wait_seconds=f"max({capture_lag})",
        at_risk_messages=f"count_if({capture_lag} > {retention_seconds / 2} AND {capture_lag} <= {retention_seconds})",
        expired_messages=f"count_if({capture_lag} > {retention_seconds})",
    )
    return (
        get_first_captures(events)
        .groupBy(*aliased_columns(enqueue_date=ENQUEUE_DATE))
        .agg(*aggs)
    )


def workflow_compute_costs(task_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return daily task compute time and the time spent on failed attempts or on runs with no new data."""
    ingest_runs = runs_without_new_data(task_runs, events).select(
        "task_run_id", "new_messages"
    )

    def sum_seconds_where(condition: str) -> str:
        return f"(sum(if({condition}, unix_micros(ended_at) - unix_micros(started_at), 0)) / 1000000)"

    aggs = aliased_columns(
        attempts="count(*)",
        compute_seconds=sum_seconds_where("true"),
        failed_seconds=sum_seconds_where(f"result_state IN ('{FAILED}', '{CANCELED}')"),
        idle_seconds=sum_seconds_where(
            f"result_state = '{SUCCESS}' AND new_in_run = 0"
        ),
        new_messages="coalesce(sum(new_messages), 0)",
        seconds_per_1000_messages=f"try_divide(1000 * {sum_seconds_where('true')}, sum(new_messages))",
    )
    return (
        task_runs.where(
            f"ended_at IS NOT NULL AND result_state IS DISTINCT FROM '{SKIPPED}'"
        )
        .join(ingest_runs, "task_run_id", "left")
        .selectExpr("*", "sum(new_messages) OVER (PARTITION BY run_id) AS new_in_run")
        .groupBy(*aliased_columns(run_date=utc_date("started_at")))
        .agg(*aggs)
    )
