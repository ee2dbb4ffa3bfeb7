"""Audits of the workflow run log, on its own and against Bronze events.

The log grows by a few rows per run regardless of data volume, so window functions over it are cheap. It is joined to
Bronze only through ``range_join``.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import ENQUEUE_DATE, seconds_between
from skystrata.operators.expectations import IS_VALID
from skystrata.operators.joins import range_join
from skystrata.schema import (
    BRONZE_TASK,
    CANCELED,
    FAILED,
    GOLD_TASK,
    MESSAGE_ID,
    SILVER_TASK,
    SKIPPED,
    SUCCESS,
    TASK_TIMEOUT_SECONDS,
    TASKS,
)


def is_success_of(task: str) -> str:
    """Return a SQL predicate matching finished, successful attempts of the task."""
    return f"(task_name = '{task}' AND result_state = '{SUCCESS}' AND ended_at IS NOT NULL)"


def get_first_captures(events: DataFrame) -> DataFrame:
    """Deduplicate messages to their first ingestion, with its ``captured_at`` time, enqueue time and ``valid`` flag."""
    aggregations = aliased_columns(
        captured_at="min(ingest_ts)",
        eh_enqueued_time="min_by(eh_enqueued_time, ingest_ts)",
        valid=f"min_by({IS_VALID}, ingest_ts)",
    )
    return events.groupBy(*MESSAGE_ID).agg(*aggregations)


def run_order_audit(
    task_runs: DataFrame, limit_seconds: float = TASK_TIMEOUT_SECONDS
) -> DataFrame:
    """Flag attempts that exceeded the time limit or started before their run's upstream task had succeeded."""

    def started_early(upstream: str, task: str) -> str:
        ready_at = f"min(if({is_success_of(upstream)}, ended_at, NULL)) OVER (PARTITION BY run_id)"
        return f"task_name = '{task}' AND ({ready_at} <= started_at) IS NOT TRUE"

    duration = seconds_between("started_at", "ended_at")
    return task_runs.where(f"result_state IS DISTINCT FROM '{SKIPPED}'").selectExpr(
        "task_run_id",
        "run_id",
        "task_name",
        f"{duration} AS duration_seconds",
        f"{duration} > {limit_seconds} AS over_limit",
        f"{' OR '.join(started_early(*pair) for pair in pairwise(TASKS))} AS out_of_order",
    )


def runs_without_new_data(task_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Count ingested rows and first-seen messages for each successful ingest, and flag runs with no new data."""
    ingests = task_runs.where(is_success_of(BRONZE_TASK))
    intervals = ingests.selectExpr(
        "task_run_id",
        "started_at AS span_start",
        f"{_add_microsecond('ended_at')} AS span_end",
    )
    captures = events.selectExpr("ingest_ts", "false AS is_first")
    first_captures = get_first_captures(events).selectExpr(
        "captured_at AS ingest_ts", "true AS is_first"
    )
    totals = (
        range_join(captures.unionByName(first_captures), "ingest_ts", intervals)
        .groupBy("task_run_id")
        .agg(
            *aliased_columns(
                rows_ingested="count_if(NOT is_first)",
                new_messages="count_if(is_first)",
            )
        )
    )
    return (
        ingests.select("task_run_id", "run_id", "started_at")
        .join(totals, "task_run_id", "left")
        .fillna(0)
        .selectExpr("*", "new_messages = 0 AS no_new_data")
    )


def workflow_incidents(task_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Group each task's consecutive failures into incidents, and count the messages enqueued until recovery."""
    # Gaps and islands: consecutive failures and the success that ends them have the same number of earlier successes.
    series_id = """count_if(NOT failed) OVER (
        PARTITION BY task_name ORDER BY started_at, task_run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    aggregations = {
        "started_at": "min(started_at)",
        "recovered_at": "max(ended_at) FILTER (WHERE NOT failed)",
        "failed_attempts": "count_if(failed)",
        "runs_affected": "count(DISTINCT if(failed, run_id, NULL))",
    }
    incidents = (
        task_runs.where(
            f"ended_at IS NOT NULL AND result_state IN ('{SUCCESS}', '{FAILED}', '{CANCELED}')"
        )
        .selectExpr("*", f"result_state != '{SUCCESS}' AS failed")
        .selectExpr("*", f"{series_id} AS series")
        .groupBy("task_name", "series")
        .agg(
            *aliased_columns(
                first_task_run_id="min_by(task_run_id, struct(started_at, task_run_id))",
                **aggregations,
            )
        )
        .where("failed_attempts > 0")
        .select("first_task_run_id", "task_name", *aggregations)
    )
    intervals = incidents.selectExpr(
        "first_task_run_id", "started_at AS span_start", "recovered_at AS span_end"
    )
    backlog_counts = (
        range_join(events, "eh_enqueued_time", intervals)
        .groupBy("first_task_run_id")
        .agg(
            *aliased_columns(messages_held="count(DISTINCT eh_partition_id, eh_offset)")
        )
    )
    return incidents.join(backlog_counts, "first_task_run_id", "left").fillna(0)


def event_to_gold_latency(task_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute hub-to-Gold latency and the pending count for valid messages, per enqueue date.

    Only a message's first ingestion counts. It reaches Silver at the end of the first merge started at or after
    ingestion, and Gold at the end of the first refresh started after that.
    """
    merges = _build_completion_intervals(task_runs, SILVER_TASK).toDF(
        "captured_from", "captured_until", "silver_time"
    )
    gold_intervals = range_join(
        merges, "silver_time", _build_completion_intervals(task_runs, GOLD_TASK)
    ).selectExpr(
        "captured_from AS span_start",
        "captured_until AS span_end",
        "finish_time AS gold_time",
    )
    latency = seconds_between("eh_enqueued_time", "gold_time")
    aggregations = aliased_columns(
        messages="count(*)",
        pending_messages="count_if(gold_time IS NULL)",
        avg_latency_seconds=f"avg({latency})",
        max_latency_seconds=f"max({latency})",
    )
    message_times = range_join(
        get_first_captures(events).where("valid"), "captured_at", gold_intervals, "left"
    )
    return message_times.groupBy(*aliased_columns(enqueue_date=ENQUEUE_DATE)).agg(
        *aggregations
    )


def _build_completion_intervals(task_runs: DataFrame, task: str) -> DataFrame:
    """Build disjoint time intervals, each with the earliest end of a successful attempt starting then or later."""
    latest_first_window = "OVER (PARTITION BY task_name ORDER BY started_at DESC)"
    return task_runs.where(is_success_of(task)).selectExpr(
        f"lead({_add_microsecond('started_at')}) {latest_first_window} AS span_start",
        f"{_add_microsecond('started_at')} AS span_end",
        f"min(ended_at) {latest_first_window} AS finish_time",
    )


def _add_microsecond(timestamp: str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + 1)"
