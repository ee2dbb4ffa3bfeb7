"""Streaming views of message traffic: hourly data quality, send sessions and the busiest routes.

None uses a watermark, because late messages must be counted. State size is still bounded, either by partition count
times elapsed time or by a fixed number of counters.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from skystrata.functions.sql import column_map, aliased_columns
from skystrata.functions.times import to_micros, utc_month_and_day
from skystrata.operators.events import parse_messages
from skystrata.operators.expectations import IS_VALID
from skystrata.operators.heavy_hitters import update_summary
from skystrata.reports.star import DATE_KEY
from skystrata.runtime.scratch import cached, materialize_with_metrics
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import (
    BIGINT,
    LINEAGE_COLUMNS,
    REQUIRED_FIELDS,
    ROUTE_KEY,
    build_schema,
)
from skystrata.tables.keyed import KeyedTable
from skystrata.tables.versioned import VersionedTable


def track_hourly_quality(messages: DataFrame, path: str) -> KeyedTable:
    """Maintain volume, parse failure and quarantine metrics per partition and enqueue hour."""
    metric_exprs = {
        "raw_rows": "count(*)",
        "unreadable_rows": "count_if(NOT readable)",
        "quarantined_rows": f"count_if(NOT {IS_VALID})",
        "payload_bytes": "sum(coalesce(octet_length(payload), 0))",
    }
    hourly_metrics_df = (
        parse_messages(messages, REQUIRED_FIELDS)
        .groupBy("eh_partition_id", window("eh_enqueued_time", "1 hour"))
        .agg(*aliased_columns(**metric_exprs))
        .selectExpr(
            "eh_partition_id",
            "window.start AS window_start",
            *metric_exprs,
            *utc_month_and_day("window.start"),
        )
    )
    key_columns = [*DATE_KEY, "window_start", "eh_partition_id"]
    metrics_table = KeyedTable(
        messages.sparkSession, f"{path}/metrics", key_columns, hourly_metrics_df.schema
    )
    process_available_batches(
        hourly_metrics_df,
        f"{path}/checkpoint",
        lambda batch_df, _batch_name: metrics_table.upsert(batch_df),
        "update",
    )
    return metrics_table


def track_send_sessions(
    messages: DataFrame, path: str, pause: timedelta = timedelta(minutes=30)
) -> KeyedTable:
    """Sessionize messages per partition, starting a new session after any gap longer than ``pause``.

    Spark's session windows would sort a whole partition in one task. Instead, each micro-batch is pre-aggregated into
    tumbling windows of length ``pause``. Messages in one window always share a session, so merging the windows with
    each other and with the stored sessions gives exact results, even when a late message bridges two sessions. Only
    affected sessions are written, together with the batch name, which makes replays idempotent.
    """
    key_columns = [*DATE_KEY, "session_start", "eh_partition_id"]
    sessions_table = KeyedTable(
        messages.sparkSession,
        f"{path}/sessions",
        key_columns,
        _aggregate_time_slots(messages, pause).schema,
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        version = sessions_table.version()
        if version.notes.get("last_batch") == batch_name:
            return
        windows_df, batch_metrics = materialize_with_metrics(
            _aggregate_time_slots(batch_df, pause),
            start="unix_micros(min(session_start))",
        )
        if batch_metrics["start"] is None:
            return
        candidates_df = sessions_table.read(version).where(
            f"session_end >= timestamp_micros({batch_metrics['start'] - to_micros(pause)})"
        )
        delete_condition = "delivered_rows = 0" if version.number else None
        sessions_table.upsert(
            _merge_sessions(candidates_df, windows_df, pause),
            removed=delete_condition,
            last_batch=batch_name,
        )

    process_available_batches(
        messages.select(*LINEAGE_COLUMNS), f"{path}/checkpoint", process_batch
    )
    return sessions_table


def track_busy_routes(
    messages: DataFrame, path: str, num_counters: int = 1_000
) -> VersionedTable:
    """Maintain a fixed-size heavy-hitters summary of valid messages per route, read by ``get_busy_routes``.

    The summary, the exact total row count and the batch name are committed atomically, which makes replays
    idempotent.
    """
    routes_df = (
        parse_messages(messages, REQUIRED_FIELDS)
        .where(IS_VALID)
        .select("origin", "dest")
        .toDF(*ROUTE_KEY)
    )
    summary_table = VersionedTable(
        messages.sparkSession,
        f"{path}/summary",
        build_schema(routes_df.schema, estimated_rows=BIGINT),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        commit_metadata = summary_table.version().notes
        if commit_metadata.get("last_batch") == batch_name:
            return
        with cached(batch_df):
            total_rows = commit_metadata.get("total_rows", 0) + batch_df.count()
            merged_df = update_summary(
                summary_table.read(), batch_df, ROUTE_KEY, num_counters
            )
            summary_table.replace(
                merged_df, last_batch=batch_name, total_rows=total_rows
            )

    process_available_batches(routes_df, f"{path}/checkpoint", process_batch)
    return summary_table


def get_busy_routes(
    summary_table: VersionedTable, min_share: float = 0.0075
) -> DataFrame:
    """Return routes whose estimated count is at least ``min_share`` of all valid messages.

    With the default number of counters, estimates undercount by at most 0.1 percent of the total. Every route with at
    least 1 percent of the messages is then included, and none with less than 0.75 percent.
    """
    version = summary_table.version()
    estimates_df = summary_table.read(version).selectExpr(
        "*", f"{version.notes.get('total_rows', 0)}L AS total_rows"
    )
    return estimates_df.where(f"estimated_rows >= total_rows * {min_share}")


def _aggregate_time_slots(messages: DataFrame, pause: timedelta) -> DataFrame:
    agg_exprs = aliased_columns(
        session_start="min(eh_enqueued_time)",
        session_end="max(eh_enqueued_time)",
        first_offset="min(eh_offset)",
        last_offset="max(eh_offset)",
        delivered_rows="count(*)",
    )
    grouped_messages = messages.groupBy(
        "eh_partition_id",
        window("eh_enqueued_time", f"{to_micros(pause)} microseconds"),
    )
    return (
        grouped_messages.agg(*agg_exprs)
        .drop("window")
        .selectExpr("*", *utc_month_and_day("session_start"))
    )


def _merge_sessions(
    sessions_df: DataFrame, windows_df: DataFrame, pause: timedelta
) -> DataFrame:
    """Return new or updated sessions, plus tombstones (``delivered_rows = 0``) for stored ones merged into them."""
    window_spec = "PARTITION BY eh_partition_id ORDER BY session_start, is_new"
    previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_session_start = f"coalesce(unix_micros(session_start) - unix_micros({previous_end}) > {to_micros(pause)}, true)"
    over_session = "OVER (PARTITION BY eh_partition_id, session_no)"
    session_columns = column_map(
        session_end=f"max(session_end) {over_session}",
        first_offset=f"min(first_offset) {over_session}",
        last_offset=f"max(last_offset) {over_session}",
        delivered_rows=f"if(opens, sum(delivered_rows) {over_session}, 0)",
        is_touched=f"bool_or(is_new) {over_session}",
    )
    return (
        sessions_df.selectExpr("*", "false AS is_new")
        .unionByName(windows_df.selectExpr("*", "true AS is_new"))
        .selectExpr("*", f"{is_session_start} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS session_no")
        .withColumns(session_columns)
        .where("is_touched AND (opens OR NOT is_new)")
    )
