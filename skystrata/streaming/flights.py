"""Streaming flight views: latest state, daily carrier metrics and delay alerts."""

from pyspark.sql import DataFrame

from skystrata.functions.flights import (
    FLOWN_DELAY,
    HAS_KNOWN_DELAY,
    IS_CANCELLED,
    IS_FLOWN,
    IS_LATE,
    IS_ON_TIME,
)
from skystrata.functions.sql import aliased_columns
from skystrata.operators.events import parse_flight_messages
from skystrata.operators.joins import Lookup
from skystrata.reports.star import DATE_KEY
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import (
    BUSINESS_KEY,
    LINEAGE_COLUMNS,
    MESSAGE_ID,
    RECENCY_ORDER,
    ROUTE_KEY,
    get_fields_by_name,
)
from skystrata.streaming.state import emit_latest_updates
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import KeyedTable, refresh_aggregate

_STATE_COLUMNS = (
    *BUSINESS_KEY,
    "tail_num",
    "dep_delay_minutes",
    "arr_delay_minutes",
    "cancelled",
)
_ALERT_COLUMNS = ("carrier_code", "flight_num", *ROUTE_KEY, "dep_delay_minutes")


def track_flight_states(messages: DataFrame, path: str) -> AppendTable:
    """Append an update whenever a new flight or a strictly newer version of a flight arrives."""
    flights_df = parse_flight_messages(messages, get_fields_by_name(*_STATE_COLUMNS))
    updates_table = AppendTable(
        messages.sparkSession, f"{path}/updates", flights_df.schema
    )
    updates_df = emit_latest_updates(flights_df, BUSINESS_KEY, RECENCY_ORDER)
    process_available_batches(
        updates_df, f"{path}/checkpoint", updates_table.append, "update"
    )
    return updates_table


def carrier_daily_figures(flights: DataFrame) -> DataFrame:
    """Compute total, cancelled and on-time flight counts and average delay per carrier and day."""
    return flights.groupBy("carrier_code", *DATE_KEY).agg(
        *aliased_columns(
            flights="count(*)",
            cancelled_flights=f"count_if({IS_CANCELLED})",
            on_time_flights=f"count_if({IS_ON_TIME})",
            avg_delay_minutes=f"avg({FLOWN_DELAY})",
        )
    )


def track_carrier_figures(messages: DataFrame, path: str) -> KeyedTable:
    """Incrementally maintain ``carrier_daily_figures``, counting only the latest version of each flight.

    Spark cannot chain two aggregations in update mode, so each micro-batch is merged into a narrow flights table and
    the affected (carrier, day) groups are recomputed from it. This retracts the contribution of any superseded
    version.
    """
    spark = messages.sparkSession
    events_df = parse_flight_messages(
        messages, get_fields_by_name(*BUSINESS_KEY, "dep_delay_minutes", "cancelled")
    )
    flights_table = KeyedTable(spark, f"{path}/flights", BUSINESS_KEY, events_df.schema)
    metrics_table = KeyedTable(
        spark,
        f"{path}/figures",
        [*DATE_KEY, "carrier_code"],
        carrier_daily_figures(events_df).schema,
    )

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        flights_table.merge(batch_df, RECENCY_ORDER)
        refresh_aggregate(metrics_table, flights_table, carrier_daily_figures)

    process_available_batches(events_df, f"{path}/checkpoint", process_batch)
    return metrics_table


def compute_delay_thresholds(
    history_df: DataFrame, percentile: int = 95, min_flights: int = 30
) -> DataFrame:
    """Compute the nearest-rank ``percentile`` of departure delay for each route with at least ``min_flights``.

    The window functions run over each route's distinct delay values rather than its individual flights.
    """
    return (
        history_df.where(HAS_KNOWN_DELAY)
        .groupBy(*ROUTE_KEY, "dep_delay_minutes")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY origin_code, dest_code ORDER BY dep_delay_minutes) AS covered",
            "sum(count) OVER (PARTITION BY origin_code, dest_code) AS flights",
        )
        .where(f"flights >= {min_flights} AND covered * 100 >= flights * {percentile}")
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(threshold_minutes="min(dep_delay_minutes)"))
    )


def emit_delay_alerts(
    messages: DataFrame, history_df: DataFrame, path: str
) -> AppendTable:
    """Append one alert per message for late departures that exceed the route's threshold from ``history_df``."""
    flights_df = parse_flight_messages(
        messages, get_fields_by_name(*_ALERT_COLUMNS, "cancelled")
    )
    delayed_df = flights_df.where(f"{IS_FLOWN} AND {IS_LATE}").select(
        *LINEAGE_COLUMNS, *_ALERT_COLUMNS
    )
    threshold_lookup = Lookup(compute_delay_thresholds(history_df), ROUTE_KEY)
    alerts_df = threshold_lookup.join(
        delayed_df, condition="dep_delay_minutes > threshold_minutes"
    )
    alerts_table = AppendTable(
        messages.sparkSession, f"{path}/alerts", alerts_df.schema
    )
    deduplicated_df = emit_latest_updates(alerts_df, MESSAGE_ID, order=[])
    process_available_batches(
        deduplicated_df, f"{path}/checkpoint", alerts_table.append, "update"
    )
    return alerts_table
