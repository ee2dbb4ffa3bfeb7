"""Query entry points for the streaming views, each taking a SparkSession and a data directory.

Each query streams the directory's messages into fresh temporary storage and returns the view's final contents.
"""

from pyspark.sql import DataFrame, SparkSession

from skystrata.operators.newest import get_latest_per_key
from skystrata.reports.star import DATE_KEY
from skystrata.runtime.scratch import scratch_folder
from skystrata.schema import BUSINESS_KEY, RECENCY_ORDER
from skystrata.sources.datasets import HUB_LINEAGE, HUB_MESSAGES, SILVER_FLIGHTS
from skystrata.streaming import flights, resends, traffic


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each flight. Only a strictly newer version triggers an update."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    updates_table = flights.track_flight_states(messages, scratch_folder(spark))
    return get_latest_per_key(updates_table.read(), BUSINESS_KEY, RECENCY_ORDER)


def stream_carrier_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily carrier KPIs, with each correction replacing the flight's previous contribution."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    return flights.track_carrier_figures(messages, scratch_folder(spark)).read()


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each departure delay above the route's historical 95th percentile."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    history_df = SILVER_FLIGHTS.read(spark, data_dir)
    return flights.emit_delay_alerts(messages, history_df, scratch_folder(spark)).read()


def stream_ingest_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, parse failure and quarantine metrics per partition and hour."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    return (
        traffic.track_hourly_quality(messages, scratch_folder(spark))
        .read()
        .drop(*DATE_KEY)
    )


def stream_send_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return send sessions per partition, split on inactivity gaps longer than 30 minutes."""
    messages = HUB_LINEAGE.stream(spark, data_dir)
    return (
        traffic.track_send_sessions(messages, scratch_folder(spark))
        .read()
        .drop(*DATE_KEY)
    )


def stream_busy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with roughly 1 percent or more of valid messages, using a fixed-size heavy-hitters summary."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    return traffic.get_busy_routes(
        traffic.track_busy_routes(messages, scratch_folder(spark))
    )


def stream_quarantine_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid message with the corrected resend that followed within 24 hours, if any."""
    messages = HUB_MESSAGES.stream(spark, data_dir)
    return resends.track_resends(messages, scratch_folder(spark)).read().drop(*DATE_KEY)
