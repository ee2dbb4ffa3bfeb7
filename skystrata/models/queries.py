"""Model entry points that take a Spark session and a data directory. Fitted models are saved to scratch storage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skystrata.functions.flights import IS_LATE
from skystrata.models import ingest_volume, route_clusters
from skystrata.models.outcomes import CANCELLATION, LATE_DEPARTURE, StoredModel
from skystrata.runtime.scratch import scratch_folder
from skystrata.schema import BUSINESS_KEY
from skystrata.sources.datasets import BRONZE_EVENTS, SILVER_FLIGHTS
from skystrata.tables.versioned import TableSet

logger = logging.getLogger(__name__)


def departure_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn late departures from the first half of the year, and score the later flights."""
    scored = StoredModel(spark, scratch_folder(spark), LATE_DEPARTURE).train(
        SILVER_FLIGHTS.read(spark, data_dir)
    )
    return scored.selectExpr(*BUSINESS_KEY, f"{IS_LATE} AS is_late", "late_probability")


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation model on the first half of the year and score the second half."""
    scored = StoredModel(spark, scratch_folder(spark), CANCELLATION).train(
        SILVER_FLIGHTS.read(spark, data_dir)
    )
    return scored.select(*BUSINESS_KEY, "cancelled", "cancel_probability")


def route_performance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by distance, delay, on-time rate and cancellation rate."""
    tables = TableSet(spark, scratch_folder(spark))
    route_clusters.publish_clusters(SILVER_FLIGHTS.read(spark, data_dir), tables)
    logger.info("centres and sizes: %s", tables.table("cluster_centres").collect())
    return tables.table("route_clusters")


def ingest_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds for each feed's daily volume and quarantine rate, and flag the days outside them."""
    return ingest_volume.flag_implausible_days(BRONZE_EVENTS.read(spark, data_dir))
