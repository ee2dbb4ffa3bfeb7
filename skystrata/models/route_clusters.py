"""Cluster routes with similar performance using k-means instead of fixed distance buckets."""

from pyspark.sql import DataFrame

from skystrata.functions.flights import FLOWN_DELAY, IS_CANCELLED, IS_ON_TIME
from skystrata.functions.sql import aliased_columns
from skystrata.operators.kmeans import assign_clusters
from skystrata.runtime.scratch import materialize
from skystrata.schema import ROUTE_KEY
from skystrata.tables.versioned import TableSet

FEATURES = ("avg_delay", "on_time_share", "cancelled_share", "avg_distance")


def compute_route_features(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute features for routes that have a distance and at least ``min_flights`` flown flights with known delay."""
    aggs = aliased_columns(
        delays=f"count({FLOWN_DELAY})",
        avg_delay=f"avg({FLOWN_DELAY})",
        on_time_share=f"try_divide(count_if({IS_ON_TIME}), count({FLOWN_DELAY}))",
        cancelled_share=f"count_if({IS_CANCELLED}) / count(*)",
        avg_distance="avg(distance_miles)",
    )
    routes = flights.groupBy(*ROUTE_KEY).agg(*aggs)
    return routes.where(f"delays >= {min_flights} AND avg_distance IS NOT NULL").drop(
        "delays"
    )


def cluster_routes(flights: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each route's features and ``cluster_id``. All routes and all features are weighted equally."""
    return assign_clusters(
        materialize(compute_route_features(flights)), FEATURES, num_clusters
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's route count and its centroid in the original feature units."""
    centroid_aggs = {name: f"avg({name})" for name in FEATURES}
    return clustered.groupBy("cluster_id").agg(
        *aliased_columns(routes="count(*)", **centroid_aggs)
    )


def publish_clusters(
    flights: DataFrame, target: TableSet, num_clusters: int = 4
) -> None:
    """Write the cluster assignments to 'route_clusters' and the cluster summaries to 'cluster_centres'."""
    clustered = cluster_routes(flights, num_clusters)
    target.build(
        {
            "route_clusters": lambda: clustered,
            "cluster_centres": lambda: describe_clusters(clustered),
        }
    )
