"""Graph reports with airports as nodes and flown routes as edges."""

from pyspark.sql import DataFrame

from skystrata.functions.flights import IS_FLOWN
from skystrata.functions.sql import aliased_columns
from skystrata.operators.graphs import compute_hop_counts, compute_pagerank
from skystrata.operators.joins import Lookup
from skystrata.operators.newest import most_frequent
from skystrata.runtime.scratch import materialize
from skystrata.schema import ROUTE_KEY


def airport_hub_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's ``hub_score``: its PageRank, with routes weighted by flight count."""
    routes = _count_flights_by_route(flights)
    airports = Lookup(_count_airport_traffic(routes), ["airport_code"])
    nodes = airports.table.selectExpr("*", "airport_code AS node")
    edges = airports.join(routes, on=["origin_code"]).selectExpr(
        "origin_code AS source", "dest_code AS target", "flights / departures AS weight"
    )
    ranked = compute_pagerank(nodes, edges, damping)
    return ranked.selectExpr(
        "airport_code", "departures", "arrivals", "share AS hub_score"
    )


def airport_min_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum legs from each carrier's busiest origin to each of its airports; null if unreachable."""
    routes = _count_flights_by_route(
        flights.where("carrier_code IS NOT NULL"), "carrier_code"
    )
    airports = _count_airport_traffic(routes, "carrier_code")
    hubs = airports.groupBy("carrier_code").agg(
        *aliased_columns(hub_code=most_frequent("airport_code", "departures"))
    )
    nodes = Lookup(hubs, ["carrier_code"]).join(
        airports.selectExpr("*", "array(carrier_code, airport_code) AS node")
    )
    edges = routes.selectExpr(
        "array(carrier_code, origin_code) AS source",
        "array(carrier_code, dest_code) AS target",
    )
    hop_counts = compute_hop_counts(nodes, edges, is_start="airport_code = hub_code")
    return hop_counts.selectExpr(
        "carrier_code", "airport_code", "hub_code", "hops AS min_legs"
    )


def _count_flights_by_route(flights: DataFrame, *group_columns: str) -> DataFrame:
    """Count flown flights per route, materializing the result so the flights are scanned only once."""
    return materialize(
        flights.where(IS_FLOWN)
        .groupBy(*group_columns, *ROUTE_KEY)
        .agg(*aliased_columns(flights="count(*)"))
    )


def _count_airport_traffic(routes: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``departures`` and ``arrivals`` for each origin or destination airport."""
    unpivot_expr = "stack(2, origin_code, flights, 0L, dest_code, 0L, flights) AS (airport_code, leaving, arriving)"
    totals = aliased_columns(departures="sum(leaving)", arrivals="sum(arriving)")
    return (
        routes.selectExpr(*group_columns, unpivot_expr)
        .groupBy(*group_columns, "airport_code")
        .agg(*totals)
    )
