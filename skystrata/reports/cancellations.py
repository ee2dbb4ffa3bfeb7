"""Route volume and cancellation reports. Routes are directional: A to B and B to A are counted separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from skystrata.functions.flights import IS_CANCELLED, ROUTE_LABEL
from skystrata.functions.ratios import rounded_percent
from skystrata.functions.sql import comma_separated, aliased_columns, quoted
from skystrata.reports.tallies import CANCELLATION_RATE, aggregate_metrics
from skystrata.schema import ROUTE_KEY

MIN_FLIGHTS = 20
CANCELLATION_CODES = {
    "by_carrier": "A",
    "by_weather": "B",
    "by_nas": "C",
    "by_security": "D",
}


def top_routes_by_volume(flights: DataFrame, top: int = 10) -> DataFrame:
    """Return the routes with the most flights, including cancelled flights."""
    volumes = aggregate_metrics(flights, *ROUTE_KEY).selectExpr(
        *ROUTE_KEY, "flights AS flight_count"
    )
    return top_routes(volumes, "flight_count", top).selectExpr(
        f"{ROUTE_LABEL} AS route", "*"
    )


def route_cancellation_rates(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS, top: int = 10
) -> DataFrame:
    """Return the routes with the highest cancellation rate among those with at least ``min_flights`` flights."""
    metrics = [
        "flights AS total_flights",
        "cancelled_flights",
        f"{CANCELLATION_RATE} AS cancellation_rate_pct",
    ]
    rates = (
        aggregate_metrics(flights, *ROUTE_KEY)
        .where(f"flights >= {min_flights}")
        .selectExpr(*ROUTE_KEY, *metrics)
    )
    return top_routes(rates, "cancellation_rate_pct", top).selectExpr(
        f"{ROUTE_LABEL} AS route", "*"
    )


def route_running_cancellations(
    flights: DataFrame,
    routes: Sequence[tuple[str, str]] | None = None,
    top: int = 3,
    day: Sequence[str] = ("day_of_month",),
) -> DataFrame:
    """Compute daily and cumulative flight and cancellation counts for ``routes`` (default: the ``top`` busiest).

    Months are combined unless ``day`` includes the month column. Flights with a null day sort first.
    """
    if routes is None:
        busiest_routes = top_routes_by_volume(flights, top).select(*ROUTE_KEY)
        selected_flights = flights.join(
            broadcast(busiest_routes), list(ROUTE_KEY), "semi"
        )
    else:
        predicates = [
            f"origin_code = {quoted(origin)} AND dest_code = {quoted(dest)}"
            for origin, dest in routes
        ]
        selected_flights = flights.where(" OR ".join(predicates) or "false")

    running_window = (
        f"OVER (PARTITION BY origin_code, dest_code ORDER BY {comma_separated(day)})"
    )
    rate = rounded_percent("cumulative_cancelled", "cumulative_flights")
    return (
        aggregate_metrics(selected_flights, *ROUTE_KEY, *day)
        .selectExpr(
            *ROUTE_KEY,
            *day,
            "flights AS daily_flights",
            "cancelled_flights AS daily_cancelled",
        )
        .selectExpr(
            f"{ROUTE_LABEL} AS route",
            "*",
            f"sum(daily_flights) {running_window} AS cumulative_flights",
            f"sum(daily_cancelled) {running_window} AS cumulative_cancelled",
        )
        .selectExpr("*", f"{rate} AS rolling_cancellation_rate_pct")
        .orderBy(*ROUTE_KEY, *day)
    )


def route_cancellation_causes(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return each route's cancellation counts by cause and its highest single-day count."""
    counts = {
        "total_flights": "count(*)",
        "cancelled_flights": f"count_if({IS_CANCELLED})",
    }
    for name, code in CANCELLATION_CODES.items():
        counts[name] = f"count_if({IS_CANCELLED} AND cancellation_code = '{code}')"
    totals = aliased_columns(
        **{name: f"sum({name})" for name in counts},
        by_unknown=f"sum(cancelled_flights - {' - '.join(CANCELLATION_CODES)})",
        worst_day_cancellations="max(if(day IS NULL, 0, cancelled_flights))",
    )
    # Only cancelled flights are grouped by day; all other flights on a route form a single group.
    day_columns = aliased_columns(
        month=f"if({IS_CANCELLED}, month_num, NULL)",
        day=f"if({IS_CANCELLED}, day_of_month, NULL)",
    )
    return (
        flights.groupBy(*ROUTE_KEY, *day_columns)
        .agg(*aliased_columns(**counts))
        .groupBy(*ROUTE_KEY)
        .agg(*totals)
        .where(f"total_flights >= {min_flights} AND cancelled_flights > 0")
    )


def top_routes(routes: DataFrame, metric: str, top: int) -> DataFrame:
    """Return the ``top`` routes by ``metric``, breaking ties by ascending origin, then destination."""
    return routes.orderBy(desc(metric), *ROUTE_KEY).limit(top)
