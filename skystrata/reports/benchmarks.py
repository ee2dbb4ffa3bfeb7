"""Reports that benchmark routes against the network.

Each report aggregates flights by route once and checkpoints the result. Network metrics are computed as a scalar
subquery over it, which avoids moving all routes to a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, desc, expr

from skystrata.functions.flights import HAS_KNOWN_DELAY, IS_FLOWN, ROUTE_LABEL
from skystrata.functions.ratios import (
    to_wide_decimal,
    ratio_in_hundredths,
    rounded_ratio,
)
from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.reports import cancellations
from skystrata.reports.tallies import (
    CANCELLATION_RATE,
    MEAN_HUNDREDTHS,
    aggregate_metrics,
)
from skystrata.runtime.scratch import materialize
from skystrata.schema import ROUTE_KEY

MIN_FLIGHTS = 30
# Treat unrounded means within this tolerance as equal to allow for floating-point error.
_DELAY_TOLERANCE_MINUTES = 1e-10


def routes_worse_than_network(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return the routes whose mean delay exceeds the unweighted average of route means."""
    metrics = [
        "route_avg_delay",
        "network_avg_delay",
        "minutes_worse_than_network",
        "total_flights",
    ]
    return (
        _compare_to_route_average(_aggregate_route_delays(flights, min_flights))
        .where("worse_by_mean")
        .selectExpr(f"{ROUTE_LABEL} AS route", *ROUTE_KEY, *metrics)
        .orderBy(desc("route_avg_delay"), *ROUTE_KEY)
    )


def route_weighted_benchmark(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return the routes whose mean delay exceeds the flight-weighted network average."""
    excess = f"{to_wide_decimal('delay_minutes')} * network.flights - {to_wide_decimal('network.minutes')} * total_flights"
    metrics = aliased_columns(
        route_avg_delay="mean_hundredths / 100",
        weighted_network_avg_delay=rounded_ratio("network.minutes", "network.flights"),
        minutes_worse_than_network=rounded_ratio(
            excess, f"{to_wide_decimal('total_flights')} * network.flights"
        ),
    )
    routes = _with_network_metrics(
        _aggregate_route_delays(flights),
        minutes="sum(delay_minutes)",
        flights="sum(total_flights)",
    )
    worse_routes = routes.where(f"total_flights >= {min_flights} AND {excess} > 0")
    return worse_routes.select(*ROUTE_KEY, "total_flights", *metrics)


def route_median_benchmark(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Compare each route's mean and exact median delay with the network's to reveal the effect of outliers."""
    histograms = (
        flights.where(HAS_KNOWN_DELAY).groupBy(*ROUTE_KEY, "dep_delay_minutes").count()
    )
    metrics = aliased_columns(
        total_flights="sum(count)",
        mean_hundredths=ratio_in_hundredths(
            "sum(dep_delay_minutes * count)", "sum(count)"
        ),
        route_median_delay="percentile(dep_delay_minutes, 0.5, count)",
    )
    routes = materialize(
        histograms.groupBy(*ROUTE_KEY)
        .agg(*metrics)
        .where(f"total_flights >= {min_flights}")
    )
    return _compare_to_route_average(
        routes, median="median(route_median_delay)"
    ).selectExpr(
        *ROUTE_KEY,
        "total_flights",
        "route_avg_delay",
        "route_median_delay",
        "network_avg_delay",
        "network.median AS network_median_delay",
        "worse_by_mean",
        "route_median_delay > network.median AS worse_by_median",
    )


def route_outlier_impact(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Flag routes whose mean delay exceeds the average route's only because of their most delayed flight."""
    routes = _aggregate_route_delays(
        flights, min_flights, worst_delay_minutes="max(dep_delay_minutes)"
    ).selectExpr(
        *ROUTE_KEY,
        "total_flights",
        "worst_delay_minutes",
        "delay_minutes / total_flights AS avg_delay",
        "try_divide(delay_minutes - worst_delay_minutes, total_flights - 1) AS avg_delay_without_worst",
    )
    benchmark = f"network.mean + {_DELAY_TOLERANCE_MINUTES}"
    return _with_network_metrics(routes, mean="avg(avg_delay)").selectExpr(
        *routes.columns,
        "network.mean AS network_avg_delay",
        f"avg_delay > {benchmark} AND avg_delay_without_worst <= {benchmark} AS outlier_driven",
    )


def problem_route_scorecard(flights: DataFrame, top: int = 10) -> DataFrame:
    """Return the routes flagged for high volume, cancellation rate or delay. A problem route has all three flags."""
    metrics = aliased_columns(
        total_flights="flights",
        cancellation_rate_pct=CANCELLATION_RATE,
        mean_hundredths=f"if(known_delays >= {MIN_FLIGHTS}, {MEAN_HUNDREDTHS}, NULL)",
    )
    routes = materialize(
        aggregate_metrics(flights, *ROUTE_KEY).select(*ROUTE_KEY, *metrics)
    )
    frequent_routes = routes.where(f"total_flights >= {cancellations.MIN_FLIGHTS}")
    flags = {
        "high_volume": _is_among_top(routes, "total_flights", top),
        "high_cancellation": _is_among_top(
            frequent_routes, "cancellation_rate_pct", top
        ),
        "worse_delay": expr("worse_by_mean IS TRUE"),
    }
    return (
        _compare_to_route_average(routes)
        .withColumns(flags)
        .selectExpr(
            *ROUTE_KEY,
            "total_flights",
            "cancellation_rate_pct",
            "route_avg_delay",
            *flags,
        )
        .selectExpr(
            "*",
            "int(high_volume) + int(high_cancellation) + int(worse_delay) AS flag_count",
        )
        .where("flag_count > 0")
    )


def route_delay_percentiles(
    flights: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute each route's approximate p50, p90 and p99 delay using a bounded-memory sketch."""
    percentiles = f"percentile_approx(dep_delay_minutes, array(0.5, 0.9, 0.99), {int(1 / relative_error)})"
    metrics = aliased_columns(
        flights="count(*)",
        p50_minutes=f"{percentiles}[0]",
        p90_minutes=f"{percentiles}[1]",
        p99_minutes=f"{percentiles}[2]",
    )
    return flights.where(HAS_KNOWN_DELAY).groupBy(*ROUTE_KEY).agg(*metrics)


def _aggregate_route_delays(
    flights: DataFrame, min_flights: int = 1, **extra_metrics: str
) -> DataFrame:
    """Aggregate routes with at least ``min_flights`` flown flights of known delay, counted as ``total_flights``."""
    routes = aggregate_metrics(
        flights.where(IS_FLOWN), *ROUTE_KEY, **extra_metrics
    ).where(f"known_delays >= {max(min_flights, 1)}")
    metrics = aliased_columns(
        total_flights="known_delays", mean_hundredths=MEAN_HUNDREDTHS
    )
    return materialize(
        routes.select(*ROUTE_KEY, "delay_minutes", *metrics, *extra_metrics)
    )


def _with_network_metrics(routes: DataFrame, /, **figures: str) -> DataFrame:
    """Add a ``network`` struct column holding aggregates over all routes."""
    return routes.withColumn(
        "network",
        routes.agg(*aliased_columns(**figures)).selectExpr("struct(*)").scalar(),
    )


def _compare_to_route_average(routes: DataFrame, **extra_metrics: str) -> DataFrame:
    """Compare each rounded route mean with the unrounded average of those means, using exact arithmetic."""
    excess = f"{to_wide_decimal('mean_hundredths')} * network.routes - network.total"
    comparison = aliased_columns(
        route_avg_delay="mean_hundredths / 100",
        network_avg_delay=rounded_ratio("network.total", "network.routes * 100"),
        minutes_worse_than_network=rounded_ratio(excess, "network.routes * 100"),
        worse_by_mean=f"{excess} > 0",
    )
    metrics = {"total": "sum(mean_hundredths)", "routes": "count(mean_hundredths)"}
    return _with_network_metrics(routes, **metrics, **extra_metrics).select(
        "*", *comparison
    )


def _is_among_top(routes: DataFrame, metric: str, top: int) -> Column:
    route_struct = f"struct({comma_separated(ROUTE_KEY)})"
    top_route_keys = cancellations.top_routes(routes, metric, top).selectExpr(
        f"collect_list({route_struct})"
    )
    return array_contains(top_route_keys.scalar(), expr(route_struct))
