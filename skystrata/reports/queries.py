"""Entry points that run the business reports on a data directory's Silver flights with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from skystrata.reports import (
    airports,
    benchmarks,
    cancellations,
    network,
    problem_flights,
    star,
    trends,
)
from skystrata.sources.datasets import SILVER_FLIGHTS


def top_carriers_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five carriers with the highest mean departure delay across flown flights."""
    return network.top_carriers_by_delay(SILVER_FLIGHTS.read(spark, data_dir))


def weekday_delay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by mean departure delay."""
    return network.weekday_delay_pattern(SILVER_FLIGHTS.read(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay minutes of late departures by cause, each with its share, to show where time is lost."""
    return network.delay_cause_shares(SILVER_FLIGHTS.read(spark, data_dir))


def carrier_controllable_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the controllable share of each carrier's monthly delay with the network's share."""
    return network.carrier_controllable_delay(SILVER_FLIGHTS.read(spark, data_dir))


def distance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay, on-time and cancellation metrics for short, medium, long and ultra-long flights."""
    return network.distance_cohorts(SILVER_FLIGHTS.read(spark, data_dir))


def distance_performance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate flight distance with departure delay and cancellations for each carrier."""
    return network.distance_performance_correlation(
        SILVER_FLIGHTS.read(spark, data_dir)
    )


def star_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, delay, on-time and cancellation KPIs by departure city, carrier and month, with subtotals."""
    flights = SILVER_FLIGHTS.read(spark, data_dir)
    return network.star_kpi_rollup(
        star.fact_flights(flights), star.dim_airport(flights)
    )


def top_routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most flights, including cancelled flights."""
    return cancellations.top_routes_by_volume(SILVER_FLIGHTS.read(spark, data_dir))


def route_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest route cancellation rates, requiring at least 20 flights for a meaningful rate."""
    return cancellations.route_cancellation_rates(SILVER_FLIGHTS.read(spark, data_dir))


def route_running_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of flights and cancellations through the month for the three busiest routes."""
    return cancellations.route_running_cancellations(
        SILVER_FLIGHTS.read(spark, data_dir)
    )


def route_cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's cancellations by cause and on its worst day, to separate chronic from one-off problems."""
    return cancellations.route_cancellation_causes(SILVER_FLIGHTS.read(spark, data_dir))


def routes_worse_than_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose mean delay exceeds the network benchmark, weighting all routes equally."""
    return benchmarks.routes_worse_than_network(SILVER_FLIGHTS.read(spark, data_dir))


def route_weighted_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes whose mean delay exceeds the network mean, weighting routes by flight volume."""
    return benchmarks.route_weighted_benchmark(SILVER_FLIGHTS.read(spark, data_dir))


def route_median_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's mean and median delay with the network's; the median is robust to outliers."""
    return benchmarks.route_median_benchmark(SILVER_FLIGHTS.read(spark, data_dir))


def route_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify routes that underperform only because of a single outlier flight."""
    return benchmarks.route_outlier_impact(SILVER_FLIGHTS.read(spark, data_dir))


def problem_route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag routes with high volume, cancellations or delay; routes with all three flags need attention."""
    return benchmarks.problem_route_scorecard(SILVER_FLIGHTS.read(spark, data_dir))


def route_delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail delays per route, for dashboards that do not need exact percentiles."""
    return benchmarks.route_delay_percentiles(SILVER_FLIGHTS.read(spark, data_dir))


def route_delay_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest increases in a route's mean delay between successive flown days, to find disruptions."""
    return trends.route_delay_jumps(SILVER_FLIGHTS.read(spark, data_dir))


def route_delay_jumps_min_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest mean delay increases between days with at least three flights, to limit outlier impact."""
    return trends.route_delay_jumps_min_volume(SILVER_FLIGHTS.read(spark, data_dir))


def route_calendar_delay_change(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compare each route's mean delay with the previous calendar day; days without flights have a null mean."""
    return trends.route_calendar_delay_change(
        SILVER_FLIGHTS.read(spark, data_dir), year
    )


def route_top_delay_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with one of their route's three highest delay values, including ties."""
    return problem_flights.route_top_delay_tiers(SILVER_FLIGHTS.read(spark, data_dir))


def route_top_delays_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's three most delayed flights, by rank (with ties) and by row number."""
    return problem_flights.route_top_delays_ranked(SILVER_FLIGHTS.read(spark, data_dir))


def recurring_problem_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled services with recurring delays alongside those with one-off delays."""
    return problem_flights.recurring_problem_flights(
        SILVER_FLIGHTS.read(spark, data_dir)
    )


def delay_cascade_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated delay to the root flight of its cascade."""
    return problem_flights.delay_cascade_roots(SILVER_FLIGHTS.read(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports as hubs by PageRank: the share of time a random walk over flights spends at each."""
    return airports.airport_hub_rank(SILVER_FLIGHTS.read(spark, data_dir))


def airport_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs from each carrier's main hub to its airports, identifying unreachable ones."""
    return airports.airport_min_legs(SILVER_FLIGHTS.read(spark, data_dir))
