"""The ten business reports that are stored together after a Gold refresh."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skystrata.functions.flights import IS_LATE
from skystrata.reports import (
    benchmarks,
    cancellations,
    network,
    problem_flights,
    trends,
)
from skystrata.reports.tallies import aggregate_metrics
from skystrata.runtime.scratch import materialize
from skystrata.runtime.session import run_concurrently
from skystrata.schema import DELAY_CAUSES, ROUTE_KEY

_FACT = "fact"
_BY_ROUTE = "by route"
_BY_NETWORK = "by network"


class ReportSpec(NamedTuple):
    """A report's builder, its input key in ``build_report_inputs``, and the column whose maximum summarizes it."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    headline: str


REPORT_PACK = {
    report.build.__name__: report
    for report in (
        ReportSpec(network.top_carriers_by_delay, _BY_NETWORK, "avg_delay_minutes"),
        ReportSpec(cancellations.top_routes_by_volume, _BY_ROUTE, "flight_count"),
        ReportSpec(network.weekday_delay_pattern, _BY_NETWORK, "avg_dep_delay_minutes"),
        ReportSpec(
            cancellations.route_cancellation_rates, _BY_ROUTE, "cancellation_rate_pct"
        ),
        ReportSpec(
            cancellations.route_running_cancellations, _BY_ROUTE, "cumulative_cancelled"
        ),
        ReportSpec(network.delay_cause_shares, _BY_NETWORK, "pct_of_total_delay"),
        ReportSpec(problem_flights.route_top_delay_tiers, _FACT, "dep_delay_minutes"),
        ReportSpec(trends.route_delay_jumps, _BY_ROUTE, "delay_change"),
        ReportSpec(
            benchmarks.routes_worse_than_network,
            _BY_ROUTE,
            "minutes_worse_than_network",
        ),
        ReportSpec(network.distance_cohorts, _BY_NETWORK, "on_time_rate_pct"),
    )
}


def build_report_inputs(fact: DataFrame) -> dict[str, DataFrame]:
    """Return the fact table and two pre-aggregations that let nine of the reports avoid rescanning it."""
    by_route = aggregate_metrics(fact, *ROUTE_KEY, "day_of_month", "cancelled")
    # Grouping by is_late lets the delay cause report treat each group as a single flight with the summed minutes.
    cause_totals = {
        column: f"sum(greatest({column}, 0))" for column in DELAY_CAUSES.values()
    }
    by_network = aggregate_metrics(
        fact.selectExpr("*", f"{IS_LATE} AS is_late"),
        *("carrier_code", "day_of_week", "distance_miles", "cancelled", "is_late"),
        dep_delay_minutes="min(dep_delay_minutes)",
        **cause_totals,
    )
    aggregates = run_concurrently(
        fact.sparkSession,
        partial(materialize, by_route),
        partial(materialize, by_network),
    )
    return dict(zip((_FACT, _BY_ROUTE, _BY_NETWORK), (fact, *aggregates)))
