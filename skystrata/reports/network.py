"""Network-wide reports by carrier, weekday, delay cause, distance and city."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skystrata.functions.flights import (
    FLOWN_DELAY,
    IS_CANCELLED,
    IS_FLOWN,
    IS_LATE,
    LATE_MINUTES,
)
from skystrata.functions.ratios import percent, rounded_percent
from skystrata.functions.sql import aliased_columns, string_array_literal
from skystrata.functions.times import day_name
from skystrata.operators.joins import Lookup
from skystrata.reports.tallies import CANCELLATION_RATE, MEAN_DELAY, aggregate_metrics
from skystrata.schema import DELAY_CAUSES

CONTROLLABLE_CAUSES = ("carrier", "late_aircraft")

# Distance buckets as (label, exclusive upper bound in miles).
HAULS = (
    ("Short-haul (<500 mi)", 500),
    ("Medium-haul (500-1500 mi)", 1500),
    ("Long-haul (1500-3000 mi)", 3000),
    ("Ultra-long-haul (3000+ mi)", None),
)


def top_carriers_by_delay(flights: DataFrame, top: int = 5) -> DataFrame:
    """Return the carriers with the highest mean departure delay on flown flights."""
    carriers = aggregate_metrics(flights.where(IS_FLOWN), "carrier_code")
    metrics = aliased_columns(avg_delay_minutes=MEAN_DELAY, total_flights="flights")
    return (
        carriers.select("carrier_code", *metrics)
        .orderBy(desc("avg_delay_minutes"), "carrier_code")
        .limit(top)
    )


def weekday_delay_pattern(flights: DataFrame) -> DataFrame:
    """Return the mean departure delay of flown flights by stored ``day_of_week``, highest first."""
    metrics = aliased_columns(
        day_name=day_name("day_of_week"),
        avg_dep_delay_minutes=MEAN_DELAY,
        flight_count="flights",
    )
    weekdays = aggregate_metrics(flights.where(IS_FLOWN), "day_of_week").select(
        "day_of_week", *metrics
    )
    return weekdays.orderBy(desc("avg_dep_delay_minutes"), "day_of_week")


def delay_cause_shares(
    flights: DataFrame, late_minutes: int = LATE_MINUTES
) -> DataFrame:
    """The minutes attributed to each cause on late departures, and their share of all."""
    by_cause = {cause: _sum_attributed_minutes([cause]) for cause in DELAY_CAUSES}
    share = rounded_percent("total_delay_minutes", "all_causes")
    return (
        flights.where(f"dep_delay_minutes >= {late_minutes}")
        .agg(
            *aliased_columns(
                **by_cause, all_causes=_sum_attributed_minutes(DELAY_CAUSES)
            )
        )
        .unpivot("all_causes", list(by_cause), "delay_type", "total_delay_minutes")
        .where("total_delay_minutes > 0")
        .selectExpr(
            "delay_type", "total_delay_minutes", f"{share} AS pct_of_total_delay"
        )
        .orderBy(desc("total_delay_minutes"), "delay_type")
    )


def carrier_controllable_delay(flights: DataFrame) -> DataFrame:
    """Compute the percentage of attributed delay due to controllable causes, per carrier and month."""
    totals = aliased_columns(
        delayed_flights="count(*)",
        attributed_minutes=_sum_attributed_minutes(DELAY_CAUSES),
        controllable_minutes=_sum_attributed_minutes(CONTROLLABLE_CAUSES),
    )
    shares = aliased_columns(
        controllable_pct=rounded_percent("controllable_minutes", "attributed_minutes"),
        network_controllable_pct=rounded_percent(
            "month_controllable", "month_attributed"
        ),
    )
    carriers = flights.where(IS_LATE).groupBy("carrier_code", "month_num").agg(*totals)
    with_monthly_totals = carriers.selectExpr(
        "*",
        "sum(controllable_minutes) OVER (PARTITION BY month_num) AS month_controllable",
        "sum(attributed_minutes) OVER (PARTITION BY month_num) AS month_attributed",
    )
    return with_monthly_totals.select(*carriers.columns, *shares)


def distance_cohorts(
    flights: DataFrame, hauls: Sequence[tuple[str, int | None]] = HAULS
) -> DataFrame:
    """Compute mean delay and on-time rate (flown flights) and cancellation rate (all flights) by distance bucket."""
    labels, upper_bounds = zip(*hauls)
    bucket_index = " + ".join(
        ["0", *(f"int(distance_miles >= {bound})" for bound in upper_bounds[:-1])]
    )
    metrics = aliased_columns(
        distance_bucket=f"{string_array_literal(labels)}[haul]",
        total_flights="flights",
        avg_delay_minutes=MEAN_DELAY,
        on_time_rate_pct=rounded_percent("on_time_flights", "flown_flights"),
        cancellation_rate_pct=CANCELLATION_RATE,
    )
    bucketed = flights.where("distance_miles IS NOT NULL").selectExpr(
        "*", f"{bucket_index} AS haul"
    )
    return aggregate_metrics(bucketed, "haul").orderBy("haul").select(*metrics)


def distance_performance_correlation(flights: DataFrame) -> DataFrame:
    """Compute the correlation of distance with departure delay and with cancellation, per carrier."""
    slope = "try_divide(covar_pop(flown_miles, delay), var_pop(flown_miles))"
    metrics = aliased_columns(
        flights="count(*)",
        delay_flights="count(delay)",
        delay_correlation=_correlation("flown_miles", "delay"),
        minutes_per_1000_miles=f"if({_has_variation('flown_miles')}, 1000 * {slope}, NULL)",
        cancellation_correlation=_correlation("distance_miles", "cancelled"),
    )
    return (
        flights.where(f"distance_miles IS NOT NULL AND ({IS_FLOWN} OR {IS_CANCELLED})")
        .selectExpr("*", f"{FLOWN_DELAY} AS delay")
        .selectExpr("*", "if(delay IS NULL, NULL, distance_miles) AS flown_miles")
        .groupBy("carrier_code")
        .agg(*metrics)
    )


def star_kpi_rollup(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Roll up KPIs by departure city, carrier and month, with subtotals.

    ``detail_level`` is the number of columns a row is grouped by, which distinguishes subtotals from null keys.
    The fact table is pre-aggregated before the dimension join.
    """
    by_airport = aggregate_metrics(fact, "origin_code", "carrier_code", "month_num")
    levels = ["city_name", "carrier_code", "month_num"]
    metrics = {
        "total_flights": "sum(flights)",
        "avg_delay_minutes": "try_divide(sum(delay_minutes), sum(known_delays))",
        "on_time_rate_pct": percent("sum(on_time_flights)", "sum(flown_flights)"),
        "cancellation_rate_pct": percent("sum(cancelled_flights)", "sum(flights)"),
    }
    return (
        Lookup(dim_airport.select("airport_code", "city_name"), ["airport_code"])
        .join(by_airport, "left", on=["origin_code"])
        .rollup(*levels)
        .agg(
            *aliased_columns(
                detail_level=f"{len(levels)} - bit_count(grouping_id())", **metrics
            )
        )
        .select("detail_level", *levels, *metrics)
    )


def _sum_attributed_minutes(causes: Iterable[str]) -> str:
    """Build a SQL aggregate that sums the positive delay minutes for ``causes``."""
    return " + ".join(f"sum(greatest({DELAY_CAUSES[cause]}, 0))" for cause in causes)


def _has_variation(column: str) -> str:
    """Build a SQL aggregate testing whether ``column`` varies. Unlike variance, min/max has no rounding error."""
    return f"min({column}) < max({column})"


def _correlation(x: str, y: str) -> str:
    """Build a SQL aggregate for Pearson's r. It is null for a constant input, where Spark's ``corr`` would raise."""
    pearson = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"if({_has_variation(x)} AND {_has_variation(y)}, {pearson}, NULL)"
