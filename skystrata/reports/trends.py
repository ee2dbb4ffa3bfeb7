"""Day-over-day changes in mean route delay. Window functions run on daily aggregates, never on individual flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skystrata.functions.flights import IS_FLOWN, ROUTE_LABEL
from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import scheduled_date
from skystrata.operators.days import fill_missing_dates
from skystrata.reports.tallies import MEAN_HUNDREDTHS, aggregate_metrics
from skystrata.schema import ROUTE_KEY


def route_delay_jumps(flights: DataFrame, top: int = 15) -> DataFrame:
    """Return the largest mean delay increases between a route's successive flown days of month, at any volume."""
    return route_delay_jumps_min_volume(flights, min_flights=1, top=top).selectExpr(
        f"{ROUTE_LABEL} AS route",
        *ROUTE_KEY,
        "day_of_month",
        "avg_delay_today",
        "avg_delay_previous AS avg_delay_yesterday",
        "delay_change",
    )


def route_delay_jumps_min_volume(
    flights: DataFrame, min_flights: int = 3, top: int = 15
) -> DataFrame:
    """Return the largest mean delay increases between a route's days with at least ``min_flights`` flights.

    Days of month are pooled across months. Each is compared with the previous qualifying day, regardless of the gap.
    """
    route_window = "OVER (PARTITION BY origin_code, dest_code ORDER BY day_of_month)"
    return (
        _aggregate_daily_delays(flights, ["day_of_month"])
        .where(f"flights >= {min_flights}")
        .selectExpr(
            *ROUTE_KEY,
            "day_of_month",
            f"lag(day_of_month) {route_window} AS previous_day",
            "flights AS flights_today",
            "mean / 100 AS avg_delay_today",
            f"lag(mean) {route_window} / 100 AS avg_delay_previous",
            f"(mean - lag(mean) {route_window}) / 100 AS delay_change",
        )
        .where("previous_day IS NOT NULL")
        .orderBy(desc("delay_change"), *ROUTE_KEY, "day_of_month")
        .limit(top)
    )


def route_calendar_delay_change(
    flights: DataFrame, year: int, gaps_as_zero: bool = False
) -> DataFrame:
    """Compare mean route delay with the previous calendar day. Days with no flights are null (0 if ``gaps_as_zero``)."""
    daily_df = _aggregate_daily_delays(flights, ["month_num", "day_of_month"])
    dated_df = daily_df.selectExpr(
        *ROUTE_KEY, f"{scheduled_date(year)} AS flight_date", "flights", "mean"
    )
    previous_mean = (
        "lag(mean) OVER (PARTITION BY origin_code, dest_code ORDER BY flight_date)"
    )
    filled_df = fill_missing_dates(dated_df, ROUTE_KEY, "flight_date")
    return (filled_df.fillna({"mean": 0}) if gaps_as_zero else filled_df).selectExpr(
        *ROUTE_KEY,
        "flight_date",
        "coalesce(flights, 0) AS flights",
        "mean / 100 AS avg_delay_today",
        f"{previous_mean} / 100 AS avg_delay_yesterday",
        f"(mean - {previous_mean}) / 100 AS delay_change",
    )


def _aggregate_daily_delays(
    flights: DataFrame, day_columns: Sequence[str]
) -> DataFrame:
    """Count flown flights with a non-null delay per route and day, with their mean in hundredths of a minute."""
    daily_df = aggregate_metrics(
        flights.where(f"{IS_FLOWN} AND day_of_month IS NOT NULL"),
        *ROUTE_KEY,
        *day_columns,
    ).where("known_delays > 0")
    return daily_df.select(
        *ROUTE_KEY,
        *day_columns,
        *aliased_columns(flights="known_delays", mean=MEAN_HUNDREDTHS),
    )
