"""Flight-level reports on the longest delays, recurring delays and delay propagation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skystrata.functions.flights import HAS_KNOWN_DELAY, IS_FLOWN, IS_LATE, ROUTE_LABEL
from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.operators.joins import Lookup
from skystrata.operators.ordered import OrderedGroups, lag_non_null, running_sum
from skystrata.runtime.scratch import materialize
from skystrata.schema import BUSINESS_KEY, ROUTE_KEY

_DELAY_COLUMN = "dep_delay_minutes"
_SERVICE_KEY = ("carrier_code", "flight_num", *ROUTE_KEY)
_DEPARTURE_ORDER = ("month_num", "day_of_month", "crs_dep_time")
_AIRCRAFT_DAY_KEY = ("tail_num", "month_num", "day_of_month")


def route_top_delay_tiers(flights: DataFrame, tiers: int = 3) -> DataFrame:
    """Return the flights in each route's top ``tiers`` distinct delays, using dense ranking."""
    flown = flights.where(HAS_KNOWN_DELAY).selectExpr(
        f"{ROUTE_LABEL} AS route", "day_of_month", "flight_num", _DELAY_COLUMN
    )
    ranks = _rank_distinct_delays(flown, ["route"], tiers).selectExpr(
        "route", _DELAY_COLUMN, "tier AS delay_rank"
    )
    return Lookup(ranks, ["route", _DELAY_COLUMN]).join(flown)


def route_top_delays_ranked(flights: DataFrame, top: int = 3) -> DataFrame:
    """Return each route's most delayed flights, with both a rank and a row number.

    ``delay_rank`` follows SQL ``rank``: ties share a value and leave gaps. ``delay_position`` follows
    ``row_number``, with ties broken by the remaining business key columns.
    """
    flown = flights.where(HAS_KNOWN_DELAY).selectExpr(*BUSINESS_KEY, _DELAY_COLUMN)
    route_delay_key = [*ROUTE_KEY, _DELAY_COLUMN]
    rank_expr = f"sum(count) OVER (PARTITION BY origin_code, dest_code ORDER BY {_DELAY_COLUMN} DESC) - count + 1"
    ranks = (
        _rank_distinct_delays(flown, ROUTE_KEY, top)
        .selectExpr(*route_delay_key, f"{rank_expr} AS rank")
        .where(f"rank <= {top}")
    )
    ranked = materialize(Lookup(ranks, route_delay_key).join(flown))
    return (
        OrderedGroups.of(
            ranked,
            route_delay_key,
            order=[name for name in BUSINESS_KEY if name not in ROUTE_KEY],
        )
        .scan(place_in_tie=running_sum("1"))
        .rows()
        .selectExpr(
            *flown.columns,
            "int(rank) AS delay_rank",
            "int(rank + place_in_tie - 1) AS delay_position",
        )
    )


def recurring_problem_flights(flights: DataFrame) -> DataFrame:
    """Return the late flight count and longest late streak for each scheduled service that was ever late."""
    flown = (
        flights.where(HAS_KNOWN_DELAY)
        .where(
            "carrier_code IS NOT NULL AND flight_num IS NOT NULL AND day_of_month IS NOT NULL"
        )
        .selectExpr(*_SERVICE_KEY, *_DEPARTURE_ORDER, _DELAY_COLUMN)
    )
    # Gaps and islands: late flights in the same streak share the same running count of on-time flights.
    streaks = (
        OrderedGroups.of(flown, _SERVICE_KEY, _DEPARTURE_ORDER)
        .scan(punctual_so_far=running_sum(f"int(NOT {IS_LATE})"))
        .rows()
        .groupBy(*_SERVICE_KEY, "punctual_so_far")
        .agg(
            *aliased_columns(
                flown="count(*)",
                late=f"count_if({IS_LATE})",
                worst=f"max({_DELAY_COLUMN})",
            )
        )
    )
    metrics = aliased_columns(
        flights="sum(flown)",
        late_flights="sum(late)",
        longest_late_streak="max(late)",
        worst_delay_minutes="max(worst)",
        delay_pattern="""CASE
            WHEN sum(late) = 1 THEN 'one_off'
            WHEN sum(late) >= 3 AND 2 * sum(late) >= sum(flown) THEN 'recurring'
            ELSE 'occasional'
        END""",
    )
    return streaks.groupBy(*_SERVICE_KEY).agg(*metrics).where("late_flights > 0")


def delay_cascade_roots(flights: DataFrame) -> DataFrame:
    """Return each flight that inherited a delay, with the root flight of its aircraft's delay cascade.

    A flight inherits a delay if it has late-aircraft minutes and the aircraft's previous flight that day arrived
    late at its origin. A cascade consists of consecutive legs, so its depth and minutes can be computed as
    differences of running sums, without iteration.
    """
    legs = flights.where(
        f"{IS_FLOWN} AND tail_num != '' AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL"
    ).selectExpr(
        *BUSINESS_KEY,
        "tail_num",
        "arr_delay_minutes",
        "late_aircraft_delay_minutes AS inherited",
    )
    root_struct = (
        "struct(flight_num, origin_code, crs_dep_time, leg_no, minutes_so_far)"
    )
    return (
        OrderedGroups.of(legs, _AIRCRAFT_DAY_KEY, ["crs_dep_time", *_SERVICE_KEY])
        .scan(
            inbound=lag_non_null("struct(dest_code, arr_delay_minutes)"),
            leg_no=running_sum("1"),
            minutes_so_far=running_sum("inherited"),
        )
        .with_columns(
            inherits="inherited > 0 AND inbound.dest_code = origin_code AND inbound.arr_delay_minutes > 0"
        )
        .scan(root=lag_non_null(f"if(inherits, NULL, {root_struct})"))
        .rows()
        .where("inherits")
        .selectExpr(
            *BUSINESS_KEY,
            "tail_num",
            "root.flight_num AS root_flight_num",
            "root.origin_code AS root_origin_code",
            "root.crs_dep_time AS root_crs_dep_time",
            "int(leg_no - root.leg_no) AS cascade_depth",
            "minutes_so_far - root.minutes_so_far AS cascade_minutes",
        )
    )


def _rank_distinct_delays(
    flown: DataFrame, group_columns: Sequence[str], tiers: int
) -> DataFrame:
    """Return each group's largest distinct delays, with their dense rank (``tier``) and flight ``count``.

    Ranking aggregated rows instead of individual flights avoids sending all of a route's ties to a single task.
    """
    tier_expr = f"row_number() OVER (PARTITION BY {comma_separated(group_columns)} ORDER BY {_DELAY_COLUMN} DESC)"
    return (
        flown.groupBy(*group_columns, _DELAY_COLUMN)
        .count()
        .selectExpr("*", f"{tier_expr} AS tier")
        .where(f"tier <= {tiers}")
    )
