"""Tests for report edge cases and parameters."""

from datetime import date

import pytest

from skystrata.reports import (
    benchmarks,
    cancellations,
    network,
    problem_flights,
    trends,
)
from skystrata.reports.star import dim_airport
from skystrata.schema import ROUTE_KEY
from skystrata.sources.datasets import SILVER_FLIGHTS
from tests.builders import flight, flights_of
from tests.comparing import collect_rows


def make_delayed_flights(*delays, **columns):
    return [
        flight(flight_num, dep_delay_minutes=delay, **columns)
        for flight_num, delay in enumerate(delays)
    ]


def test_top_carriers_ranks_by_non_null_delays_and_counts_all_operated_flights(spark):
    flights = flights_of(
        spark,
        *make_delayed_flights(10, None, carrier_code="B"),
        *make_delayed_flights(10, carrier_code=None),
        *make_delayed_flights(None, carrier_code="A"),
        *make_delayed_flights(999, carrier_code="C", cancelled=1),
        *make_delayed_flights(999, carrier_code="D", cancelled=None),
    )
    ranked = network.top_carriers_by_delay(flights).collect()
    assert list(map(tuple, ranked)) == [(None, 10.0, 1), ("B", 10.0, 2), ("A", None, 1)]


def test_fully_cancelled_cohort_has_null_delay_metrics(spark):
    flights = flights_of(
        spark,
        *make_delayed_flights(14, 15, None, distance_miles=99),
        *make_delayed_flights(None, distance_miles=100, cancelled=1),
        *make_delayed_flights(0, distance_miles=None),
    )
    cohorts = network.distance_cohorts(
        flights, hauls=[("near", 100), ("far", None)]
    ).collect()
    assert list(map(tuple, cohorts)) == [
        ("near", 3, 14.5, 33.33, 0.0),
        ("far", 1, None, None, 100.0),
    ]


def test_delay_cause_shares_include_only_positive_minutes_of_late_departures(spark):
    flights = flights_of(
        spark,
        flight(
            dep_delay_minutes=15,
            carrier_delay_minutes=10,
            nas_delay_minutes=20,
            weather_delay_minutes=-5,
        ),
        flight(dep_delay_minutes=14, security_delay_minutes=99),
    )
    assert collect_rows(network.delay_cause_shares(flights)) == [
        ("carrier", 10, 33.33),
        ("nas", 20, 66.67),
    ]
    assert ("security", 99, 76.74) in collect_rows(
        network.delay_cause_shares(flights, late_minutes=10)
    )


def test_running_totals_for_selected_routes_order_null_days_first(spark):
    flights = flights_of(
        spark,
        flight(1, dest_code="O'X", day_of_month=2),
        flight(2, dest_code="O'X", day_of_month=None, cancelled=1),
        flight(3, dest_code="O'X", day_of_month=2, month_num=4),
        flight(4, origin_code="O'X", dest_code="AAA"),
    )
    running_totals = cancellations.route_running_cancellations(
        flights, routes=[("AAA", "O'X")]
    )
    totals = collect_rows(
        running_totals,
        "day_of_month",
        "cumulative_flights",
        "rolling_cancellation_rate_pct",
    )
    assert totals == [(None, 1, 100.0), (2, 3, 33.33)]
    by_date = cancellations.route_running_cancellations(
        flights, top=1, day=["month_num", "day_of_month"]
    )
    assert collect_rows(by_date, "month_num", "day_of_month", "cumulative_flights") == [
        (3, None, 1),
        (3, 2, 2),
        (4, 2, 3),
    ]


def test_dense_rank_rank_and_row_number_for_tied_delays(spark):
    flights = flights_of(spark, *make_delayed_flights(90, 60, 60, 60, 30, 0))
    tiers = collect_rows(
        problem_flights.route_top_delay_tiers(flights), "flight_num", "delay_rank"
    )
    ranks = collect_rows(
        problem_flights.route_top_delays_ranked(flights),
        "flight_num",
        "delay_rank",
        "delay_position",
    )
    assert tiers == [(0, 1), (1, 2), (2, 2), (3, 2), (4, 3)]
    assert ranks == [(0, 1, 1), (1, 2, 2), (2, 2, 3), (3, 2, 4)]


def test_delay_change_uses_previous_operated_day_or_previous_calendar_day(spark):
    flights = flights_of(
        spark,
        *make_delayed_flights(0, 0, 1, day_of_month=1),
        *make_delayed_flights(0, 1, 1, day_of_month=3),
    )
    jumps = trends.route_delay_jumps(flights)
    calendar_changes = trends.route_calendar_delay_change(flights, 2025)
    assert collect_rows(
        jumps, "avg_delay_yesterday", "avg_delay_today", "delay_change"
    ) == [(0.33, 0.67, 0.34)]
    assert collect_rows(
        calendar_changes,
        "flight_date",
        "flights",
        "avg_delay_yesterday",
        "delay_change",
    ) == [
        (date(2025, 3, 1), 3, None, None),
        (date(2025, 3, 2), 0, 0.33, None),
        (date(2025, 3, 3), 3, None, None),
    ]


def test_window_lag_matches_self_join_on_previous_day(spark, data_root):
    daily = trends.route_calendar_delay_change(
        SILVER_FLIGHTS.read(spark, f"{data_root}/sf0.001"), 2025
    )
    shifted = daily.selectExpr(
        *ROUTE_KEY, "flight_date + 1 AS flight_date", "avg_delay_today AS joined"
    )
    comparison = daily.join(shifted, [*ROUTE_KEY, "flight_date"], "left")
    assert comparison.where("avg_delay_yesterday IS DISTINCT FROM joined").isEmpty()
    assert not comparison.where("joined IS NOT NULL").isEmpty()


def test_unweighted_and_flight_weighted_benchmarks_differ(spark):
    rows = [
        *make_delayed_flights(*[0] * 8, dest_code="BUSY"),
        *make_delayed_flights(10, dest_code="MEAN"),
        *make_delayed_flights(20, dest_code="BAD"),
    ]
    flights = flights_of(spark, *rows)
    unweighted = benchmarks.routes_worse_than_network(flights, min_flights=1)
    weighted = benchmarks.route_weighted_benchmark(flights, min_flights=1)
    assert collect_rows(unweighted, "dest_code", "network_avg_delay") == [("BAD", 10.0)]
    assert collect_rows(weighted, "dest_code", "weighted_network_avg_delay") == [
        ("BAD", 3.0),
        ("MEAN", 3.0),
    ]


def test_only_on_time_flight_resets_delay_streak(spark):
    delay_by_day = {1: 20, 2: 20, 3: 0, 4: 20, 5: None, 9: 15, 20: 90}
    flights = flights_of(
        spark,
        *(
            flight(day_of_month=day, dep_delay_minutes=delay)
            for day, delay in delay_by_day.items()
        ),
    )
    assert collect_rows(problem_flights.recurring_problem_flights(flights)) == [
        ("ZZ", 1, "AAA", "BBB", 6, 5, 3, 90, "recurring")
    ]


def test_delay_cascade_ends_when_origin_differs_from_previous_destination(spark):
    legs = [
        ("A", "B", 5),
        ("B", "C", 10),
        ("C", "D", 20),
        ("X", "Y", 40),
        ("Y", "Z", 80),
        ("Z", "A", None),
    ]
    rows = (
        flight(
            flight_num,
            tail_num="T1",
            crs_dep_time=100 * flight_num,
            origin_code=origin,
            dest_code=dest,
        )
        | {"arr_delay_minutes": 30, "late_aircraft_delay_minutes": late_aircraft_delay}
        for flight_num, (origin, dest, late_aircraft_delay) in enumerate(legs)
    )
    cascades = problem_flights.delay_cascade_roots(flights_of(spark, *rows))
    actual = collect_rows(
        cascades, "flight_num", "root_flight_num", "cascade_depth", "cascade_minutes"
    )
    assert actual == [(1, 0, 1, 10), (2, 0, 2, 30), (4, 3, 1, 80)]


def test_gaps_as_zero_treats_days_without_flights_as_zero_delay(spark):
    flights = flights_of(
        spark,
        *make_delayed_flights(10, day_of_month=1),
        *make_delayed_flights(4, day_of_month=3),
    )
    changes = trends.route_calendar_delay_change(flights, 2025, gaps_as_zero=True)
    daily_rows = collect_rows(changes, "flight_date", "flights", "delay_change")
    assert [row[1:] for row in daily_rows] == [(1, None), (0, -10), (1, 4)]


def test_rollup_groups_airports_by_city_and_distinguishes_subtotals_from_null_carriers(
    spark,
):
    flights = flights_of(
        spark,
        *make_delayed_flights(0, 30, origin_city_name="Alby"),
        *make_delayed_flights(
            None, origin_code="AAB", origin_city_name="Alby", cancelled=1
        ),
        *make_delayed_flights(None, origin_city_name="Alby", carrier_code=None),
    )
    rollup = network.star_kpi_rollup(flights, dim_airport(flights)).where(
        "detail_level BETWEEN 1 AND 2"
    )
    assert collect_rows(rollup.drop("month_num")) == [
        (1, "Alby", None, 4, 15, 100 / 3, 25),
        (2, "Alby", None, 1, None, 0, 0),
        (2, "Alby", "ZZ", 3, 15, 50, 100 / 3),
    ]


def test_scorecard_flags_volume_cancellations_and_delay_independently(spark):
    flights = flights_of(
        spark,
        *make_delayed_flights(*[0] * 50, dest_code="BUSY"),
        *make_delayed_flights(*[40] * 30, dest_code="BAD"),
        *make_delayed_flights(*[None] * 10, dest_code="BAD", cancelled=1),
        *make_delayed_flights(*[5] * 30, dest_code="FINE"),
        *make_delayed_flights(*[None] * 19, dest_code="RARE", cancelled=1),
    )
    assert collect_rows(
        benchmarks.problem_route_scorecard(flights, top=1).drop("origin_code")
    ) == [
        ("BAD", 40, 25, 40, False, True, True, 2),
        ("BUSY", 50, 0, 0, True, False, False, 1),
    ]


def test_correlations_use_operated_flights_for_delay_and_are_null_for_constants(spark):
    operated = [
        flight(distance_miles=miles, dep_delay_minutes=miles // 10)
        for miles in (100, 300)
    ]
    cancelled = [flight(distance_miles=miles, cancelled=1) for miles in (100, 300)]
    flights = flights_of(
        spark,
        *operated,
        *cancelled,
        *make_delayed_flights(1, 2, carrier_code="YY"),
        flight(distance_miles=None),
    )
    constant, varying = collect_rows(network.distance_performance_correlation(flights))
    assert constant == ("YY", 2, 2, None, None, None)
    assert varying == pytest.approx(("ZZ", 4, 2, 1, 100, 0))
