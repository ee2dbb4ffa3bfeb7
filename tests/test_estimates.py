"""Validate approximate queries against exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from skystrata import sql_checks
from skystrata.catalog import QUERIES
from tests.comparing import connect_duckdb


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql_checks.inline_dependencies(sql)).fetchall()


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT (origin_code, dest_code), list_sort(list(dep_delay_minutes)) FROM known_delays GROUP BY 1"
    delays_by_route = dict(run_exact_query(data_dir, sql))
    for origin, dest, flight_count, *estimates in QUERIES[
        "route_delay_percentiles_approx"
    ](spark, data_dir).collect():
        delays = delays_by_route.pop((origin, dest))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.005) * flight_count - 1
            )
            assert (
                bisect_left(delays, estimate) <= (quantile + 0.005) * flight_count + 1
            )
    assert not delays_by_route


def test_distinct_flights_are_estimated_within_three_percent(spark, data_dir):
    sql = "SELECT timezone('UTC', event.ingest_ts)::DATE, list(flight) FROM usable_bronze_events GROUP BY 1"
    flights_by_day = dict(run_exact_query(data_dir, sql))
    cumulative_flights = set()
    for row in (
        QUERIES["distinct_flights_approx"](spark, data_dir)
        .orderBy("ingest_date")
        .collect()
    ):
        daily_flights = set(flights_by_day.pop(row.ingest_date))
        cumulative_flights |= daily_flights
        assert row.estimated_flights == pytest.approx(
            len(daily_flights), rel=0.03, abs=2
        )
        assert row.estimated_flights_to_date == pytest.approx(
            len(cumulative_flights), rel=0.03, abs=2
        )
    assert not flights_by_day


def test_busy_routes_include_all_heavy_hitters_and_exclude_rare_routes(spark, data_dir):
    is_valid = "month_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"
    counts = dict(
        run_exact_query(
            data_dir,
            f"SELECT (origin, dest), count(*) FROM hub_events WHERE {is_valid} GROUP BY 1",
        )
    )
    total = sum(counts.values())
    busy_routes = QUERIES["stream_busy_routes_approx"](spark, data_dir).collect()

    assert {row[:2] for row in busy_routes} >= {
        route for route, count in counts.items() if count >= 0.01 * total
    }
    for origin, dest, estimated_rows, total_rows in busy_routes:
        assert total_rows == total
        assert counts[origin, dest] >= 0.005 * total
        assert abs(estimated_rows - counts[origin, dest]) <= 0.001 * total
