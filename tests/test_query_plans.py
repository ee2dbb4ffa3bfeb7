"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from skystrata.catalog import QUERIES
from skystrata.operators.events import parse_flight_messages
from skystrata.operators.newest import get_latest_per_key
from skystrata.reports import cancellations
from skystrata.schema import BUSINESS_KEY, RECENCY_ORDER
from skystrata.sources.datasets import HUB_LINEAGE, HUB_MESSAGES, SILVER_FLIGHTS
from tests.comparing import get_query_plan

REPORTING_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|monitoring", query.__module__)
]


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", REPORTING_QUERIES)
def test_queries_avoid_cross_joins_and_row_level_python_udfs(spark, data_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_query_plan(QUERIES[name](spark, data_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(QUERIES["top_carriers_by_delay"](spark, data_dir))
    assert "EqualTo(cancelled,0)" in plan
    assert (
        "ReadSchema: struct<carrier_code:string,dep_delay_minutes:int,cancelled:int>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_route_filter_is_pushed_down_to_scan(spark, data_dir):
    running_totals_df = cancellations.route_running_cancellations(
        SILVER_FLIGHTS.read(spark, data_dir), routes=[("AAA", "BBB")]
    )
    assert "EqualTo(origin_code,AAA), EqualTo(dest_code,BBB)" in get_query_plan(
        running_totals_df
    )


def test_deduplication_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    plan = get_query_plan(
        get_latest_per_key(
            parse_flight_messages(HUB_MESSAGES.read(spark, data_dir)),
            BUSINESS_KEY,
            RECENCY_ORDER,
        )
    )
    assert plan.count("from_json(") == 1
    assert plan.count("hashpartitioning(") == 1
    assert "partial_max(" in plan


def test_small_backlog_is_repartitioned_only_when_reading_payloads(spark, data_root):
    assert HUB_MESSAGES.read(spark, f"{data_root}/sf0.1").rdd.getNumPartitions() == 4
    assert "Exchange" not in get_query_plan(
        HUB_LINEAGE.read(spark, f"{data_root}/sf0.1")
    )
