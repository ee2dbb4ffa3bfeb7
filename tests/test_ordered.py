import random
import re
from datetime import date

import pytest

from skystrata.operators.days import fill_missing_dates
from skystrata.operators.ordered import (
    OrderedGroups,
    forward_fill,
    lead_non_null,
    lag_non_null,
    running_sum,
)
from skystrata.runtime.settings import HOT_KEY_ROWS
from tests.builders import make_df
from tests.comparing import sort_rows, get_query_plan, collect_rows


def reference_scan(rows):
    for key, position, value in rows:
        non_null = [
            (pos, val)
            for group_key, pos, val in rows
            if group_key == key and val is not None
        ]
        preceding = [val for pos, val in non_null if pos < position]
        following = [val for pos, val in non_null if pos > position]
        lag_value = preceding[-1] if preceding else None
        lead_value = following[0] if following else None
        yield key, position, value, sum(preceding) + (
            value or 0
        ), lag_value, lead_value, (lag_value if value is None else value)


@pytest.mark.parametrize(
    "hot_rows", [20, 1_000_000], ids=["in blocks", "plain windows"]
)
def test_scans_match_reference_with_and_without_hot_key_splitting(
    spark, configure, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    rng = random.Random(0)
    keys = ["hot"] * 4 + [None] * 2 + list("abcdefgh")
    # The run of nulls is longer than a block, so values must propagate across entire blocks.
    rows = [
        (
            rng.choice(keys),
            pos,
            None if 60 < pos < 160 else rng.choice([None, 1, -5, 7]),
        )
        for pos in range(220)
    ]
    groups = OrderedGroups.of(
        make_df(spark, rows, "key string, place int, value bigint"), ["key"], ["place"]
    )
    scanned_groups = groups.scan(
        total=running_sum("value"),
        before=lag_non_null("value"),
        after=lead_non_null("value"),
    )
    assert collect_rows(
        scanned_groups.scan(filled=forward_fill("value")).rows()
    ) == sort_rows(reference_scan(rows))


def test_scan_after_filter_renumbers_split_group(spark, configure):
    configure(HOT_KEY_ROWS, 20)
    groups = OrderedGroups.of_all(spark.range(200), ["id"])
    numbered_df = groups.where("id < 3 OR id > 197").scan(no=running_sum("1")).rows()
    assert collect_rows(numbered_df) == [(0, 1), (1, 2), (2, 3), (198, 4), (199, 5)]


@pytest.mark.parametrize("count", [1000, 5000])
def test_partition_size_stays_bounded_as_group_count_grows(spark, configure, count):
    configure(HOT_KEY_ROWS, 100)
    df = spark.range(count).selectExpr("id", "id DIV 2 AS key")
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).scan(no=running_sum("1")).rows()
    partition_sizes_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_rows(partition_sizes_df, "count")) < (200,)
    assert collect_rows(numbered_df) == sort_rows(
        (i, i // 2, i % 2 + 1) for i in range(count)
    )


def test_chained_scans_share_one_sort(spark):
    groups = OrderedGroups.of(
        spark.range(20).selectExpr("id", "id % 3 AS key"), ["key"], ["id"]
    )
    scanned_df = (
        groups.scan(total=running_sum("id"))
        .where("total > 2")
        .scan(before=lag_non_null("total"))
        .rows()
    )
    assert (
        len(re.findall(r"^\(\d+\) Sort", get_query_plan(scanned_df), re.MULTILINE)) == 1
    )


def test_fills_missing_dates_across_month_boundary(spark):
    rows = [
        ("a", date(2025, 2, 27), 1),
        ("a", date(2025, 3, 1), 2),
        (None, date(2025, 1, 1), 3),
        ("a", None, 4),
    ]
    filled_df = fill_missing_dates(
        make_df(spark, rows, "key string, day date, value int"), ["key"], "day"
    )
    assert collect_rows(filled_df) == sort_rows(
        [*rows[:3], ("a", date(2025, 2, 28), None)]
    )
