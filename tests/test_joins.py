import random

import pytest
from pyspark.sql.functions import expr

from skystrata.operators.joins import (
    Lookup,
    bloom_prefilter,
    null_safe_join,
    range_join,
)
from skystrata.operators.skew import find_hot_keys
from skystrata.runtime.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.builders import at, make_df
from tests.comparing import sort_rows, get_query_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows in 8 partitions, a third with a null key and the rest spread over 200 keys."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 200) AS key"
    )


@pytest.mark.parametrize("limit", [0, 1_000_000])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, configure, skewed, limit, how
):
    configure(BROADCAST_BYTES, limit)
    configure(HOT_KEY_ROWS, 200)
    lookup_df = make_df(
        spark,
        [(None, "none"), (1, "one"), (1, "uno"), (999, "unused")],
        "code bigint, name string",
    )
    joined_df = Lookup(lookup_df, ["code"]).join(skewed, how, on=["key"])
    assert collect_rows(joined_df) == collect_rows(
        skewed.join(lookup_df, expr("key <=> code"), how).drop("code")
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == bool(limit)


def test_long_values_count_toward_broadcast_limit(spark, configure, skewed):
    configure(BROADCAST_BYTES, 10_000)
    lookup_df = make_df(spark, [(1, "x" * 20_000)], "key bigint, name string")
    assert "Broadcast" not in get_query_plan(Lookup(lookup_df, ["key"]).join(skewed))


@pytest.mark.parametrize(("limit", "most_passing"), [(0, 20_000), (1_000_000, 1100)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, configure, limit, most_passing
):
    configure(BROADCAST_BYTES, limit)
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS no", "if(id % 3 = 0, NULL, string(id)) AS code"
    )
    keys_df = df.where("id % 20 = 0")
    candidates = collect_rows(
        bloom_prefilter(df, keys_df, ["no", "code"], key_count=1000)
    )
    assert set(collect_rows(keys_df)) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most_passing


def test_find_hot_keys_returns_only_keys_above_threshold(configure, skewed):
    assert not find_hot_keys(skewed, ["key"])
    configure(HOT_KEY_ROWS, 200)
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_rows(
        skewed.where(hot_keys.include(["key"])).select("key").distinct()
    ) == [(None,)]
    assert list(hot_keys.tasks.values()) == [pytest.approx(5, rel=0.2)]


def test_null_safe_join_handles_hash_collisions_on_wide_keys(spark):
    # Spark's hash skips nulls, so all of these keys collide.
    keys = [(1, None, None, None), (None, 1, None, None), (None, None, None, 1)]
    df = make_df(
        spark,
        [(*key, row_id) for row_id, key in enumerate(keys)],
        "a int, b int, c int, d int, no int",
    )
    joined_df = null_safe_join(df, df.withColumnRenamed("no", "other_no"), list("abcd"))
    assert collect_rows(joined_df, "no", "other_no") == [(0, 0), (1, 1), (2, 2)]


def test_null_safe_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="key"):  # Different types hash differently.
        null_safe_join(skewed, make_df(spark, [(1,)], "key int"), ["key"])


def test_range_join_matches_brute_force_join(spark):
    rng, minutes_per_day = random.Random(0), 24 * 60
    timestamps = [
        at(rng.randrange(-40, 40) * minutes_per_day * rng.choice([0.5, 16]))
        for _ in range(150)
    ]
    bounds = [None, *timestamps[:30]]
    intervals = [
        (None, None),
        *((rng.choice(bounds), rng.choice(bounds)) for _ in range(40)),
    ]
    interval_rows = [
        (interval_id, *interval) for interval_id, interval in enumerate(intervals)
    ]
    df = make_df(spark, enumerate(timestamps), "row_no int, moment timestamp")
    joined_df = range_join(
        df,
        "moment",
        make_df(
            spark, interval_rows, "no int, span_start timestamp, span_end timestamp"
        ),
    )
    assert collect_rows(joined_df, "row_no", "no") == sort_rows(
        (row_id, interval_id)
        for row_id, timestamp in enumerate(timestamps)
        for interval_id, (start, end) in enumerate(intervals)
        if (start is None or start <= timestamp) and (end is None or timestamp < end)
    )
