import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from skystrata.operators.joins import null_safe_join
from skystrata.plans.drills import InducedFailure, crash
from skystrata.runtime.settings import BROADCAST_BYTES
from skystrata.schema import BIGINT, INT, TEXT, build_schema
from skystrata.tables.keyed import KeyedTable, MergeReport, refresh_aggregate
from tests.builders import append_parquet_file, make_df
from tests.comparing import sort_rows, get_query_plan, collect_rows

SCHEMA = build_schema(day=INT, code=TEXT, stamp=INT, value=INT)
KEY_COLUMNS = ["day", "code"]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), KEY_COLUMNS, SCHEMA)


def merge(table, *rows, **options):
    return table.merge(make_df(table.spark, rows, SCHEMA), ["stamp"], **options)


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_random_merges_and_compactions_match_reference_dict(
    configure, table, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rng, expected = random.Random(1), {}
    for batch_id in range(6):
        days = [None, batch_id, batch_id + 1, 0, 1000]
        rows = [
            (
                rng.choice(days),
                rng.choice(["a", "A", "", None]),
                rng.randrange(6),
                batch_id,
            )
            for _ in range(15)
        ]
        outcomes = dict.fromkeys(expected, "untouched")
        for key, row in {
            row[:2]: row for row in sorted(rows, key=lambda row: row[2])
        }.items():
            outcomes[key] = (
                "inserted"
                if key not in expected
                else "updated" if row[2] > expected[key][2] else "kept"
            )
            if outcomes[key] != "kept":
                expected[key] = row

        report = merge(table, *rows)
        counts = Counter(outcomes.values())
        assert report == MergeReport(
            counts["inserted"], counts["updated"], counts["kept"]
        )
        assert collect_rows(table.read_outcomes(report)) == sort_rows(
            (*row, outcomes[key]) for key, row in expected.items()
        )
        if batch_id % 3 == 2:
            table.compact()
            assert not table.version().superseded
    assert collect_rows(table.read()) == sort_rows(expected.values())


def test_replayed_batch_creates_no_commit(table):
    merge(table, (1, "a", 5, 10))
    initial_version = table.version()
    assert merge(table, (1, "a", 5, 99), (1, "a", 4, 99)) == MergeReport(kept=1)
    assert merge(table) == MergeReport()
    assert table.version() == initial_version


def test_ties_replace_updates_tied_rows_and_ignores_older_rows(table):
    merge(table, (1, "a", 5, 10), (1, "b", 5, 10))
    assert merge(
        table, (1, "a", 5, None), (1, "b", 4, 20), ties_replace=True
    ) == MergeReport(updated=1, kept=1)
    assert collect_rows(table.read()) == [(1, "a", 5, None), (1, "b", 5, 10)]


def test_merge_writes_batch_without_rewriting_table(spark, tmp_path, table):
    table.start_from(
        append_parquet_file(
            tmp_path / "snapshot", [(day, "a", 1, 0) for day in range(1000)], SCHEMA
        )
    )
    merge(table, (3, "a", 2, 7), (2000, "a", 1, 7))
    version = table.version()
    assert (
        spark.read.parquet(
            *(f"{table.path}/{segment.folder}" for segment in version.batches)
        ).count()
        == 2
    )
    assert (
        spark.read.parquet(
            *(f"{table.path}/{segment.folder}" for segment in version.superseded)
        ).count()
        == 1
    )
    assert collect_rows(table.read().selectExpr("count(*)", "sum(value)")) == [
        (1001, 14)
    ]
    assert "hashpartitioning" not in get_query_plan(table.read())


def test_merge_prefilters_table_when_batch_exceeds_broadcast_limit(
    configure, monkeypatch, tmp_path, table
):
    configure(BROADCAST_BYTES, 5000)
    existing_rows = [
        (day, str(code), 1, 0) for day in (None, 1) for code in range(5000)
    ]
    table.start_from(append_parquet_file(tmp_path / "snapshot", existing_rows, SCHEMA))
    join_input_counts = []

    def spy_join(left_df, right_df, *args):
        join_input_counts.extend([left_df.count(), right_df.count()])
        return null_safe_join(left_df, right_df, *args)

    monkeypatch.setattr("skystrata.tables.keyed.null_safe_join", spy_join)
    batch = [
        (day, str(code), code % 2 * 2, 1)
        for day in (None, 1)
        for code in range(4980, 5080)
    ]
    assert merge(table, *batch) == MergeReport(inserted=160, updated=20, kept=20)
    assert max(join_input_counts) == len(batch)
    assert collect_rows(table.read().selectExpr("count(*)", "sum(value)")) == [
        (10_160, 180)
    ]


def test_merge_prunes_partitions_between_batch_keys(tmp_path, table):
    merge(table, *((day, "a", 1, 0) for day in range(1, 11)))
    for file in tmp_path.glob("table/*/*=[2-9]/*.parquet"):
        file.write_bytes(b"deliberately corrupted for the test")
    assert merge(
        table, (1, "a", 2, 7), (10, "a", 0, 7), (10, "b", 1, 7)
    ) == MergeReport(1, 1, 1)


def test_read_shuffles_only_partition_with_many_superseded_keys(configure, table):
    configure(BROADCAST_BYTES, 1000)
    for stamp in (1, 2):
        merge(
            table,
            (1, "a", stamp, 0),
            (2, "a", stamp, 0),
            *((3, str(code), stamp, 0) for code in range(100)),
        )
    assert collect_rows(table.read().groupBy("stamp").count()) == [(2, 102)]
    broadcast_branch, shuffled_branch = get_query_plan(table.read()).split(
        ") BroadcastHashJoin"
    )
    assert (
        "hashpartitioning" not in broadcast_branch
        and "=3" not in broadcast_branch.replace("plan_id=3", "")
    )
    assert (
        "hashpartitioning" in shuffled_branch and "table_part=1" not in shuffled_branch
    )


def test_compaction_commits_per_partition_and_is_idempotent(tmp_path, table):
    table.start_from(
        append_parquet_file(
            tmp_path / "snapshot", [(day, "a", 1, 0) for day in (1, 2, 3)], SCHEMA
        )
    )
    merge(table, (1, "a", 2, 7), (2, "a", 2, 7))
    merge(table, (1, "b", 1, 7), (2, "a", 0, 9))
    expected = collect_rows(table.read())
    commit_hooks = iter([lambda: None, crash])
    assert table.footprint() == (5, 3)

    table.before_commit = lambda: next(commit_hooks)()
    with pytest.raises(InducedFailure):
        table.compact()
    assert len(table.version().folded) == 1 and collect_rows(table.read()) == expected
    table.before_commit = lambda: None
    table.compact()
    compacted_version = table.version()
    assert table.footprint() == (3, 0) and collect_rows(table.read()) == expected
    table.compact()
    assert merge(table, (1, "a", 2, 7)) == MergeReport(kept=1)
    assert table.version() == compacted_version and compacted_version.changed_in == 3


@pytest.mark.parametrize(("rows_per_sort", "files"), [(90, 1), (45, 2), (5, 3)])
def test_compaction_splits_large_partition_without_increasing_file_count(
    table, rows_per_sort, files
):
    rows = [(1, f"{code:02d}", 1, 0) for code in range(90)]
    for start in range(3):
        merge(table, *rows[start::3])
    assert table.footprint() == (3, 0)
    table.compact(rows_per_sort=rows_per_sort)
    assert table.footprint() == (files, 0) and collect_rows(table.read()) == rows
    key_ranges_df = (
        table.read()
        .groupBy(input_file_name())
        .agg(F.min("code").alias("low"), F.max("code").alias("high"))
    )
    rows_per_file = len(rows) // files
    assert collect_rows(key_ranges_df, "low", "high") == [
        (f"{low:02d}", f"{low + rows_per_file - 1:02d}")
        for low in range(0, 90, rows_per_file)
    ]


def test_upsert_can_delete_keys_in_same_commit(spark, table):
    merge(table, (1, "a", 5, 10), (1, "b", 5, 10), (2, "a", 5, 10))
    rows = [(1, "a", 1, 20), (1, "b", None, None), (3, "never stored", None, None)]
    table.upsert(make_df(spark, rows, SCHEMA), removed="stamp IS NULL")
    assert collect_rows(table.read()) == [(1, "a", 1, 20), (2, "a", 5, 10)]
    assert merge(table, (1, "b", 0, 30)) == MergeReport(inserted=1)


def test_failed_merge_leaves_table_unchanged(table):
    merge(table, (1, "a", 1, 10))
    table.before_commit = crash
    with pytest.raises(InducedFailure):
        merge(table, (1, "a", 2, 20), (2, "a", 2, 20))
    assert collect_rows(table.read()) == [(1, "a", 1, 10)]


def test_changes_remain_readable_after_compaction(table):
    merge(table, (1, "a", 1, 10), (2, "a", 1, 10), (3, "a", 1, 10))
    since_version = table.version().number
    merge(table, (1, "a", 2, 20), (2, "a", 0, 20), (4, "a", 1, 20))
    merge(table, (1, "a", 3, 30))
    expected_changes = [(1, "a", 3, 30), (4, "a", 1, 20)]
    assert collect_rows(table.read_changes(since_version)) == expected_changes
    table.compact()
    assert collect_rows(table.read_changes(since_version)) == expected_changes


def test_table_is_readable_after_directory_move(spark, tmp_path, table):
    merge(table, (1, "a", 1, 10))
    merge(table, (1, "a", 2, 20))
    new_path = (tmp_path / "table").rename(tmp_path / "elsewhere")
    assert collect_rows(
        KeyedTable(spark, str(new_path), KEY_COLUMNS, SCHEMA).read()
    ) == [(1, "a", 2, 20)]


def test_read_rejects_mismatched_key_columns(spark, table):
    merge(table, (1, "a", 1, 10))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, table.path, ["day"], SCHEMA).read()


def test_refresh_aggregate_rewrites_only_changed_groups(spark, tmp_path, table):
    totals_table = KeyedTable(
        spark, str(tmp_path / "totals"), ["day"], build_schema(day=INT, total=BIGINT)
    )

    def refresh_and_collect():
        refresh_aggregate(
            totals_table,
            table,
            lambda df: df.groupBy("day").agg(F.sum("value").alias("total")),
        )
        return collect_rows(totals_table.read(written_in=INT))

    merge(table, (None, "a", 1, 1), (1, "a", 1, 10), (1, "b", 1, 10), (2, "a", 1, 100))
    assert refresh_and_collect() == [(None, 1, 1), (1, 20, 1), (2, 100, 1)]
    merge(table, (1, "a", 2, 5), (2, "a", 0, 0))
    merge(table, (None, "b", 1, 1))
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == [(None, 2, 2), (1, 15, 2), (2, 100, 1)]
    )
    table.rebuild(make_df(spark, [(7, "a", 1, 7)], SCHEMA))
    assert refresh_and_collect() == [(7, 7, 3)]
