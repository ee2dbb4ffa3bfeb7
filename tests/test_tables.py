from pathlib import Path
from types import SimpleNamespace

import pytest

from skystrata.plans.drills import InducedFailure, crash
from skystrata.runtime.scratch import materialize, scratch_folder
from skystrata.schema import BIGINT, TEXT, TIMESTAMP, build_schema
from skystrata.tables.append import AppendTable, Journal
from skystrata.tables.versioned import TableSet, VersionedTable
from tests.builders import at
from tests.comparing import collect_rows

ID_SCHEMA = build_schema(id=BIGINT)


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(spark.range(5))
    assert (snapshot.count(), table.read().count()) == (2, 5)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path), ID_SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_concurrent_write_conflict_fails_the_later_commit(spark, tmp_path):
    slow_writer = VersionedTable(spark, str(tmp_path))
    fast_writer = VersionedTable(spark, str(tmp_path))
    slow_writer.before_commit = lambda: fast_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        slow_writer.replace(spark.range(5))
    assert slow_writer.read().count() == 1


def test_table_set_commits_atomically(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.build({"kept": lambda: spark.range(1), "dropped": lambda: spark.range(1)})
    with pytest.raises(InducedFailure):
        tables.build({"kept": lambda: spark.range(2), "dropped": crash})
    assert {name: df.count() for name, df in tables.read().items()} == {
        "kept": 1,
        "dropped": 1,
    }
    tables.build({"kept": lambda: spark.range(3)})
    assert {name: df.count() for name, df in tables.read().items()} == {"kept": 3}


def test_append_is_idempotent_per_batch_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2), "first")
    replayed = table.append(spark.range(7), "first")
    table.append(spark.range(1), "second")
    assert replayed.count() == 2
    assert collect_rows(table.read()) == [(0,), (0,), (1,)]


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.before_commit = crash
    with pytest.raises(InducedFailure):
        table.append(spark.range(2))
    assert table.read().count() == 0


def test_reads_before_and_after_append_use_separate_snapshots_in_one_query_plan(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(spark.range(2))
    count_before = table.read().selectExpr("count(*)")
    table.append(spark.range(3))
    assert collect_rows(count_before.union(table.read().selectExpr("count(*)"))) == [
        (2,),
        (5,),
    ]


def test_journal_keeps_first_entry_for_duplicate_name(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), build_schema(moment=TIMESTAMP, note=TEXT))
    assert journal.read().count() == 0
    journal.record([{"moment": at(0.000_01), "note": "two\nlines"}], "entry")
    journal.record([{"moment": at(1), "note": "repeated"}], "entry")
    assert collect_rows(journal.read()) == [(at(0.000_01), "two\nlines")]


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint_dir in Path(scratch_folder(spark)).parents
    assert scratch_folder(spark) != scratch_folder(spark)
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.count() == 3


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
