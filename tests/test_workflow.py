import time
from datetime import timedelta

import pytest

from skystrata.operators.expectations import PROPOSED_EXPECTATIONS
from skystrata.plans.drills import InducedFailure, crash
from skystrata.plans.lakehouse import Lakehouse, RefreshError
from skystrata.plans.tightening import enforce_new_expectations
from skystrata.plans.workflow import Workflow
from skystrata.reports.star import FACT_TABLE
from skystrata.runtime.parquet import stream_parquet
from skystrata.runtime.session import run_concurrently, time_limit
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import MESSAGE_SCHEMA
from skystrata.sources.hub import FolderHub
from tests.builders import append_parquet_file, at, make_message, make_messages_df
from tests.comparing import collect_rows


def collect_attempts(workflow):
    task_runs = workflow.task_runs.read().orderBy("task_run_id").collect()
    return [(row.task_name, row.attempt, row.result_state) for row in task_runs]


def run_long_job(spark):
    spark.range(10**15).selectExpr("max(xxhash64(id))").collect()


def test_task_failure_alerts_immediately_retries_once_and_skips_downstream_tasks(
    spark, tmp_path
):
    workflow = Workflow(spark, str(tmp_path))
    alert_counts_at_start = []

    def failing_task():
        alert_counts_at_start.append(workflow.alerts.read().count())
        crash()

    states = workflow.run(
        {"first": lambda: None, "second": failing_task, "third": crash}
    )
    assert states == {"first": "SUCCESS", "second": "FAILED", "third": "SKIPPED"}
    assert collect_attempts(workflow) == [
        ("first", 1, "SUCCESS"),
        ("second", 1, "FAILED"),
        ("second", 2, "FAILED"),
        ("third", 1, "SKIPPED"),
    ]
    assert alert_counts_at_start == [0, 1]
    assert collect_rows(workflow.alerts.read(), "task_name") == [("second",)]


@pytest.mark.parametrize("started_by", ["the task", "a helper thread", "a stream"])
def test_time_limit_cancels_spark_jobs(spark, tmp_path, started_by):
    messages = stream_parquet(
        spark, append_parquet_file(tmp_path / "hub", [make_message(0)]), MESSAGE_SCHEMA
    )
    tasks = {
        "the task": lambda: run_long_job(spark),
        "a helper thread": lambda: run_concurrently(spark, lambda: run_long_job(spark)),
        "a stream": lambda: process_available_batches(
            messages, str(tmp_path / "progress"), lambda *_: run_long_job(spark)
        ),
    }
    start_time = time.monotonic()
    with pytest.raises(TimeoutError), time_limit(spark, 1.5):
        tasks[started_by]()
    assert time.monotonic() - start_time < 30
    assert not spark.streams.active
    assert spark.range(3).count() == 3


def test_refresh_without_new_messages_is_noop(spark, tmp_path):
    hub = FolderHub(spark, str(tmp_path / "hub"))
    lakehouse = Lakehouse(spark, str(tmp_path))
    hub.deliver(
        make_messages_df(
            spark,
            make_message(0),
            make_message(1, DEP_DELAY_NEW="20"),
            make_message(2, DEST=None),
        )
    )
    lakehouse.refresh(hub.stream)
    versions = lakehouse.silver.version(), lakehouse.gold.version()
    lakehouse.refresh(hub.stream)

    assert (lakehouse.silver.version(), lakehouse.gold.version()) == versions
    validation = lakehouse.validate()
    assert validation.problems == []
    assert dict(collect_rows(validation.counts, "table_name", "row_count")) == {
        "bronze_raw": 3,
        "bronze_valid": 2,
        "quarantine": 1,
        "silver": 1,
        "fact_flights": 1,
        "dim_carrier": 1,
        "dim_airport": 2,
        "dim_date": 1,
    }

    lakehouse.silver.merge_messages(
        make_messages_df(spark, make_message(3, OP_CARRIER_FL_NUM="2"))
    )
    assert lakehouse.validate(max_age=timedelta(0)).problems == [
        "the fact and Silver differ in size",
        "Gold is older than Silver",
        "nothing was ingested within 0:00:00",
    ]


def test_unreachable_hub_fails_fast_and_skips_downstream_tasks(spark, tmp_path):
    lakehouse = Lakehouse(spark, str(tmp_path))
    with pytest.raises(RefreshError, match="bronze_ingest failed.*cannot be reached"):
        lakehouse.refresh(FolderHub(spark, str(tmp_path / "nowhere")).stream)
    assert [state for *_, state in collect_attempts(lakehouse.workflow)] == [
        "FAILED",
        "FAILED",
        "SKIPPED",
        "SKIPPED",
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["workflow"]


def test_validation_flags_volume_drop_but_not_failed_compaction(spark, tmp_path):
    hub = FolderHub(spark, str(tmp_path / "hub"))
    lakehouse = Lakehouse(spark, str(tmp_path))

    def ingest_and_validate(day, flight_nums):
        hub.deliver(
            make_messages_df(
                spark,
                *(
                    make_message(flight_num, OP_CARRIER_FL_NUM=flight_num)
                    for flight_num in flight_nums
                ),
            )
        )
        lakehouse.refresh(hub.stream)
        return lakehouse.validate(now=at(day * 24 * 60)).problems

    assert ingest_and_validate(0, range(500)) == []
    failing_silver = Lakehouse(spark, str(tmp_path)).silver
    failing_silver.before_commit = crash
    with pytest.raises(InducedFailure):
        failing_silver.compact()
    assert ingest_and_validate(1, range(500, 600)) == []
    expected = [
        f"{layer} grew by 1 rows, not by 50 to 200"
        for layer in ("bronze", "gold", "silver")
    ]
    assert sorted(ingest_and_validate(2, [600])) == expected


def test_enforcing_new_expectations_quarantines_loaded_rows_idempotently(
    spark, tmp_path
):
    hub = FolderHub(spark, str(tmp_path / "hub"))
    lakehouse = Lakehouse(spark, str(tmp_path))
    flight_days = [
        (1, None),
        (1, ""),
        (2, ""),
        (2, None),
        (3, None),
        (3, None),
        (4, "14"),
    ]
    rows = (
        make_message(offset, OP_CARRIER_FL_NUM=flight_num, DAY_OF_MONTH=day)
        for offset, (flight_num, day) in enumerate(flight_days)
    )
    hub.deliver(make_messages_df(spark, *rows))
    lakehouse.refresh(hub.stream)

    def enforce_expectations():
        outcomes = enforce_new_expectations(
            PROPOSED_EXPECTATIONS, lakehouse.router, lakehouse.silver, lakehouse.gold
        )
        return collect_rows(outcomes, "flight_num", "withdrawn_events", "outcome")

    assert enforce_expectations() == [
        (1, 1, "kept"),
        (2, 1, "reverted"),
        (3, 2, "removed"),
    ]
    versions = lakehouse.silver.version(), lakehouse.gold.version()
    assert (
        enforce_expectations() == []
        and (lakehouse.silver.version(), lakehouse.gold.version()) == versions
    )
    tables = lakehouse.tables()
    assert (
        collect_rows(tables["silver"], "eh_offset")
        == collect_rows(tables["bronze_valid"], "eh_offset")
        == [(1,), (2,), (6,)]
    )
    assert collect_rows(tables["quarantine"], "eh_offset") == [(0,), (3,), (4,), (5,)]
    assert (tables["bronze_raw"].count(), tables[FACT_TABLE].count()) == (7, 3)
