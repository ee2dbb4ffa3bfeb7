from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skystrata.plans import bronze, drills
from skystrata.plans.drills import crash
from skystrata.runtime.parquet import stream_parquet
from skystrata.runtime.settings import BATCH_BYTES_PER_CORE
from skystrata.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA, raw_bronze_schema
from skystrata.tables.append import AppendTable
from tests.builders import (
    append_parquet_file,
    make_bronze_df,
    bronze_row,
    make_lineage,
    make_message,
)
from tests.comparing import collect_rows
from tests.restarts import remove_last_commit


def test_ingests_each_delivery_exactly_once_across_reruns_and_restarts(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "bronze"), raw_bronze_schema())

    def ingest():
        bronze.ingest(
            stream_parquet(spark, str(tmp_path / "hub"), MESSAGE_SCHEMA),
            table,
            str(tmp_path / "progress"),
        )

    # The malformed payload is synthetic test data.
    append_parquet_file(
        tmp_path / "hub",
        [
            make_message(0),
            make_message(0),
            make_lineage(1) | {"payload": '{"MONTH": "3'},
        ],
    )
    ingest()
    ingest()
    remove_last_commit(tmp_path / "progress")
    append_parquet_file(tmp_path / "hub", [make_message(2, YEAR=2025)])
    ingest()

    ingested_df = table.read().selectExpr(
        "eh_offset", "readable", "month_num", "contains(payload, 'YEAR')"
    )
    assert collect_rows(ingested_df) == [(0, True, "3", False)] * 2 + [
        (1, False, None, False),
        (2, True, "3", True),
    ]
    assert table.read().where("ingest_ts IS NULL").isEmpty()


def test_backlog_is_batched_so_failure_preserves_earlier_commits(
    spark, configure, tmp_path
):
    configure(BATCH_BYTES_PER_CORE, 1)
    table = AppendTable(spark, str(tmp_path / "bronze"), raw_bronze_schema())
    table.before_commit = lambda: crash() if table.read().count() == 2 else None
    for offset in range(3):
        source_path = append_parquet_file(tmp_path / "hub", [make_message(offset)])
    with pytest.raises(StreamingQueryException):
        bronze.ingest(
            stream_parquet(spark, source_path, MESSAGE_SCHEMA),
            table,
            str(tmp_path / "progress"),
        )
    assert table.read().count() == 2


def test_interrupted_resume_preserves_starting_offsets(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    table.start_from(
        append_parquet_file(tmp_path / "existing", [bronze_row(5)], BRONZE_SCHEMA)
    )

    def resume():
        open_stream = partial(
            stream_parquet, spark, str(tmp_path / "hub"), MESSAGE_SCHEMA
        )
        bronze.resume_ingestion(open_stream, table, str(tmp_path / "progress"))

    with pytest.raises(FileNotFoundError):
        resume()
    assert not (tmp_path / "progress").exists()

    append_parquet_file(
        tmp_path / "hub",
        [
            make_message(4),
            make_message(5),
            make_message(9),
            make_message(1, partition=1),
        ],
    )
    resume()
    append_parquet_file(tmp_path / "hub", [make_message(7)])
    table.before_commit = crash
    with pytest.raises(StreamingQueryException):
        resume()
    assert table.read().count() == 3
    table.before_commit = lambda: None
    resume()
    assert collect_rows(table.read_with_origin(), "eh_offset", "appended") == [
        (1, True),
        (5, False),
        (7, True),
        (9, True),
    ]


def test_outage_drill_raises_if_fault_injection_has_no_effect(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drills, "crash", lambda: None)
    existing_path = append_parquet_file(
        tmp_path / "existing", [bronze_row(5)], BRONZE_SCHEMA
    )
    open_stream = partial(
        stream_parquet,
        spark,
        append_parquet_file(tmp_path / "hub", [make_message(6)]),
        MESSAGE_SCHEMA,
    )
    with pytest.raises(drills.DrillError, match="Bronze changed"):
        drills.run_source_outage_drill(
            spark, existing_path, open_stream, str(tmp_path / "drill")
        )


def test_routing_recovers_from_partial_write(spark, tmp_path):
    rows = [
        bronze_row(0),
        bronze_row(1, ORIGIN=""),
        bronze_row(2, MONTH=None, DEST=None),
    ]
    source_path = append_parquet_file(tmp_path / "raw", rows, BRONZE_SCHEMA)

    def route(router):
        router.route_stream(
            stream_parquet(spark, source_path, BRONZE_SCHEMA),
            str(tmp_path / "progress"),
        )

    failing_router, router = (
        bronze.QuarantineRouter(spark, str(tmp_path / "routed"), BRONZE_SCHEMA)
        for _ in range(2)
    )
    failing_router.quarantine.before_commit = crash
    with pytest.raises(StreamingQueryException):
        route(failing_router)
    route(router)

    routed_df = router.read().selectExpr(
        "eh_offset", "routed_to", "quarantine_reason", "quarantine_ts IS NOT NULL"
    )
    assert collect_rows(routed_df) == [
        (0, "valid", None, False),
        (1, "valid", None, False),
        (
            2,
            "quarantine",
            "Failed bronze validation: null MONTH, ORIGIN, or DEST",
            True,
        ),
    ]
    assert collect_rows(router.metrics.read(), "rule_name", "passed", "failed") == [
        ("all_rules", 2, 1),
        ("dest_not_null", 2, 1),
        ("month_not_null", 2, 1),
        ("origin_not_null", 3, 0),
    ]


def test_routing_raises_on_row_count_mismatch(spark, tmp_path):
    router = bronze.QuarantineRouter(spark, str(tmp_path), BRONZE_SCHEMA)
    router.valid.append(make_bronze_df(spark), "batch")
    with pytest.raises(bronze.ReconciliationError):
        router.route_batch(make_bronze_df(spark, bronze_row(0)), "batch")
