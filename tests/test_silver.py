import pytest

from skystrata.operators.expectations import BRONZE_EXPECTATIONS
from skystrata.plans.repair import build_airport_code_lookup, repair_quarantine
from skystrata.plans.silver import (
    RebuildReport,
    SilverTable,
    backfill,
    merge_stream,
    rebuild,
)
from skystrata.runtime.parquet import stream_parquet
from skystrata.schema import BRONZE_SCHEMA
from skystrata.tables.keyed import MergeReport
from skystrata.tables.versioned import VersionedTable
from tests.builders import (
    append_parquet_file,
    at,
    make_bronze_df,
    bronze_row,
    flight,
    flights_of,
)
from tests.comparing import collect_rows
from tests.restarts import remove_last_commit


@pytest.fixture
def silver(spark, tmp_path):
    return SilverTable(spark, str(tmp_path / "silver"))


def version(flight_num, offset, delay, **overrides):
    return bronze_row(
        offset, OP_CARRIER_FL_NUM=flight_num, DEP_DELAY_NEW=delay, **overrides
    )


def collect_delays(silver):
    return collect_rows(silver.read(), "flight_num", "dep_delay_minutes")


def test_deduplication_prioritizes_event_time_over_partition_offset_and_ingest_time(
    spark, silver
):
    latest = [
        version(1, 0, "1", minute=9),
        version(2, 1, "2", minute=0, partition=1),
        version(3, 3, "3", minute=0),
        version(4, 4, "4") | {"ingest_ts": at(999)},
    ]
    superseded = [
        version(1, 7, "99", minute=8, partition=1),
        version(2, 8, "99", minute=0),
        version(3, 2, "99", minute=0),
        version(4, 4, "99"),
    ]
    silver.merge_events(make_bronze_df(spark, *superseded, *latest, *superseded))
    assert collect_delays(silver) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_merge_matches_keys_after_casting_and_newer_event_replaces_entire_row(
    spark, silver
):
    silver.merge_events(
        make_bronze_df(spark, version("", 0, "30", CRS_DEP_TIME="0800"))
    )
    silver.merge_events(
        make_bronze_df(spark, version("n/a", 1, "", CRS_DEP_TIME="800.0"))
    )
    assert collect_delays(silver) == [(None, None)]


def test_late_and_replayed_batches_do_not_overwrite_newer_data(spark, tmp_path, silver):
    def append_and_merge(*rows):
        source = append_parquet_file(tmp_path / "bronze", rows, BRONZE_SCHEMA)
        merge_stream(
            stream_parquet(spark, source, BRONZE_SCHEMA),
            silver,
            str(tmp_path / "progress"),
        )

    append_and_merge(version(1, 5, "50"), version(2, 6, "60"))
    remove_last_commit(tmp_path / "progress")
    append_and_merge(
        version(1, 1, "10"), version(2, 7, "70"), version(3, 0, "5", minute=-500_000)
    )
    assert collect_delays(silver) == [(1, 50), (2, 70), (3, 5)]


def test_custom_merge_key_persists_when_table_is_reopened(spark, tmp_path):
    SilverTable(spark, str(tmp_path), key=["origin_code"]).merge_events(
        make_bronze_df(spark, version(1, 0, "10"))
    )
    reopened = SilverTable(spark, str(tmp_path))
    reopened.merge_events(make_bronze_df(spark, version(2, 1, "20")))
    assert collect_delays(reopened) == [(2, 20)]


def test_adjacent_backfills_in_reverse_order_match_single_backfill(spark, silver):
    events = make_bronze_df(
        spark,
        version(1, 9, "9"),
        version(2, 10, "10"),
        version(2, 15, "15"),
        version(3, 20, "20"),
    )
    assert backfill(events, silver, at(15), at(20)) == MergeReport(inserted=1)
    assert backfill(events, silver, at(10), at(15)) == MergeReport(kept=1)
    assert backfill(events, silver, at(10), at(20)) == MergeReport(kept=1)
    assert collect_delays(silver) == [(2, 15)]
    with pytest.raises(ValueError, match="after its end"):
        backfill(events, silver, at(20), at(10))


def test_rebuild_overwrites_silver_and_reconciles_row_counts(spark, silver):
    silver.merge_events(make_bronze_df(spark, version(7, 99, "7")))
    rows = [
        version(1, 0, "1"),
        version(1, 1, "2"),
        version(1, 1, "2"),
        version(2, 2, "3", MONTH="M3"),
    ]
    assert rebuild(make_bronze_df(spark, *rows), silver) == RebuildReport(
        read=4, rejected=1, superseded=2, written=1
    )
    assert collect_delays(silver) == [(1, 2)]


def test_repair_imputes_most_frequent_airport_code_and_is_idempotent(
    spark, tmp_path, silver
):
    history = [
        flight(1),
        flight(2),
        flight(3, origin_code="AA"),
        *[flight(4, origin_code="")] * 3,
    ]
    code_lookup = build_airport_code_lookup(flights_of(spark, *history))
    silver.merge_events(make_bronze_df(spark, version(2, 9, "9")))
    events = make_bronze_df(
        spark,
        version(1, 0, "10", ORIGIN=None),
        version(1, 1, "11", ORIGIN=None, DEST=None),
        version(2, 2, "12", DEST=None),
        version(3, 3, "13", DEST=None, DEST_AIRPORT_ID="99"),
        version(4, 4, "14", MONTH=None),
    )
    quarantine = BRONZE_EXPECTATIONS.quarantined(events)
    remaining = VersionedTable(spark, str(tmp_path / "remaining"))

    outcomes = collect_rows(
        repair_quarantine(quarantine, code_lookup, silver, remaining),
        "eh_offset",
        "outcome",
    )
    assert outcomes == list(
        enumerate(
            ["superseded", "merged", "superseded", "unrepairable", "unrepairable"]
        )
    )
    repaired_version = silver.version()
    repair_quarantine(quarantine, code_lookup, silver, remaining)
    assert silver.version() == repaired_version
    assert collect_delays(silver) == [(1, 11), (2, 9)]
    assert collect_rows(remaining.read(), "eh_offset") == [(3,), (4,)]
