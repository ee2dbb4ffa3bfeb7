"""Example-based tests for the monitoring checks."""

from datetime import date

from skystrata.monitoring import (
    capacity,
    completeness,
    drift,
    duplicates,
    health,
    plausibility,
    quality,
    runs,
)
from skystrata.schema import EXPORT_LINE_SCHEMA, TASK_RUN_SCHEMA, TASKS
from skystrata.tables.versioned import VersionedTable
from tests.builders import (
    ABSENT,
    at,
    make_bronze_df,
    bronze_row,
    make_export_lines,
    flight,
    flights_of,
    make_df,
    make_lineage,
    make_message,
    make_messages_df,
)
from tests.comparing import collect_rows

MINUTES_PER_DAY = 24 * 60


def make_run_log(spark, *attempts):
    """Build a run log of one-minute task attempts from (run ID, task, start minute, state) tuples."""
    rows = (
        (
            attempt_id,
            run_id,
            task,
            1,
            "SCHEDULED",
            at(minute),
            at(minute + 1),
            state,
            None,
        )
        for attempt_id, (run_id, task, minute, state) in enumerate(attempts)
    )
    return make_df(spark, rows, TASK_RUN_SCHEMA)


def test_health_check_reports_failed_checks_for_latest_day(spark, tmp_path):
    successful_run = [
        (1, task, 60 + step, "SUCCESS") for step, task in enumerate(TASKS)
    ]
    failed_run = [
        (2, TASKS[0], MINUTES_PER_DAY, "SUCCESS"),
        (2, TASKS[1], MINUTES_PER_DAY + 1, "SUCCESS"),
        (2, TASKS[2], MINUTES_PER_DAY + 2, "FAILED"),
    ]
    events_df = make_bronze_df(
        spark,
        bronze_row(0),
        *(bronze_row(MINUTES_PER_DAY + step, DEST=None) for step in range(3)),
    )
    report_table = VersionedTable(spark, str(tmp_path))

    assert health.run_health_check(
        events_df, make_run_log(spark, *successful_run), report_table
    ).healthy
    status = health.run_health_check(
        events_df, make_run_log(spark, *successful_run, *failed_run), report_table
    )
    assert status == health.HealthStatus(
        date(2025, 11, 2), ["run_ok", "quarantine_ok", "order_ok"]
    )
    assert not health.run_health_check(
        events_df, make_run_log(spark), report_table
    ).healthy


def test_incident_spans_first_failure_to_next_success(spark):
    states = ["SUCCESS", "FAILED", "SKIPPED", "CANCELED", "SUCCESS", "FAILED"]
    run_log_df = make_run_log(
        spark,
        *(
            (run_id, TASKS[0], 10 * run_id, state)
            for run_id, state in enumerate(states)
        ),
    )
    events_df = make_bronze_df(spark, *map(bronze_row, [9, 10, 10, 40, 41, 9999]))
    incidents_df = runs.workflow_incidents(run_log_df, events_df)
    actual = collect_rows(
        incidents_df, "started_at", "recovered_at", "failed_attempts", "messages_held"
    )
    assert actual == [(at(10), at(41), 2, 2), (at(50), None, 1, 1)]


def test_detects_offset_gaps_within_and_between_bitsets(spark):
    offsets = [-3, -1, 0, 62, 63, 64, 127, 129, *range(192, 256), 2**40]
    messages_df = make_messages_df(
        spark,
        *(make_lineage(offset, minute=0) for offset in offsets),
        make_lineage(5, partition=1),
    )
    gaps_df = completeness.offset_gaps(
        messages_df.where("eh_offset <= 63"), messages_df.where("eh_offset >= 63")
    )
    actual = collect_rows(gaps_df, "first_missing", "last_missing")
    assert actual == [
        (-2, -2),
        (1, 61),
        (65, 126),
        (128, 128),
        (130, 191),
        (256, 2**40 - 1),
    ]


def test_each_applicable_reason_code_is_reported_once_per_message(spark):
    invalid_message = make_message(
        0, ORIGIN=ABSENT, origin="AAA", DEST="", DISTANCE="308 mi"
    )
    # The truncated payload is synthetic test data.
    messages_df = make_messages_df(
        spark,
        invalid_message,
        invalid_message,
        make_message(1),
        make_lineage(2) | {"payload": '{"YEAR": 20'},
    )
    assert collect_rows(
        drift.reason_codes(messages_df), "eh_offset", "reason_code", "field_name"
    ) == [
        (0, "contract_drift", "origin"),
        (0, "missing_required_field", "ORIGIN"),
        (0, "type_mismatch", "DISTANCE"),
        (2, "parse_failure", None),
    ]


def test_rename_detection_excludes_co_occurring_fields(spark):
    messages_df = make_messages_df(
        spark,
        make_message(0, AGE=1),
        make_message(MINUTES_PER_DAY, AGE=1, DISTANCE=ABSENT, MILES="400"),
    )
    assert collect_rows(drift.missing_fields(messages_df)) == [
        (date(2025, 11, 2), "DISTANCE", 1, 1, True, "MILES")
    ]


def test_version_history_records_reverted_values_and_ignores_duplicates(spark):
    delays = ["5", "5.00", "", "n/a", "5"]
    events_df = make_bronze_df(
        spark,
        *(
            bronze_row(offset, DEP_DELAY_NEW=delay)
            for offset, delay in enumerate(delays)
        ),
    )
    history_df = duplicates.flight_version_history(events_df)
    versions = collect_rows(
        history_df, "version_no", "dep_delay_minutes", "valid_from", "valid_to"
    )
    assert versions == [
        (1, 5, at(0), at(2)),
        (2, None, at(2), at(4)),
        (3, 5, at(4), None),
    ]


def test_duplicate_files_require_same_header_and_record_multiset(spark):
    files = [
        ["H", "a", "a", "b"],
        ["H", "b", "", "a", "a"],
        ["H", "a", "b", "b"],
        ["h", "a", "a", "b"],
        ["a", "H"],
    ]
    rows = [
        row
        for file_id, lines in enumerate(files)
        for row in make_export_lines(file_id, *lines)
    ]
    assert collect_rows(
        duplicates.detect_resent_files(make_df(spark, rows, EXPORT_LINE_SCHEMA))
    ) == [
        (0, 3, 0, None),
        (1, 3, 3, 0),
        (2, 3, 3, None),
        (3, 3, 3, None),
        (4, 1, 0, None),
    ]


def test_capacity_is_sized_by_peak_messages_per_second(spark):
    burst = [make_message(offset, minute=0.001 * offset) for offset in range(5)]
    peaks_df = capacity.hub_capacity_peaks(
        make_messages_df(spark, *burst, *burst, make_message(9)), unit_messages=2
    )
    assert collect_rows(
        peaks_df, "messages", "peak_messages_per_second", "capacity_units"
    ) == [(6, 5, 3)]


def test_late_data_restates_only_affected_metrics(spark):
    existing_rows = [
        flight(month_num=month, dep_delay_minutes=10, **make_lineage(5))
        for month in (1, 2, 3, 4)
    ]
    correction = bronze_row(500, MONTH=1, DEP_DELAY_NEW=30)
    new_flight = bronze_row(501, MONTH=2, OP_CARRIER_FL_NUM=2, DEP_DELAY_NEW=20)
    stale_version = bronze_row(1, MONTH=3, DEP_DELAY_NEW=99) | {"ingest_ts": at(600)}
    ingested_after_cutoff = bronze_row(399, MONTH=5)
    events_df = make_bronze_df(
        spark, correction, new_flight, stale_version, ingested_after_cutoff
    )
    silver_df = flights_of(
        spark, *existing_rows, flight(month_num=5, **make_lineage(399))
    )
    assert collect_rows(
        completeness.late_data_restatement(events_df, silver_df, at(400)).drop(
            "carrier_code"
        )
    ) == [
        (1, 1, 1, 1, 10, 30),
        (2, 1, 2, 0, 10, 15),
        (3, 1, 1, 0, 10, 10),
        (4, 1, 1, 0, 10, 10),
        (5, 0, 1, 0, None, 0),
    ]


def test_each_invalid_value_fails_only_its_matching_rule(spark):
    violations = {
        "real_date": {"day_of_month": 32},
        "weekday_matches_date": {"day_of_week": 9},
        "well_formed_airports": {"origin_code": "aaa "},
        "flown_or_cancelled": {"cancelled": None},
        "delay_known_if_flown": {"dep_delay_minutes": None},
        "no_delay_if_cancelled": {"cancelled": 1},
        "delay_within_a_day": {"dep_delay_minutes": 1440},
        "causes_add_up": {"arr_delay_minutes": 20, "nas_delay_minutes": 19},
    }
    rows = [
        flight(**overrides)
        for count, overrides in enumerate(violations.values(), 1)
        for _ in range(count)
    ]
    audit_df = quality.silver_value_audit(flights_of(spark, flight(), *rows), 2025)
    assert dict(collect_rows(audit_df, "rule_name", "failed")) == {
        rule: count for count, rule in enumerate(violations, 1)
    }


def test_retention_risk_uses_earliest_ingest_time(spark):
    ingest_lags = [(0, 12), (0, 99), (1, 13), (2, 24), (3, 25)]
    rows = (
        bronze_row(offset, minute=0) | {"ingest_ts": at(60 * hours)}
        for offset, hours in ingest_lags
    )
    assert collect_rows(capacity.hub_retention_risk(make_bronze_df(spark, *rows))) == [
        (date(2025, 11, 1), 4, 25 * 3600, 2, 1)
    ]


def test_compute_time_is_split_into_failed_idle_and_productive(spark):
    productive_run, idle_run = (
        [
            (run_id, task, 60 * run_id + step, "SUCCESS")
            for step, task in enumerate(TASKS)
        ]
        for run_id in (1, 2)
    )
    run_log_df = make_run_log(
        spark,
        *productive_run,
        *idle_run,
        (3, TASKS[0], 180, "FAILED"),
        (3, TASKS[1], 181, "SKIPPED"),
    )
    costs_df = capacity.workflow_compute_costs(
        run_log_df,
        make_bronze_df(spark, bronze_row(0, minute=0.5), bronze_row(1, minute=0.5)),
    )
    assert collect_rows(costs_df) == [(date(2025, 11, 1), 7, 420, 60, 180, 2, 210_000)]


def test_gold_latency_ends_at_first_refresh_after_first_post_ingest_merge(spark):
    merges = [
        (1, TASKS[1], 59, "SUCCESS"),
        (2, TASKS[1], 70, "FAILED"),
        (3, TASKS[1], 80, "SUCCESS"),
    ]
    refreshes = [
        (1, TASKS[2], 65, "SUCCESS"),
        (3, TASKS[2], 80.5, "SUCCESS"),
        (4, TASKS[2], 99, "SUCCESS"),
    ]
    events_df = make_bronze_df(
        spark, bronze_row(0), bronze_row(10), bronze_row(11, DEST=None), bronze_row(30)
    )
    latency_df = runs.event_to_gold_latency(
        make_run_log(spark, *merges, *refreshes), events_df
    )
    assert collect_rows(latency_df) == [(date(2025, 11, 1), 3, 1, 95 * 60, 100 * 60)]


def test_row_count_growth_is_compared_with_median_of_prior_days(spark):
    volumes = [4, 6, 2, 11]
    run_log_df = make_run_log(
        spark,
        *(
            (day, TASKS[step], day * MINUTES_PER_DAY + 61 + step, "SUCCESS")
            for day in range(4)
            for step in (0, 1)
        ),
    )
    rows = [
        bronze_row(
            0, minute=day * MINUTES_PER_DAY, DAY_OF_MONTH=day, OP_CARRIER_FL_NUM=i // 2
        )
        for day, volume in enumerate(volumes)
        for i in range(volume)
    ]
    report_df = plausibility.check_counts_after_runs(
        run_log_df, make_bronze_df(spark, *rows), flights_of(spark, flight())
    ).cache()
    assert collect_rows(
        report_df.where("layer_name = 'bronze'"),
        "row_count",
        "rows_added",
        "usual_added",
        "verdict",
    ) == [
        (4, 4, None, "no_history"),
        (10, 6, 4, "plausible"),
        (12, 2, 5, "too_few"),
        (23, 11, 4, "too_many"),
    ]
    assert collect_rows(report_df.where("layer_name = 'silver'"), "row_count") == [
        (3,),
        (6,),
        (7,),
        (13,),
    ]
    assert (
        collect_rows(report_df.where("layer_name = 'gold'"), "verdict")
        == [("empty",)] * 4
    )
