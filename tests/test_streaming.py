import random
from collections import Counter

import pytest

from skystrata.reports.star import DATE_KEY
from skystrata.runtime.parquet import stream_parquet
from skystrata.schema import MESSAGE_SCHEMA
from skystrata.streaming import flights, resends, traffic
from tests.builders import (
    append_parquet_file,
    at,
    flight,
    flights_of,
    make_lineage,
    make_message,
)
from tests.comparing import collect_rows
from tests.restarts import remove_last_commit

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def follow(spark, tmp_path):
    """Update a streaming view after each batch. Each restart replays the previous batch to simulate crash recovery."""

    def run(update_view, *batches):
        for batch_index, batch in enumerate(batches):
            if batch_index:
                remove_last_commit(tmp_path / "view" / "checkpoint")
            messages = stream_parquet(
                spark, append_parquet_file(tmp_path / "hub", batch), MESSAGE_SCHEMA
            )
            view = update_view(messages, str(tmp_path / "view"))
        return view

    return run


def test_flight_state_is_updated_only_by_strictly_newer_version(follow):
    updates = follow(
        flights.track_flight_states,
        [make_message(4), make_message(5, DEP_DELAY_NEW="50")],
        [
            make_message(5, DEP_DELAY_NEW="50"),
            make_message(3),
            make_message(0, minute=-400 * MINUTES_PER_DAY, OP_CARRIER_FL_NUM=""),
        ],
        [make_message(6, DEP_DELAY_NEW="")],
    )
    actual = collect_rows(
        updates.read(), "flight_num", "eh_offset", "dep_delay_minutes"
    )
    assert actual == [(None, 0, 0), (1, 5, 50), (1, 6, None)]


def test_correction_retracts_previous_values_from_carrier_metrics(follow):
    metrics = follow(
        flights.track_carrier_figures,
        [
            make_message(1),
            make_message(2, OP_CARRIER_FL_NUM="2", DEP_DELAY_NEW="40"),
            make_message(3, OP_UNIQUE_CARRIER=None),
        ],
        [
            make_message(4, CANCELLED="1"),
            make_message(0, OP_CARRIER_FL_NUM="2", DEP_DELAY_NEW="999"),
        ],
    )
    assert collect_rows(metrics.read()) == [
        (None, 3, 14, 1, 0, 1, 0.0),
        ("ZZ", 3, 14, 2, 1, 0, 40.0),
    ]


def test_alert_fires_once_per_message_and_only_above_route_threshold(spark, follow):
    busy_route = [flight(i, dep_delay_minutes=i) for i in range(1, 41)]
    history = flights_of(spark, *busy_route, flight(dest_code="RARE"))
    alerts = follow(
        lambda messages, path: flights.emit_delay_alerts(messages, history, path),
        [
            make_message(0, DEP_DELAY_NEW="38"),
            make_message(1, DEP_DELAY_NEW="39"),
            make_message(2, DEP_DELAY_NEW="99", DEST="RARE"),
        ],
        [
            make_message(1, DEP_DELAY_NEW="39"),
            make_message(3, DEP_DELAY_NEW="60"),
            make_message(4, DEP_DELAY_NEW="60", CANCELLED="1"),
        ],
    )
    assert collect_rows(alerts.read(), "eh_offset", "threshold_minutes") == [
        (1, 38),
        (3, 38),
    ]


def test_late_message_is_counted_in_its_event_time_window(follow):
    metrics = follow(
        traffic.track_hourly_quality,
        [
            make_message(0, minute=0),
            make_message(1, minute=60),
            make_message(2, minute=90 * MINUTES_PER_DAY),
        ],
        [
            make_lineage(3, minute=59.999) | {"payload": None},
            make_message(4, minute=1, ORIGIN=None),
        ],
    )
    counts = collect_rows(
        metrics.read(),
        "window_start",
        "raw_rows",
        "unreadable_rows",
        "quarantined_rows",
    )
    assert counts == [
        (at(0), 3, 1, 2),
        (at(60), 1, 0, 0),
        (at(90 * MINUTES_PER_DAY), 1, 0, 0),
    ]


def test_stateful_stream_leaves_spark_conf_unchanged(spark, follow):
    original_conf = spark.conf.getAll
    follow(traffic.track_hourly_quality, [make_message(0)])
    assert spark.conf.getAll == original_conf


def test_late_message_merges_two_sessions(follow):
    sessions = follow(
        traffic.track_send_sessions,
        [
            make_message(0),
            make_message(60),
            make_message(91, minute=90.001),
            make_message(1, partition=1),
            make_message(99, minute=90 * MINUTES_PER_DAY),
        ],
        [make_message(30), make_message(30)],
    )
    assert collect_rows(sessions.read().drop(*DATE_KEY)) == [
        (0, at(0), at(60), 0, 60, 4),
        (0, at(90.001), at(90.001), 91, 91, 1),
        (0, at(90 * MINUTES_PER_DAY), at(90 * MINUTES_PER_DAY), 99, 99, 1),
        (1, at(1), at(1), 1, 1, 1),
    ]


def test_batch_writes_only_affected_sessions(follow):
    sessions = follow(
        traffic.track_send_sessions,
        [
            make_message(20),
            make_message(40),
            make_message(200),
            make_message(400),
            make_message(20, partition=1),
        ],
        [make_message(10), make_message(400)],
    )
    changed = collect_rows(sessions.read_changes(since=1).drop(*DATE_KEY))
    assert changed == [
        (0, at(10), at(40), 10, 40, 3),
        (0, at(400), at(400), 400, 400, 2),
    ]
    assert sessions.read().count() == 4


def test_sessions_do_not_depend_on_batching(follow):
    minutes = random.Random(0).choices(range(0, 1800, 10), k=90)
    expected = []
    for minute in sorted(minutes):
        if not expected or minute - expected[-1][-1] > 30:
            expected.append([])
        expected[-1].append(minute)
    batches = (
        [make_message(minute) for minute in minutes[start::3]] for start in range(3)
    )
    sessions = follow(traffic.track_send_sessions, *batches).read().drop(*DATE_KEY)
    assert collect_rows(sessions) == [
        (0, at(session[0]), at(session[-1]), session[0], session[-1], len(session))
        for session in expected
    ]


def test_resend_is_matched_regardless_of_arrival_order(follow):
    def make_invalid_message(offset, record_id):
        return make_message(offset, minute=0, _row_num=record_id, ORIGIN=None)

    matches = follow(
        resends.track_resends,
        [
            make_invalid_message(1, "a"),
            make_message(12, minute=MINUTES_PER_DAY, _row_num="b"),
            make_invalid_message(3, "c"),
            make_message(13, minute=50, _row_num="c"),
        ],
        [
            make_message(11, minute=5, _row_num="a"),
            make_invalid_message(2, "b"),
            make_message(23, minute=40, _row_num="c"),
            make_invalid_message(1, "a"),
        ],
        [
            make_invalid_message(4, "d"),
            make_message(14, minute=0, _row_num="d"),
            make_message(24, minute=MINUTES_PER_DAY + 0.001, _row_num="d"),
        ],
        [make_invalid_message(5, None), make_message(15, minute=1, _row_num=None)],
    )
    assert collect_rows(matches.read(), "eh_offset", "resend_offset") == [
        (1, 11),
        (2, 12),
        (3, 23),
        (4, None),
        (5, None),
    ]


def test_very_late_resend_updates_only_the_matching_record(follow):
    invalid_messages = [
        make_message(day, minute=day * MINUTES_PER_DAY, _row_num=day, ORIGIN=None)
        for day in range(5)
    ]
    matches = follow(
        resends.track_resends,
        invalid_messages,
        [
            make_message(9, minute=1, _row_num=0),
            make_message(10, minute=9 * MINUTES_PER_DAY),
        ],
    )
    assert collect_rows(
        matches.read_changes(matches.version().number - 1), "eh_offset", "resend_offset"
    ) == [(0, 9)]


def test_busy_route_estimates_stay_within_sketch_error_bound(follow):
    rng, max_counters = random.Random(0), 20
    rare_dests = [f"R{i}" for i in range(300)]
    batches = [
        rng.choices(rare_dests, k=300) + ["BUSY"] * busy_count + ["STEADY"] * 40
        for busy_count in (0, 10, 200)
    ]
    sketch = follow(
        lambda messages, path: traffic.track_busy_routes(messages, path, max_counters),
        *(
            [
                make_message(0, DEST=None),
                *(make_message(0, DEST=dest) for dest in batch),
            ]
            for batch in batches
        ),
    )
    exact_counts = Counter(dest for batch in batches for dest in batch)
    estimates = collect_rows(
        traffic.get_busy_routes(sketch, min_share=0.04),
        "dest_code",
        "estimated_rows",
        "total_rows",
    )

    assert sketch.read().count() <= max_counters
    assert [(dest, total) for dest, _, total in estimates] == [
        ("BUSY", exact_counts.total()),
        ("STEADY", exact_counts.total()),
    ]
    assert all(
        0 <= exact_counts[dest] - estimate <= total / (max_counters + 1)
        for dest, estimate, total in estimates
    )
