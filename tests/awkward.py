"""Small test datasets dense in edge cases: nulls, ties, duplicates, late-arriving rows and malformed payloads.

All data is synthetic, including the deliberately corrupted text. Columns have very low cardinality, so keys
collide and measures tie far more often than in real traffic.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from skystrata.schema import BUSINESS_KEY, DELAY_CAUSES, SOURCE_FIELDS, TASKS
from skystrata.sources import datasets
from tests.builders import (
    ABSENT,
    append_parquet_file,
    bronze_row,
    make_event,
    make_export_lines,
    flight,
)

_AIRPORTS = ["AAA", "AAA", "AAA", "BBB", "BBB", "CCC", "aaa", ""]
_CARRIERS = ["ZZ", "ZZ", "YY", "", None]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "heartbeat",
    "[1, 2]",
    "null",
    '{"MONTH": "3", "ORIGIN": "AA',
    '{"MONTH": "3"} trailing',
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the five tables, splitting each streaming source into multiple files with out-of-order events."""
    rng = random.Random(seed)
    tables = {
        datasets.SILVER_FLIGHTS: (_generate_flights(rng), 1),
        datasets.BRONZE_EVENTS: (_generate_bronze_rows(rng), 2),
        datasets.HUB_MESSAGES: (_generate_messages(rng), 2),
        datasets.CSV_LINES: (_generate_export_lines(rng), 1),
        datasets.TASK_RUNS: (_generate_task_runs(rng), 1),
    }
    for dataset, (rows, num_files) in tables.items():
        rng.shuffle(rows)
        for file_index in range(num_files):
            append_parquet_file(
                Path(dataset.path(str(folder))),
                rows[file_index::num_files],
                dataset.columns,
            )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for dataset in datasets.ALL:
        append_parquet_file(Path(dataset.path(str(folder))), [], dataset.columns)
    return str(folder)


def _random_timestamp(
    rng: random.Random, month: int, day: int, num_days: int
) -> datetime:
    """Return a timestamp on a half-hour boundary, or a microsecond off, to exercise ties and boundary conditions."""
    offset = timedelta(
        minutes=30 * rng.randrange(48 * num_days),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return datetime(2025, month, day, tzinfo=UTC) + offset


def _generate_lineages(
    rng: random.Random, count: int, first_offset: int, month: int, day: int
) -> list[dict]:
    positions = rng.sample(
        [(partition, offset) for partition in range(3) for offset in range(count // 2)],
        count,
    )
    return [
        {
            "eh_partition_id": partition,
            "eh_offset": first_offset + offset,
            "eh_enqueued_time": _random_timestamp(rng, month, day, 7),
        }
        for partition, offset in positions
    ]


def _generate_flights(rng: random.Random) -> list[dict]:
    value_pools = {
        "month_num": [2, 3, 3, 7, 13],
        "day_of_month": [1, 2, 4, 14, 28, 30, None],
        "day_of_week": [1, 5, 7, 9, None],
        "carrier_code": _CARRIERS,
        "tail_num": ["T1", "T1", "T2", "", None],
        "crs_dep_time": [800, 900, 2400, None],
        "dep_delay_minutes": [0, 0, 5, 14, 15, 60, 60, -4, 1500, None],
        "arr_delay_minutes": [0, 20, 20, None],
        "cancelled": [0, 0, 0, 0, 0, 0, 1, 2, None],
        "cancellation_code": ["A", "B", "C", "D", "a", "", None],
        "distance_miles": [499, 500, 1499, 1500, 3000, None],
        **dict.fromkeys(("origin_code", "dest_code"), _AIRPORTS),
        **dict.fromkeys(
            ("origin_airport_id", "dest_airport_id"), [10, 20, 2**40, None]
        ),
        **dict.fromkeys(
            ("origin_city_name", "dest_city_name"), ["Alby, AA", "Älby, AA", "", None]
        ),
        **dict.fromkeys(DELAY_CAUSES.values(), [0, 4, 20, -3, None]),
    }
    rows = (
        flight(
            rng.choice([1, 2, 2**40, None]),
            **lineage,
            **{name: rng.choice(pool) for name, pool in value_pools.items()}
        )
        for lineage in _generate_lineages(rng, 1500, 0, month=8, day=22)
    )
    return list(
        {tuple(row[name] for name in BUSINESS_KEY): row for row in rows}.values()
    )


def _generate_event_fields(rng: random.Random) -> dict:
    value_pools = {
        "MONTH": ["3", "3", "3", "3", "03", " 3.7 ", "2", "", "M3", None],
        "DAY_OF_MONTH": ["14", "14", "14", "30", "", None],
        "OP_UNIQUE_CARRIER": _CARRIERS,
        "OP_CARRIER_FL_NUM": ["1", "1", "+1", str(2**40), str(2**70)],
        "ORIGIN": ["AAA"] * 6 + ["aaa", "", None],
        "ORIGIN_AIRPORT_ID": ["10", "20.0", "99", ""],
        "ORIGIN_CITY_NAME": ["", "", "", 'Älby "Field", AA'],
        "DEST": ["BBB"] * 8 + [None],
        "CRS_DEP_TIME": ["800", "800", "0800", "8:00"],
        "DEP_DELAY_NEW": [
            "5",
            "5.00",
            "-0.5",
            "60",
            "2000",
            "",
            "n/a",
            "5.",
            "1e3",
            str(2**31),
        ],
        "CANCELLED": ["0", "0", "0", "1", "false", "  "],
        "_row_num": [2, 3, None],
    }
    return {name: rng.choice(pool) for name, pool in value_pools.items()}


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for lineage in _generate_lineages(rng, 400, 700, month=8, day=24):
        row = bronze_row(0, **_generate_event_fields(rng)) | lineage
        ingest_delays = [
            timedelta(hours=rng.choice([0, 6, 12, 18, 24, 30, 1000]))
            for _ in range(rng.choice([1, 1, 1, 3]))
        ]
        rows += [
            row | {"ingest_ts": lineage["eh_enqueued_time"] + delay}
            for delay in ingest_delays
        ]
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    schema_drifts = [
        {},
        {},
        {},
        {"YEAR": 2025},
        {"YEAR": "x"},
        {"origin": None, "a.b c": {"MONTH": 1}},
        {"DEST": ABSENT},
    ]
    rows = []
    for lineage in _generate_lineages(rng, 400, 880, month=11, day=17):
        fields = _generate_event_fields(rng) | rng.choice(schema_drifts)
        if lineage["eh_enqueued_time"].day == 22:
            fields |= {
                "DEP_DELAY_NEW": ABSENT,
                "DEP_DELAY_MINUTES": 7,
                "CANCELLED": rng.choice([True, False, "0"]),
            }
        payload = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.08
            else json.dumps(make_event(**fields))
        )
        rows += [lineage | {"payload": payload}] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue()

    def generate_records(header: list[str], count: int) -> list[str]:
        events = [make_event(**_generate_event_fields(rng)) for _ in range(count)]
        field_counts = [len(header)] * 6 + [0, 9, len(header) + 2]
        return [
            to_csv_line(
                [*map(event.get, header), "surplus", ""][: rng.choice(field_counts)]
            )
            for event in events
        ]

    header = [field.source for field in SOURCE_FIELDS]
    reordered_header = ["YEAR", *reversed(header)]
    base_records = generate_records(header, 60)
    files = [
        [to_csv_line(header), *base_records],
        [to_csv_line(reordered_header), *generate_records(reordered_header, 40)],
        [to_csv_line(header)],
        [to_csv_line(header), *reversed(base_records)],
        [to_csv_line(header), *base_records, base_records[0] or base_records[1]],
        [to_csv_line(header), ""],
    ]
    return [
        row
        for file_index, lines in enumerate(files)
        for row in make_export_lines(file_index * 2**33, *lines)
    ]


def _generate_task_runs(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in range(30):
        started_at = _random_timestamp(rng, 8, 24, 9)
        for task in (*TASKS, rng.choice([*TASKS, "other"])):
            ended_at = started_at + timedelta(minutes=rng.choice([0, 10, 30, 120]))
            rows.append(
                {
                    "task_run_id": len(rows),
                    "run_id": run_id,
                    "task_name": task,
                    "attempt": 1,
                    "trigger_type": "SCHEDULED",
                    "started_at": started_at,
                    "ended_at": ended_at if rng.random() < 0.95 else None,
                    "result_state": rng.choice(
                        ["SUCCESS"] * 9
                        + ["FAILED", "FAILED", "CANCELED", "SKIPPED", None]
                    ),
                }
            )
            started_at = ended_at + timedelta(minutes=rng.choice([0, 0, 30, -30]))
    return rows
