import csv
import io
import json
import random

import pytest

from skystrata.plans.publish import REJECT_SCHEMA, Exports, PublishReport, publish
from skystrata.sources.exports import CRLF, read_export_lines, write_export_files
from skystrata.sources.hub import FolderHub, KafkaHub, from_kafka_records, open_hub
from skystrata.tables.append import AppendTable
from tests.builders import at, make_export_lines, make_df
from tests.comparing import collect_rows

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def reference_events(lines):
    records = csv.DictReader(lines, restkey="null")
    return [record | {"_row_num": row_num} for row_num, record in enumerate(records, 2)]


def collect_published_payloads(exports):
    events = exports.events().orderBy("sequence").collect()
    assert [row.sequence for row in events] == list(range(1, exports.record_count + 1))
    return [json.loads(row.payload) for row in events]


@pytest.mark.parametrize("block_lines", [3, 1000])
def test_events_match_stdlib_csv_reader(spark, block_lines):
    rng = random.Random(0)
    field_values = [
        "",
        "",
        "7",
        " a ",
        "a,b",
        ",",
        '"',
        '""',
        'say "hi", then',
        "back\\slash",
        "{x}",
        "tab\t",
        "Ünï 待機 🛫",
    ]

    def make_random_line():
        return format_csv_line(
            rng.choices(field_values, k=rng.randrange(7)),
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )

    headers = ["A,B,C", "C,B,A,YEAR", 'A,"B,b",A,,a', "null,_row_num", "A"]
    files = [
        [header, *(make_random_line() for _ in range(40))] for header in headers
    ] + [["only,a,header"]]
    rows = [
        row
        for file_id, lines in enumerate(files)
        for row in make_export_lines(file_id, *lines)
    ]
    rng.shuffle(rows)
    expected = [event for lines in files for event in reference_events(lines)]
    assert (
        collect_published_payloads(
            Exports(make_df(spark, rows, LINES_SCHEMA), block_lines)
        )
        == expected
    )


def test_malformed_quoting_still_produces_well_formed_events(spark):
    # Synthetic test lines with deliberately malformed quoting.
    rng = random.Random(0)
    lines = [
        "A,B",
        '5" of snow,x',
        *(
            "".join(rng.choices('""",,ab \\{', k=rng.randint(1, 9)))
            for _ in range(2000)
        ),
    ]
    events = collect_published_payloads(
        Exports(make_df(spark, make_export_lines(1, *lines), LINES_SCHEMA))
    )
    assert events[0] == {"A": '5" of snow', "B": "x", "_row_num": 2}
    assert all(event.keys() - {"null"} == {"A", "B", "_row_num"} for event in events)


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": ["N,CITY", *(f'{i},"Alby, AA"' if i % 50 else "" for i in range(600))],
        "b.csv": ["CITY,N", "Älby,1"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    expected = [event for lines in files.values() for event in reference_events(lines)]
    assert (
        collect_published_payloads(Exports(read_export_lines(session, str(tmp_path))))
        == expected
    )


def test_oversized_records_are_rejected_without_blocking_publish(spark, tmp_path):
    max_bytes = len('{"A":"' + "x" * 100 + '","_row_num":2}')
    (tmp_path / "export.csv").write_text(
        "\n".join(["A", "x" * 100, "x" * 99 + "é", "\x01" * 20, "last"])
    )
    hub = FolderHub(spark, str(tmp_path / "hub"))
    rejects_table = AppendTable(spark, str(tmp_path / "rejects"), REJECT_SCHEMA)
    exports = Exports(read_export_lines(spark, str(tmp_path / "export.csv")))

    assert publish(exports, hub, rejects_table, max_bytes) == PublishReport(
        published=2, failed=2
    )
    assert collect_rows(hub.table.read(), "row_num") == [(2,), (5,)]
    first, second = rejects_table.read().orderBy("row_num").collect()
    assert (first.row_num, second.row_num) == (3, 4)
    assert first.file_path.endswith("export.csv")
    assert (
        first.reason
        == f"event of {max_bytes + 1} bytes exceeds the limit of {max_bytes}"
    )


def test_message_order_is_preserved_across_sends(spark, tmp_path):
    hub = FolderHub(spark, str(tmp_path))
    exports = Exports(
        make_df(
            spark,
            make_export_lines(5, "A", "x", "y") + make_export_lines(9, "A", "z"),
            LINES_SCHEMA,
        )
    )
    hub.send(exports.events())
    hub.send(exports.events())
    messages = collect_rows(
        hub.table.read(), "eh_enqueued_time", "eh_partition_id", "eh_offset", "payload"
    )
    assert [json.loads(payload)["A"] for *_, payload in messages] == list("xyzxyz")
    assert [offset for _, _, offset, _ in messages] == list(range(6))


def test_open_hub_parses_folder_and_kafka_addresses(spark, tmp_path):
    assert isinstance(open_hub(spark, str(tmp_path)), FolderHub)
    # The broker address is a placeholder and is never contacted.
    hub = open_hub(
        spark, "kafka://broker.invalid:9093/flights", {"startingOffsets": "latest"}
    )
    assert isinstance(hub, KafkaHub)
    expected = {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "subscribe": "flights",
        "startingOffsets": "latest",
    }
    assert hub.read_options().items() >= expected.items()
    with pytest.raises(ValueError, match="HOST:PORT/TOPIC"):
        open_hub(spark, "kafka://broker.invalid:9093")


def test_from_kafka_records_preserves_lineage(spark):
    records_df = make_df(
        spark,
        [(b"{}", 3, 41, at(0))],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert collect_rows(from_kafka_records(records_df)) == [(41, 3, at(0), "{}")]


def test_export_file_round_trip_preserves_events(spark, tmp_path):
    rows = [
        *make_export_lines(-3, "A,B", "1,2", "", "x" * 1_200_000, "é,lone\rreturn"),
        *make_export_lines(2, "only,a,header"),
        *make_export_lines(10, "B,A", *(f"{i},y" for i in range(300))),
    ]
    lines_df = make_df(spark, rows, LINES_SCHEMA).repartition(3)
    write_export_files(lines_df, str(tmp_path / "exports"), part_lines=50)
    file_exports = Exports(read_export_lines(spark, str(tmp_path / "exports"), CRLF))
    assert collect_rows(file_exports.events().drop("file_path")) == collect_rows(
        Exports(lines_df).events().drop("file_path")
    )
    assert [file.read_bytes() for file in tmp_path.glob("exports/file_id=2/part*")] == [
        b"only,a,header\r\n"
    ]
