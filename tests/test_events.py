import json
import random

from skystrata.catalog import QUERIES
from skystrata.operators.events import parse_flight_messages, parse_messages
from skystrata.operators.expectations import BRONZE_EXPECTATIONS, Expectations
from skystrata.schema import INT, Field
from tests.builders import (
    ABSENT,
    append_parquet_file,
    make_bronze_df,
    bronze_row,
    make_event,
    make_lineage,
    make_message,
    make_messages_df,
)
from tests.comparing import collect_rows

# Synthetic payloads, deliberately malformed for testing.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"MONTH": "3"}]',
    '{"MONTH": "3"',
    '{"MONTH": "3",}',
    '{"MONTH": "3"} trailing',
    '{"MONTH": "3"}{"MONTH": "4"}',
    '{"MONTH": "3"}, {"MONTH": "4"}',
    '{"MONTH": "3"}], "other": [{}',
    '{"MONTH": "3"}]}',
    "{'MONTH': '3'}",
    '{MONTH: "3"}',
    '{"MONTH": 03}',
    '{"MONTH": 03.5}',
    '{"MONTH": 3.}',
    '{"MONTH": [1,]}',
    '{"MONTH": NaN}',
    '{"MONTH": "3", "NOTE": "raw\ttab"}',
    '{"MONTH": "3", "NOTE": "\\x"}',
]
MONTH_BY_PAYLOAD = {
    "{}": None,
    ' \n{"MONTH": " 3 "}\r\n': " 3 ",
    '{"MONTH": ""}': "",
    '{"MONTH": null}': None,
    '{"MONTH": "null"}': "null",
    '{"MONTH": 3}': "3",
    '{"MONTH": 3.5}': "3.5",
    '{"MONTH": true}': "true",
    **{
        f'{{"X": 1.0, "MONTH":{number}}}': number
        for number in ("5.00", "1e2", "1E+2", "0.0001", "12345678.0", "-0")
    },
    '{"MONTH": { "a" : [1.50,\n"}\\"\\u00e4"] }, "X": "\\\\"}': '{ "a" : [1.50,\n"}\\"\\u00e4"] }',
    '{"X": [[], {}], "MONTH": false}': "false",
    '{"X": 2.50, "MONTH": "a: 1.0 [\\"b\\"]"}': 'a: 1.0 ["b"]',
    '{"MONTH": [1,{"a":null}]}': '[1,{"a":null}]',
    '{"month": "3"}': None,
    '{"inner": {"MONTH": "3"}}': None,
    '{"MONTH": "3", "MONTH": "4"}': "4",
    '{"MONTH": "3", "MONTH": null}': None,
    '{"\\u004dONTH": "M\\u00e4rz \\"3\\""}': 'März "3"',
    '{"damage": "none", "MONTH": "3"}': "3",
    json.dumps({"REMARKS": "x" * 2_000_000, "MONTH": "3"}): "3",
}


def parse_payloads(spark, payloads):
    rows = (
        make_lineage(offset) | {"payload": payload}
        for offset, payload in enumerate(payloads)
    )
    return parse_messages(make_messages_df(spark, *rows)).orderBy("eh_offset").collect()


def test_payload_must_be_a_single_valid_json_object(spark):
    events = parse_payloads(spark, MALFORMED_PAYLOADS)
    assert [(row.payload, row.readable, row.month_num) for row in events] == [
        (p, False, None) for p in MALFORMED_PAYLOADS
    ]


def test_field_uses_last_exactly_matching_top_level_key(spark):
    events = parse_payloads(spark, MONTH_BY_PAYLOAD)
    assert [(row.readable, row.month_num) for row in events] == [
        (True, month) for month in MONTH_BY_PAYLOAD.values()
    ]


def test_fuzzed_payload_validity_matches_stdlib_parser(spark):
    rng = random.Random(0)
    valid_payload = json.dumps(
        {"MONTH": "3", "X": {"a": [1, 2.5, None], "b": 'q"é'}, "DEST": True}
    )

    def corrupt(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *"{}[],:\"\\' \n0-.e/"])
            + text[position + rng.choice([0, 1, 5, 99]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Synthetic payloads, deliberately corrupted for testing.
    payloads = [corrupt(valid_payload) for _ in range(3000)]
    assert [row.readable for row in parse_payloads(spark, payloads)] == list(
        map(is_json_object, payloads)
    )


def test_numeric_formatting_is_preserved_for_ingestion_validation_and_flight_state(
    spark, tmp_path
):
    raw_values = [
        ("1", "5.00"),
        ("2", "1e2"),
        ("3", "0.0001"),
        ("12345678.0", "-0"),
        ("22345678.0", '{"a": [1.0]}'),
    ]
    template = json.dumps(
        make_event(OP_CARRIER_FL_NUM="%s", DEP_DELAY_NEW="%s")
    ).replace('"%s"', "%s")
    rows = [
        make_lineage(offset) | {"payload": template % values}
        for offset, values in enumerate(raw_values)
    ]
    append_parquet_file(tmp_path / "hub_messages.parquet", rows)

    def run_query(name, *columns):
        return collect_rows(QUERIES[name](spark, str(tmp_path)), *columns)

    assert run_query(
        "bronze_ingest_stream", "op_carrier_fl_num", "dep_delay_new"
    ) == sorted(raw_values)
    assert run_query("quarantine_reason_codes", "eh_offset", "reason_code") == [
        (1, "type_mismatch"),
        (4, "type_mismatch"),
    ]
    states = run_query("stream_latest_flight_state", "flight_num", "dep_delay_minutes")
    assert states == [(1, 5), (2, None), (3, 0), (12345678, 0), (22345678, None)]


def test_applies_field_aliases_and_value_mappings(spark):
    field = Field(
        "CANCELLED",
        "cancelled",
        INT,
        aliases=("cancelled",),
        spellings=(("true", "1"),),
    )
    messages_df = make_messages_df(
        spark,
        make_message(0, CANCELLED=ABSENT, cancelled=True),
        make_message(1, CANCELLED="0", cancelled=True),
        make_message(2, CANCELLED="", cancelled="1"),
        make_message(3, CANCELLED="TRUE"),
    )
    flights_df = parse_flight_messages(messages_df, [field])
    assert collect_rows(flights_df, "eh_offset", "cancelled") == [
        (0, 1),
        (1, 0),
        (2, None),
        (3, None),
    ]
    assert Field.from_json(json.loads(json.dumps(field.to_json()))) == field


def test_empty_string_is_valid_but_flight_parsing_requires_numeric_month(spark):
    cases = [{}, {"ORIGIN": ""}, {"MONTH": "M3"}, {"MONTH": None}, {"DEST": ABSENT}]
    events_df = make_bronze_df(
        spark,
        *(bronze_row(offset, **overrides) for offset, overrides in enumerate(cases)),
    )
    messages_df = make_messages_df(
        spark,
        *(make_message(offset, **overrides) for offset, overrides in enumerate(cases)),
    )
    assert collect_rows(BRONZE_EXPECTATIONS.valid(events_df), "eh_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_rows(BRONZE_EXPECTATIONS.quarantined(events_df), "eh_offset") == [
        (3,),
        (4,),
    ]
    assert collect_rows(parse_flight_messages(messages_df), "eh_offset") == [(0,), (1,)]


def test_quarantines_row_when_rule_evaluates_to_null(spark):
    expectations = Expectations(
        {"short_code": "length(origin) = 3"}, reason="the origin isn't a code"
    )
    events_df = make_bronze_df(spark, bronze_row(0), bronze_row(1, ORIGIN=None))
    assert collect_rows(expectations.valid(events_df), "eh_offset") == [(0,)]
    assert collect_rows(
        expectations.quarantined(events_df), "eh_offset", "quarantine_reason"
    ) == [(1, expectations.reason)]
