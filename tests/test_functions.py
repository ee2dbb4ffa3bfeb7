import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from skystrata.functions.numerals import is_mismatch, cast_field
from skystrata.functions.ratios import rounded_percent, rounded_ratio
from skystrata.functions.sql import null_safe_hash, quoted
from skystrata.functions.times import (
    day_name,
    timestamp_literal,
    scheduled_date,
    utc_date,
)
from skystrata.schema import BIGINT, INT, Field
from tests.builders import make_df

NUMERIC_CASES = {
    "0800": 800,
    " 14.75 ": 14,
    "5.00": 5,
    "+7": 7,
    "-4.9": -4,
    "-0.5": 0,
    "2147483647.99": 2147483647,
    "-2147483648": -2147483648,
    "0" * 50 + "1": 1,
}
INVALID_NUMBERS = [
    "n/a",
    "true",
    "8:00",
    "308 mi",
    "5.",
    ".5",
    "1e3",
    "- 1",
    "1 2",
    "\t5",
    "5\n",
    "٣",
    "2147483648",
]
BLANKS = ["", "  ", None]


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in make_df(spark, rows, schema).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_accepts_only_decimal_strings_and_never_raises(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts = [*NUMERIC_CASES, *INVALID_NUMBERS, *BLANKS]
    rows = [(text,) for text in texts]
    field = Field("SENT", "typed", INT)
    assert evaluate(session, "sent string", rows, cast_field(field)) == [
        NUMERIC_CASES.get(text) for text in texts
    ]
    assert evaluate(session, "sent string", rows, is_mismatch(field)) == [
        text in INVALID_NUMBERS for text in texts
    ]


def test_bigint_cast_preserves_precision(spark):
    rows = [(f"{2**63 - 1}.5",), (str(2**63),)]
    assert evaluate(
        spark, "sent string", rows, cast_field(Field("SENT", "typed", BIGINT))
    ) == [2**63 - 1, None]


def test_ratios_round_half_away_from_zero_exactly(spark):
    rng = random.Random(0)
    pairs = [(201, 200), (-201, 200), (1, 8), (0, 3), (2**62, 2**20 + 1)]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([3, 8, 40, 200, 1000]))
        for _ in range(500)
    ]
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(spark, "a bigint, b bigint", pairs, rounded_ratio("a", "b"))
        == expected
    )


def test_percent_is_null_for_zero_denominator_or_null_numerator(spark):
    rows = [(1, 3), (0, 0), (None, 5)]
    assert evaluate(spark, "a bigint, b bigint", rows, rounded_percent("a", "b")) == [
        33.33,
        None,
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    rows = [(ts,) for ts in timestamps]
    assert evaluate(spark, "moment timestamp", rows, utc_date("moment")) == [
        ts.date() for ts in timestamps
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 1, 1))


def test_invalid_dates_are_null(spark):
    rows = [(2, 28), (2, 29), (13, 1), (1, 0), (1, None)]
    dates = evaluate(
        spark, "month_num int, day_of_month int", rows, scheduled_date(2025)
    )
    assert dates == [date(2025, 2, 28), None, None, None, None]


def test_out_of_range_weekdays_are_unknown(spark):
    names = evaluate(
        spark, "day int", [(1,), (7,), (0,), (9,), (None,)], day_name("day")
    )
    assert names == ["Monday", "Sunday", "Unknown", "Unknown", "Unknown"]


def test_quoted_strings_round_trip(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "%_",
        "待機",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_hash_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("xy", ""),
        ("x", "y"),
        (None, None),
    ]
    assert len(
        set(evaluate(spark, "a string, b string", rows, null_safe_hash(["a", "b"])))
    ) == len(rows)
