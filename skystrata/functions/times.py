"""Date and duration expressions. Day boundaries are in UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from skystrata.functions.sql import string_array_literal

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> str:
    """Build a SQL timestamp literal. Naive datetimes are rejected because they depend on the host time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"timestamp_micros({to_micros(timestamp - datetime.fromtimestamp(0, UTC))})"


def utc_day_number(timestamp: str) -> str:
    """Return the number of days from the Unix epoch to the timestamp's UTC date."""
    return f"CAST(floor(unix_seconds({timestamp}) / 86400) AS INT)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({utc_day_number(timestamp)})"


def utc_month_and_day(timestamp: str) -> list[str]:
    """Extract the ``month_num`` and ``day_of_month`` columns from a timestamp's UTC date."""
    return [
        f"month({utc_date(timestamp)}) AS month_num",
        f"day({utc_date(timestamp)}) AS day_of_month",
    ]


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000000)"


def scheduled_date(year: int) -> str:
    """Build a flight's date, or null if it is invalid. ``year`` is required because events do not include it."""
    return f"CAST(try_make_timestamp_ntz({year:d}, month_num, day_of_month, 0, 0, 0) AS DATE)"


def day_name(day_of_week: str) -> str:
    """Map 1 through 7 to 'Monday' through 'Sunday', and any other value to 'Unknown'."""
    return f"if({day_of_week} BETWEEN 1 AND 7, get({string_array_literal(DAY_NAMES)}, {day_of_week} - 1), 'Unknown')"


ENQUEUE_DATE = utc_date("eh_enqueued_time")
INGEST_DATE = utc_date("ingest_ts")
