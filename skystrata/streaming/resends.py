"""Match each quarantined message to its subsequent corrected resend on the stream."""

from datetime import timedelta

from pyspark.sql import DataFrame

from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import to_micros, utc_month_and_day
from skystrata.operators.events import parse_messages
from skystrata.operators.expectations import IS_VALID
from skystrata.operators.joins import Lookup
from skystrata.operators.ordered import OrderedGroups, lead_non_null
from skystrata.reports.star import DATE_KEY
from skystrata.runtime.scratch import materialize
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import (
    BIGINT,
    INT,
    MESSAGE_ID,
    REQUIRED_FIELDS,
    TIMESTAMP,
    get_fields_by_name,
    build_schema,
)
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import KeyedTable

# The raw string values of these fields form the join key between a message and its resend.
_RECORD_FIELDS = get_fields_by_name("row_num", "carrier_code", "flight_num")
_RECORD_KEY = [field.bronze for field in _RECORD_FIELDS]

_MATCH_SCHEMA = build_schema(
    **dict.fromkeys([*MESSAGE_ID, "resend_partition_id", "resend_offset"], BIGINT),
    resent_at=TIMESTAMP,
    **dict.fromkeys(DATE_KEY, INT),
)


def track_resends(
    messages: DataFrame, path: str, patience: timedelta = timedelta(hours=24)
) -> KeyedTable:
    """Maintain one row per invalid message, with its earliest resend within the ``patience`` interval, if any.

    A stream-stream join would need a watermark, but either side may arrive arbitrarily late. Instead, a narrow
    projection (trace) of each message is stored. Each micro-batch looks up the traces for its record keys and upserts
    only the changed matches. Matches are organized by the ``month_num`` and ``day_of_month`` of the enqueue time.
    """
    spark = messages.sparkSession
    tolerance_micros = to_micros(patience)
    has_record_key = " AND ".join(f"{column} IS NOT NULL" for column in _RECORD_KEY)
    traces_df = (
        parse_messages(messages, [*REQUIRED_FIELDS, *_RECORD_FIELDS])
        .selectExpr(
            *_RECORD_KEY,
            *MESSAGE_ID,
            "unix_micros(eh_enqueued_time) AS enqueued_micros",
            f"NOT {IS_VALID} AS invalid",
        )
        .where(f"invalid OR {has_record_key}")
    )
    traces_table = AppendTable(spark, f"{path}/traces", traces_df.schema)
    matches_table = KeyedTable(
        spark, f"{path}/matches", [*DATE_KEY, *MESSAGE_ID], _MATCH_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        history_df = traces_table.read().where(has_record_key)
        new_df = traces_table.append(batch_df, batch_name)
        min_micros, max_micros = new_df.selectExpr(
            "min(enqueued_micros)", "max(enqueued_micros)"
        ).first()
        if min_micros is None:
            return
        in_range_df = history_df.where(
            f"enqueued_micros BETWEEN {min_micros - tolerance_micros} AND {max_micros + tolerance_micros}"
        )
        candidates_df = Lookup(
            new_df.select(*_RECORD_KEY).distinct(), _RECORD_KEY
        ).join(in_range_df, "semi")
        combined_df = new_df.selectExpr("*", "true AS is_new").union(
            candidates_df.selectExpr("*", "false")
        )
        matches_table.upsert(
            match_resends_incrementally(
                combined_df.groupBy(*traces_df.columns).agg(
                    *aliased_columns(is_new="bool_or(is_new)")
                ),
                tolerance_micros,
            )
        )

    process_available_batches(traces_df, f"{path}/checkpoint", process_batch)
    return matches_table


def match_resends_incrementally(
    traces_df: DataFrame, tolerance_micros: int
) -> DataFrame:
    """As-of join each invalid trace to the next valid one by record key, keeping rows where either ``is_new``."""
    # Valid traces sort first on timestamp ties, so an invalid trace only matches a strictly later one.
    ordered_traces = OrderedGroups.of(
        materialize(traces_df), _RECORD_KEY, ["enqueued_micros", "invalid", *MESSAGE_ID]
    )
    valid_trace_expr = (
        "if(invalid, NULL, struct(enqueued_micros, eh_partition_id, eh_offset, is_new))"
    )
    return (
        ordered_traces.scan(next_valid=lead_non_null(valid_trace_expr))
        .with_columns(
            resend=f"if(next_valid.enqueued_micros - enqueued_micros <= {tolerance_micros}, next_valid, NULL)"
        )
        .rows()
        .where("invalid AND (is_new OR resend.is_new)")
        .selectExpr(
            *MESSAGE_ID,
            "resend.eh_partition_id AS resend_partition_id",
            "resend.eh_offset AS resend_offset",
            "timestamp_micros(resend.enqueued_micros) AS resent_at",
            *utc_month_and_day("timestamp_micros(enqueued_micros)"),
        )
    )
