"""Builders for test rows and DataFrames. All flights, airports and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skystrata.schema import (
    BRONZE_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
    SOURCE_FIELDS,
    TEXT,
)

START = datetime(2025, 11, 1, tzinfo=UTC)
ABSENT = object()

_DEFAULT_EVENT = {field.source: "" for field in SOURCE_FIELDS} | {
    "MONTH": "3",
    "DAY_OF_MONTH": "14",
    "DAY_OF_WEEK": "5",
    "OP_UNIQUE_CARRIER": "ZZ",
    "OP_CARRIER_FL_NUM": "1",
    "ORIGIN_AIRPORT_ID": "10",
    "ORIGIN": "AAA",
    "DEST_AIRPORT_ID": "20",
    "DEST": "BBB",
    "CRS_DEP_TIME": "800",
    "DEP_DELAY_NEW": "0",
    "CANCELLED": "0",
    "DISTANCE": "400",
    "_row_num": 2,
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_lineage(offset: int, minute: float | None = None, partition: int = 0) -> dict:
    """Build lineage columns for a message enqueued ``minute`` minutes after ``START`` (default: ``offset``)."""
    enqueued_time = at(offset if minute is None else minute)
    return {
        "eh_offset": offset,
        "eh_partition_id": partition,
        "eh_enqueued_time": enqueued_time,
    }


def make_event(**members: object) -> dict:
    """Build an event from valid defaults and the given overrides. Fields set to ``ABSENT`` are omitted."""
    return {
        name: value
        for name, value in (_DEFAULT_EVENT | members).items()
        if value is not ABSENT
    }


def make_message(
    offset: int, minute: float | None = None, partition: int = 0, **members: object
) -> dict:
    return make_lineage(offset, minute, partition) | {
        "payload": json.dumps(make_event(**members))
    }


def bronze_row(
    offset: int, minute: float | None = None, partition: int = 0, **members: object
) -> dict:
    """Build a Bronze row for an event ingested one hour after it was enqueued."""
    event = make_event(**members)
    lineage = make_lineage(offset, minute, partition)
    raw_values = {
        field.bronze: str(event[field.source])
        for field in EVENT_FIELDS
        if event.get(field.source) is not None
    }
    return (
        lineage
        | raw_values
        | {"ingest_ts": lineage["eh_enqueued_time"] + timedelta(hours=1)}
    )


def flight(number: int | None = 1, **columns: object) -> dict:
    """Build a Silver row from the default event, with the given flight number and column overrides."""
    defaults = {}
    for field in SOURCE_FIELDS:
        raw_value = _DEFAULT_EVENT[field.source]
        defaults[field.silver] = (
            raw_value
            if field.data_type == TEXT
            else int(raw_value) if raw_value else None
        )
    return defaults | make_lineage(0) | {"flight_num": number} | columns


def make_export_lines(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_messages_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_bronze_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, BRONZE_SCHEMA)


def flights_of(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, SILVER_SCHEMA)


def append_parquet_file(
    folder: Path, rows: Iterable[Mapping], schema: StructType = MESSAGE_SCHEMA
) -> str:
    """Write the rows to a new Parquet file in the folder, and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schema),
        folder / f"part-{len(list(folder.iterdir())):05d}.parquet",
    )
    return str(folder)


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
