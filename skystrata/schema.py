"""Flight event field definitions and the schemas for each layer."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
FIELD_TYPES = {data_type.simpleString(): data_type for data_type in (TEXT, INT, BIGINT)}

_BRONZE_NAME_OVERRIDES = {"MONTH": "month_num", "_row_num": "row_num"}


@dataclass(frozen=True)
class Field:
    """An event field and its mapping to a Silver column.

    ``aliases`` are fallback field names, tried in order when ``source`` is null or missing. ``spellings`` are
    (raw value, canonical value) pairs used to normalize producer input.
    """

    source: str
    silver: str
    data_type: DataType = TEXT
    aliases: tuple[str, ...] = ()
    spellings: tuple[tuple[str, str], ...] = ()

    @property
    def bronze(self) -> str:
        """The name of the Bronze column that stores this field as a string."""
        return _BRONZE_NAME_OVERRIDES.get(self.source) or re.sub(
            r"[^a-z0-9]", "_", self.source.lower()
        )

    @property
    def member_names(self) -> tuple[str, ...]:
        return (self.source, *self.aliases)

    def to_json(self) -> dict:
        return vars(self) | {"data_type": self.data_type.simpleString()}

    @classmethod
    def from_json(cls, data: dict) -> "Field":
        aliases = tuple(data["aliases"])
        spellings = tuple(map(tuple, data["spellings"]))
        return cls(
            data["source"],
            data["silver"],
            FIELD_TYPES[data["data_type"]],
            aliases,
            spellings,
        )


# The columns of the public on-time performance export, in export order.
SOURCE_FIELDS = (
    Field("MONTH", "month_num", INT),
    Field("DAY_OF_MONTH", "day_of_month", INT),
    Field("DAY_OF_WEEK", "day_of_week", INT),
    Field("OP_UNIQUE_CARRIER", "carrier_code"),
    Field("TAIL_NUM", "tail_num"),
    Field("OP_CARRIER_FL_NUM", "flight_num", BIGINT),
    Field("ORIGIN_AIRPORT_ID", "origin_airport_id", BIGINT),
    Field("ORIGIN", "origin_code"),
    Field("ORIGIN_CITY_NAME", "origin_city_name"),
    Field("DEST_AIRPORT_ID", "dest_airport_id", BIGINT),
    Field("DEST", "dest_code"),
    Field("DEST_CITY_NAME", "dest_city_name"),
    Field("CRS_DEP_TIME", "crs_dep_time", INT),
    Field("DEP_TIME", "dep_time", INT),
    Field("DEP_DELAY_NEW", "dep_delay_minutes", INT),
    Field("DEP_DEL15", "dep_del15", INT),
    Field("DEP_TIME_BLK", "dep_time_blk"),
    Field("CRS_ARR_TIME", "crs_arr_time", INT),
    Field("ARR_TIME", "arr_time", INT),
    Field("ARR_DELAY_NEW", "arr_delay_minutes", INT),
    Field("ARR_TIME_BLK", "arr_time_blk"),
    Field("CANCELLED", "cancelled", INT),
    Field("CANCELLATION_CODE", "cancellation_code"),
    Field("CRS_ELAPSED_TIME", "crs_elapsed_time", INT),
    Field("ACTUAL_ELAPSED_TIME", "actual_elapsed_time", INT),
    Field("DISTANCE", "distance_miles", INT),
    Field("DISTANCE_GROUP", "distance_group", INT),
    Field("CARRIER_DELAY", "carrier_delay_minutes", INT),
    Field("WEATHER_DELAY", "weather_delay_minutes", INT),
    Field("NAS_DELAY", "nas_delay_minutes", INT),
    Field("SECURITY_DELAY", "security_delay_minutes", INT),
    Field("LATE_AIRCRAFT_DELAY", "late_aircraft_delay_minutes", INT),
)
ROW_NUMBER = Field("_row_num", "row_num")
EVENT_FIELDS = (*SOURCE_FIELDS, ROW_NUMBER)

BUSINESS_KEY = (
    "month_num",
    "day_of_month",
    "carrier_code",
    "flight_num",
    "origin_code",
    "dest_code",
    "crs_dep_time",
)
ROUTE_KEY = ("origin_code", "dest_code")
MESSAGE_ID = ("eh_partition_id", "eh_offset")
LINEAGE_COLUMNS = ("eh_offset", "eh_partition_id", "eh_enqueued_time")
BRONZE_LINEAGE_COLUMNS = (*LINEAGE_COLUMNS, "ingest_ts")

# Sort key for versions of a flight, compared column by column; the greatest is the latest.
RECENCY_ORDER = ("eh_enqueued_time", "eh_partition_id", "eh_offset")
BRONZE_RECENCY_ORDER = (*RECENCY_ORDER, "ingest_ts")

DELAY_CAUSES = {
    cause: f"{cause}_delay_minutes"
    for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
}
FACT_COLUMNS = (
    *BUSINESS_KEY,
    "day_of_week",
    "dep_delay_minutes",
    "cancelled",
    "distance_miles",
    *DELAY_CAUSES.values(),
)

BRONZE_TASK, SILVER_TASK, GOLD_TASK = TASKS = (
    "bronze_ingest",
    "silver_merge",
    "gold_refresh",
)
SUCCESS = "SUCCESS"
FAILED = "FAILED"
CANCELED = "CANCELED"
SKIPPED = "SKIPPED"
TASK_TIMEOUT_SECONDS = 600


def get_fields_by_name(*silver_names: str) -> tuple[Field, ...]:
    """Look up event fields by Silver column name, in the order given."""
    fields_by_name = {field.silver: field for field in EVENT_FIELDS}
    return tuple(fields_by_name[name] for name in silver_names)


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema by appending ``columns`` to ``base`` as nullable fields."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


def event_schema(fields: Iterable[Field] = EVENT_FIELDS) -> StructType:
    """Return the schema shared by all Bronze tables: lineage, ingestion timestamp and each field as a string."""
    string_columns = {field.bronze: TEXT for field in fields}
    return build_schema(LINEAGE_SCHEMA, ingest_ts=TIMESTAMP, **string_columns)


def raw_bronze_schema(fields: Iterable[Field] = EVENT_FIELDS) -> StructType:
    """Return the Bronze schema that retains every raw payload, so unknown fields are preserved."""
    return build_schema(event_schema(fields), readable=BOOLEAN, payload=TEXT)


def silver_schema(fields: Iterable[Field] = SOURCE_FIELDS) -> StructType:
    """Return the Silver schema: typed fields and the source message's lineage columns."""
    return StructType(
        [
            *(StructField(field.silver, field.data_type) for field in fields),
            *LINEAGE_SCHEMA,
        ]
    )


REQUIRED_FIELDS = get_fields_by_name("month_num", "origin_code", "dest_code")
KEY_FIELDS = get_fields_by_name(*BUSINESS_KEY)

LINEAGE_SCHEMA = build_schema(
    eh_offset=BIGINT, eh_partition_id=BIGINT, eh_enqueued_time=TIMESTAMP
)
MESSAGE_SCHEMA = build_schema(LINEAGE_SCHEMA, payload=TEXT)
# Compact Bronze schema, which retains the payload only for corrupt records.
BRONZE_SCHEMA = build_schema(event_schema(), corrupt_record=TEXT)
SILVER_SCHEMA = silver_schema()
EXPORT_LINE_SCHEMA = build_schema(file_id=BIGINT, line_no=BIGINT, line_text=TEXT)
TASK_RUN_SCHEMA = build_schema(
    task_run_id=BIGINT,
    run_id=BIGINT,
    task_name=TEXT,
    attempt=INT,
    trigger_type=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    result_state=TEXT,
    error_message=TEXT,
)
