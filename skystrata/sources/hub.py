"""The message hub between producers and Bronze, backed by a Kafka topic or a directory.

Both backends stream ``payload`` with its lineage columns, and accept events as a DataFrame of ``payload``,
``sequence`` (1-based send order), ``file_id`` and ``row_num``.
"""

import time
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skystrata.functions.sql import column_map, aliased_columns
from skystrata.runtime.parquet import ensure_parallelism
from skystrata.schema import BIGINT, LINEAGE_COLUMNS, MESSAGE_SCHEMA, build_schema
from skystrata.tables.append import AppendTable

_SENT_SCHEMA = build_schema(MESSAGE_SCHEMA, file_id=BIGINT, row_num=BIGINT)
_PRODUCER_PARTITION = 0
_KAFKA_SCHEME = "kafka://"
_BATCH_MESSAGES_PER_CORE = 2_000_000


class Hub(Protocol):
    def stream(self) -> DataFrame:
        """Return the hub's messages as a streaming DataFrame."""

    def send(self, events: DataFrame) -> None:
        """Publish events."""


class FolderHub:
    """A hub backed by Parquet batches in a directory. Each send is atomic and preserves message order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, _SENT_SCHEMA)
        self._passed_micros = 0

    def stream(self) -> DataFrame:
        """Stream messages. Fail fast on a missing directory, so a wrong path is not mistaken for an idle hub."""
        if not self.table.exists():
            raise FileNotFoundError(f"the hub at {self.table.path} cannot be reached")
        return ensure_parallelism(
            self.table.stream().select(*MESSAGE_SCHEMA.names), *self.table.data_paths()
        )

    def send(self, events: DataFrame) -> None:
        """Append events with increasing offsets and an enqueue time later than all existing messages."""
        last_offset, last_micros = self._end_of(self.table.read())
        lineage = column_map(
            eh_offset=f"sequence + {last_offset}L",
            eh_partition_id=f"{_PRODUCER_PARTITION}L",
            eh_enqueued_time=f"timestamp_micros({max(time.time_ns() // 1000, last_micros, self._passed_micros) + 1})",
        )
        self.table.append(events.withColumns(lineage))

    def skip_past(self, existing_df: DataFrame) -> str:
        """Advance the enqueue time past the hub and ``existing_df``; return a predicate matching only later sends."""
        _, self._passed_micros = self._end_of(
            self.table.read()
            .select(*LINEAGE_COLUMNS)
            .union(existing_df.select(*LINEAGE_COLUMNS))
        )
        return f"eh_enqueued_time > timestamp_micros({self._passed_micros})"

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have lineage columns, such as those withheld for replay."""
        self.table.append(
            messages.withColumns(
                column_map(file_id="bigint(NULL)", row_num="bigint(NULL)")
            )
        )

    @staticmethod
    def _end_of(messages: DataFrame) -> tuple[int, int]:
        """Return the producer partition's latest offset and the latest overall enqueue time in microseconds."""
        latest_aggs = aliased_columns(
            offset=f"coalesce(max(eh_offset) FILTER (WHERE eh_partition_id = {_PRODUCER_PARTITION}), -1)",
            micros="coalesce(unix_micros(max(eh_enqueued_time)), 0)",
        )
        return tuple(messages.agg(*latest_aggs).first())


class KafkaHub:
    """A hub backed by a topic on any Kafka-compatible broker. Requires the ``spark-sql-kafka`` connector.

    ``options`` are passed through to the connector and include ``kafka.bootstrap.servers`` and any credentials. The
    broker assigns lineage, so ordering is not guaranteed across tasks that send in parallel.
    """

    def __init__(self, spark: SparkSession, topic: str, options: Mapping[str, str]):
        self.spark = spark
        self._topic = topic
        self._options = dict(options)

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return reader options, defaulting to earliest offsets, bounded batches, all cores and minimal retries."""
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "subscribe": self._topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(cores * _BATCH_MESSAGES_PER_CORE),
            "minPartitions": str(cores),
            "fetchOffset.numRetries": "1",  # Fail fast if the broker is unreachable.
        }
        return defaults | self._options

    def send(self, events: DataFrame) -> None:
        writer = events.selectExpr("payload AS value").write.format("kafka")
        writer.options(**self._options).option("topic", self._topic).save()


def open_hub(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Hub:
    """The hub at ``kafka://HOST:PORT/TOPIC``, where several hosts are separated by commas, or in a folder."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderHub(spark, address)
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"{address} is not of the form {_KAFKA_SCHEME}HOST:PORT/TOPIC")
    return KafkaHub(
        spark, topic, {"kafka.bootstrap.servers": servers, **(options or {})}
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the hub message schema."""
    return records.selectExpr(
        "`offset` AS eh_offset",
        "bigint(`partition`) AS eh_partition_id",
        "`timestamp` AS eh_enqueued_time",
        "string(value) AS payload",
    )
