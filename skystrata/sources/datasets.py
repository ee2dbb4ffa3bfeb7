"""Batch and streaming readers for the five input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skystrata import schema
from skystrata.runtime.parquet import ensure_parallelism, stream_parquet


@dataclass(frozen=True)
class Dataset:
    """An input table stored as ``<name>.parquet``, with an explicit schema to avoid a schema inference job."""

    name: str
    columns: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._spread(
            spark.read.schema(self.columns).parquet(self.path(data_dir)), data_dir
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._spread(
            stream_parquet(spark, self.path(data_dir), self.columns), data_dir
        )

    def _spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        return (
            ensure_parallelism(df, self.path(data_dir))
            if "payload" in self.columns.names
            else df
        )


CSV_LINES = Dataset("csv_lines", schema.EXPORT_LINE_SCHEMA)
HUB_MESSAGES = Dataset("hub_messages", schema.MESSAGE_SCHEMA)
BRONZE_EVENTS = Dataset("bronze_events", schema.BRONZE_SCHEMA)
SILVER_FLIGHTS = Dataset("silver_flights", schema.SILVER_SCHEMA)
TASK_RUNS = Dataset("task_runs", schema.TASK_RUN_SCHEMA)
ALL = (CSV_LINES, HUB_MESSAGES, BRONZE_EVENTS, SILVER_FLIGHTS, TASK_RUNS)

# Hub messages with only their lineage columns (no payload).
HUB_LINEAGE = Dataset(HUB_MESSAGES.name, schema.LINEAGE_SCHEMA)
