"""Append-only tables: Parquet batches for data, JSON files for operational records."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skystrata.runtime.filesystem import Location
from skystrata.runtime.parquet import read_parquet, stream_parquet


class AppendTable:
    """An append-only Parquet table with atomic, idempotent batch commits.

    Each batch is written to a staging directory and then renamed into the table. A batch name is committed only once,
    which gives exactly-once semantics when a stream replays a micro-batch after a restart. The ``before_commit`` hook
    runs once the files are staged; if it raises, the batch is not committed. Reads return only rows that match the
    ``retained`` predicate, so rows can be soft-deleted without rewriting files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        retained: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.retained = retained
        self.before_commit: Callable[[], None] = lambda: None
        self._root = Location(spark, path)
        self._batches = self._root / "batches"
        self._snapshot_link = self._root / "snapshot.txt"

    def start_from(self, snapshot_path: str) -> None:
        """Initialize the table from an existing Parquet snapshot without copying or modifying it."""
        self._snapshot_link.create_text(Location(self.spark, snapshot_path).resolve())

    def exists(self) -> bool:
        return self._root.exists()

    def data_paths(self) -> list[str]:
        """Return the current paths of the initial snapshot and the appended batches."""
        return [*self._snapshot_paths(), *self._batch_paths()]

    def read(self) -> DataFrame:
        """Return the rows committed so far. The DataFrame does not include later batches."""
        return self._read(*self.data_paths())

    def read_with_origin(self) -> DataFrame:
        """Return all rows with an ``appended`` flag, which is false for rows from the initial snapshot."""
        snapshot_df = self._read(*self._snapshot_paths()).withColumn(
            "appended", lit(False)
        )
        return snapshot_df.unionByName(
            self._read(*self._batch_paths()).withColumn("appended", lit(True))
        )

    def stream(self) -> DataFrame:
        self._batches.make_folder()
        source_paths = [*self._snapshot_paths(), self._batches.path]
        streams = (
            stream_parquet(self.spark, path, self.schema) for path in source_paths
        )
        return self._visible(reduce(DataFrame.unionByName, streams))

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df``, projected to the table's columns, as one batch and return the stored batch.

        The batch is computed even if its name is already committed, because a stateful stream only advances its
        state by executing the batch.
        """
        staging_dir = (self._root / "drafts").unique_child()
        df.selectExpr(*self.schema.names).write.parquet(staging_dir.path)
        batch_dir = self._batches / (name or uuid.uuid4().hex)
        if not batch_dir.exists():
            self.before_commit()
            self._batches.make_folder()
            staging_dir.rename(batch_dir)
        return self._read(batch_dir.path)

    def _snapshot_paths(self) -> list[str]:
        return [self._snapshot_link.read_text()] if self._snapshot_link.exists() else []

    def _batch_paths(self) -> list[str]:
        return [self._batches.path] if self._batches.exists() else []

    def _read(self, *paths: str) -> DataFrame:
        return self._visible(read_parquet(self.spark, self.schema, *paths))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where(self.retained) if self.retained else df


class Journal:
    """A JSON log for small batches of records. Writes do not launch a Spark job, so they work even when jobs fail."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, path)

    def record(
        self, records: Iterable[Mapping[str, object]], name: str | None = None
    ) -> None:
        """Write the records as one log entry, unless an entry with this name already exists."""
        entry_file = self._root / f"{name or uuid.uuid4().hex}.json"
        if not entry_file.exists():
            lines = (
                json.dumps(record, default=datetime.isoformat) for record in records
            )
            entry_file.create_text("\n".join(lines))

    def read(self) -> DataFrame:
        self._root.make_folder()
        return self.spark.read.schema(self.schema).json(self._root.path)
