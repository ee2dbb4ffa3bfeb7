"""Versioned Parquet tables with atomic commits and snapshot isolation.

Every write goes to a new folder and is then committed by creating a small numbered manifest that lists the table's
folders. Nothing is overwritten or deleted, so a failed job leaves the last good version in place, and a DataFrame
keeps reading the version it started with.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from skystrata.functions.sql import aliased_columns
from skystrata.runtime.filesystem import Location
from skystrata.runtime.parquet import read_parquet
from skystrata.runtime.session import run_concurrently

State = TypeVar("State")


class VersionedStore(Generic[State]):
    """A folder with a commit log. Each version is a dataclass whose ``number`` is 0 before the first write.

    The ``before_commit`` hook runs once a version's files are written. If it raises, the version is not committed.
    """

    def __init__(self, spark: SparkSession, path: str, version_type: type[State]):
        self.spark = spark
        self.path = path
        self.before_commit: Callable[[], None] = lambda: None
        self._version_type = version_type
        self._root = Location(spark, path)
        self._log = self._root / "versions"

    def version(self) -> State:
        """Return the current version."""
        name = self._log.last_name("*.json")
        return self._version_type(
            **json.loads((self._log / name).read_text()) if name else {}
        )

    def _commit(self, version: State) -> State:
        """Commit a version. Raises ``FileExistsError`` if another writer already committed that version number."""
        self.before_commit()
        (self._log / f"{version.number:012d}.json").create_text(
            json.dumps(asdict(version))
        )
        return version

    def _new_folder(self) -> str:
        """Generate a unique folder name. Versions store relative names, so that a table can be moved."""
        return f"data-{uuid.uuid4().hex}"

    def _read_folders(self, schema: StructType, *folders: str) -> DataFrame:
        return read_parquet(
            self.spark, schema, *((self._root / folder).path for folder in folders)
        )

    def _write_folder(
        self, df: DataFrame, folder: str, /, *partition_by: str, **figures: str
    ) -> dict:
        """Write ``df`` as Parquet and return the aggregate metrics in ``figures``, observed in the same pass."""
        path = (self._root / folder).path
        observation = Observation()
        if not figures:
            df.write.parquet(path, partitionBy=list(partition_by))
            return {}
        df.observe(observation, *aliased_columns(**figures)).write.parquet(
            path, partitionBy=list(partition_by)
        )
        return observation.get


@dataclass(frozen=True)
class Version:
    """One version of a table or table set. ``notes`` holds writer metadata, committed with the data."""

    number: int = 0
    folder: str | None = None
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable(VersionedStore[Version]):
    """A table that each write fully replaces. With a declared ``schema``, it reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path, Version)
        self._declared = schema

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        if version.folder:
            return self._read_folders(
                StructType.fromJson(version.schema), version.folder
            )
        if self._declared is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read_folders(self._declared)

    def replace(self, df: DataFrame, **notes: object) -> Version:
        """Replace the table's contents with ``df``."""
        version_number = self.version().number + 1
        folder = self._new_folder()
        self._write_folder(df, folder)
        return self._commit(
            Version(version_number, folder, df.schema.jsonValue(), notes)
        )


class TableSet(VersionedStore[Version]):
    """A set of named tables that are replaced in a single atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, Version)

    @contextmanager
    def release(self, **notes: object) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function that writes one table and reads it back. Commit all tables if the block succeeds.

        Columns passed as ``unlisted`` are returned to the caller but excluded from the published schema.
        """
        version_number = self.version().number + 1
        folder = self._new_folder()
        schemas = {}

        def write(name: str, df: DataFrame, unlisted: Sequence[str] = ()) -> DataFrame:
            self._write_folder(df, f"{folder}/{name}")
            schemas[name] = df.drop(*unlisted).schema.jsonValue()
            return self._read_folders(df.schema, f"{folder}/{name}")

        yield write
        self._commit(
            Version(version_number, folder, dict(sorted(schemas.items())), notes)
        )

    def build(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write the tables concurrently, and commit once all are complete."""
        with self.release() as write:

            def build_and_write(name: str) -> None:
                write(name, builders[name]())

            run_concurrently(
                self.spark, *(partial(build_and_write, name) for name in builders)
            )

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        if name not in version.schema:
            raise FileNotFoundError(f"no table {name} has been written to {self.path}")
        return self._read_folders(
            StructType.fromJson(version.schema[name]), f"{version.folder}/{name}"
        )

    def read(self) -> dict[str, DataFrame]:
        """Return all tables of the current version by name, or an empty dict before the first write."""
        version = self.version()
        return {name: self.table(name, version) for name in version.schema}

    def register_views(self) -> None:
        """Register each current table as a temporary view under its name."""
        for name, df in self.read().items():
            df.createOrReplaceTempView(name)
