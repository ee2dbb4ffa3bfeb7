"""Upserts and incremental aggregates on Parquet, which has no MERGE.

Corrections arrive months late, so nearly every batch touches every monthly partition, and copy-on-write would rewrite
the whole table. Tables are therefore merge-on-read: a merge writes only its own batch, plus delete files holding the
keys of superseded rows, both partitioned by month. Readers exclude those rows with an anti-join, which shuffles only
the partitions whose delete files are too large to broadcast. A separate compaction job applies the deletes one
partition at a time.
"""

import math
import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import DataType, StructType

from skystrata.functions.sql import comma_separated
from skystrata.operators.joins import (
    Lookup,
    bloom_prefilter,
    null_safe_join,
    estimate_row_bytes,
    broadcast_if_small,
    estimate_total_bytes,
)
from skystrata.operators.layout import rebalance_by_column
from skystrata.operators.newest import get_latest_per_key
from skystrata.runtime.filesystem import Location
from skystrata.runtime.scratch import materialize_with_metrics
from skystrata.runtime.session import run_concurrently
from skystrata.runtime.settings import BROADCAST_BYTES
from skystrata.schema import INT, build_schema
from skystrata.tables.calendar import ALL_PARTITIONS, Calendar
from skystrata.tables.versioned import VersionedStore

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
UNTOUCHED = "untouched"
# Audit column stored with every row: the number of the version that wrote it.
WRITTEN_IN = "written_in"

_PARTITION_COLUMN = "table_part"


class PartitionSegment(NamedTuple):
    """The folder that version ``number`` wrote for one partition. For delete files, ``size`` is in-memory bytes."""

    number: int
    part: int
    folder: str
    size: int = 0
    is_compact: bool = False


@dataclass(frozen=True)
class KeyedVersion:
    """Metadata for one version of a keyed table: the rows of ``snapshot`` and ``batches``, minus ``superseded``.

    ``folded`` lists the snapshot partitions that compaction has rewritten. ``rebuilt_in`` is the last version that
    may have deleted keys, and ``compactions`` lists the latest compaction-only versions. ``notes`` holds writer
    metadata, committed with the data.
    """

    number: int = 0
    key: list[str] | None = None
    schema: dict | None = None
    snapshot: str | None = None
    folded: Sequence[int] = ()
    batches: Sequence[PartitionSegment] = ()
    superseded: Sequence[PartitionSegment] = ()
    rebuilt_in: int = 0
    compactions: Sequence[int] = ()
    notes: dict = field(default_factory=dict)

    @property
    def changed_in(self) -> int:
        """The last version that changed the data visible to readers."""
        return (
            min(self.compactions) - 1
            if self.number in self.compactions
            else self.number
        )


@dataclass(frozen=True)
class MergeReport:
    """Counts of keys that a merge inserted, updated, or kept because the incoming row was no newer.

    ``KeyedTable.read_outcomes`` uses the remaining fields to identify those keys.
    """

    inserted: int = 0
    updated: int = 0
    kept: int = 0
    version_before: int = field(default=0, compare=False, repr=False)
    losers: Sequence[PartitionSegment] = field(default=(), compare=False, repr=False)


class StorageStats(NamedTuple):
    """The number of data files in a full scan, and the number of superseded rows they contain."""

    files: int
    superseded: int


class KeyedTable(VersionedStore[KeyedVersion]):
    """A table with one row per key, compared null-safely. It starts empty, with the columns of ``schema``.

    The key should begin with ``Calendar`` columns, which partition the table and let merges prune unaffected data.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], schema: StructType
    ):
        super().__init__(spark, path, KeyedVersion)
        if missing_columns := [name for name in key if name not in schema.names]:
            raise ValueError(
                f"the key names columns that the table lacks: {missing_columns}"
            )
        self.key = list(key)
        self._declared = schema
        self._calendar = Calendar.of(key, schema)

    def version(self) -> KeyedVersion:
        version = super().version()
        if version.key not in (None, self.key):
            raise ValueError(
                f"{self.path} is keyed by {version.key}, not by {self.key}"
            )
        batches, superseded = (
            [PartitionSegment(*values) for values in segments]
            for segments in (version.batches, version.superseded)
        )
        schema = version.schema or self._declared.jsonValue()
        return replace(
            version, key=self.key, schema=schema, batches=batches, superseded=superseded
        )

    def start_from(self, snapshot_path: str) -> None:
        """Initialize the table from existing Parquet data with unique keys, without copying or modifying it."""
        snapshot = Location(self.spark, snapshot_path).resolve()
        self._commit(replace(self.version(), number=1, snapshot=snapshot, rebuilt_in=1))

    def read(
        self, version: KeyedVersion | None = None, **audit_columns: DataType
    ) -> DataFrame:
        """Read a version of the table, plus any requested ``audit_columns``, such as ``written_in``."""
        df = self._live(version or self.version(), **audit_columns)
        return df if WRITTEN_IN in audit_columns else df.drop(WRITTEN_IN)

    def read_changes(
        self, since: int, version: KeyedVersion | None = None
    ) -> DataFrame:
        """Read the rows inserted or updated after version ``since``, without scanning older segments."""
        version = version or self.version()
        pruned_version = replace(
            version,
            snapshot=None if since else version.snapshot,
            batches=[segment for segment in version.batches if segment.number > since],
            superseded=[
                segment for segment in version.superseded if segment.number > since
            ],
        )
        return (
            self._live(pruned_version).where(f"{WRITTEN_IN} > {since}").drop(WRITTEN_IN)
        )

    def read_groups(self, groups_df: DataFrame, version: KeyedVersion) -> DataFrame:
        """Read the rows matching ``groups_df``, whose columns are key columns. Only matching dates are scanned."""
        lookup = Lookup(groups_df.distinct(), groups_df.columns)
        calendar = Calendar(
            [name for name in self._calendar.columns if name in groups_df.columns]
        )
        [dates] = lookup.table.selectExpr(calendar.all_dates).first()
        partitions = (
            {date[0] for date in dates}
            if self.key[0] in groups_df.columns
            else ALL_PARTITIONS
        )
        matched_df = lookup.join(
            self._stored(version, partitions).where(calendar.on_dates(dates)), "semi"
        )
        return self._without(
            _filter_segments(version.superseded, partitions), matched_df
        ).drop(WRITTEN_IN)

    def read_outcomes(self, report: MergeReport) -> DataFrame:
        """Read all rows, with an ``outcome`` column showing how the latest merge affected each."""
        matched_keys_df = self._keys(report.losers).selectExpr(
            *self.key, "true AS contested"
        )
        outcome_expr = f"""CASE
            WHEN {WRITTEN_IN} > {report.version_before} THEN if(contested, '{UPDATED}', '{INSERTED}')
            ELSE if(contested, '{KEPT}', '{UNTOUCHED}')
        END AS outcome"""
        df = null_safe_join(
            self.read(written_in=INT), matched_keys_df, self.key, "left"
        )
        return df.selectExpr("*", outcome_expr).drop(WRITTEN_IN, "contested")

    def footprint(self) -> StorageStats:
        """Compute storage statistics from the data files, reading only the key columns."""
        version = self.version()
        per_file_df = (
            self._stored(version)
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
        )
        totals_df = per_file_df.selectExpr("count(*)", "coalesce(sum(count), 0)")
        (num_files, stored_count), live_count = run_concurrently(
            self.spark, totals_df.first, self._live(version).count
        )
        return StorageStats(num_files, stored_count - live_count)

    def merge(
        self,
        df: DataFrame,
        order: Sequence[str],
        tiebreak: Sequence[str] = (),
        ties_replace: bool = False,
    ) -> MergeReport:
        """Atomically merge ``df``, keeping the row with the highest ``order`` values for each key.

        Ties keep the existing row, unless ``ties_replace`` is set. The ``tiebreak`` columns break ties between
        incoming rows and are not stored. Merging is therefore idempotent and independent of batching.
        """
        return self.merge_distinct(
            get_latest_per_key(df, self.key, [*order, *tiebreak]), order, ties_replace
        )

    def merge_distinct(
        self, df: DataFrame, order: Sequence[str], ties_replace: bool = False
    ) -> MergeReport:
        """Like ``merge``, for input that is already deduplicated by key."""
        return self._apply(df, order, ties_replace, notes={})

    def upsert(
        self, df: DataFrame, removed: str | None = None, **notes: object
    ) -> MergeReport:
        """Upsert ``df``, which must have unique keys, replacing any existing rows with those keys.

        Rows matching the ``removed`` condition delete their key instead.
        """
        return self._apply(
            df, order=[], ties_replace=True, notes=notes, removed=removed
        )

    def rebuild(self, df: DataFrame, **notes: object) -> KeyedVersion:
        """Overwrite the table with ``df``, which must have unique keys. Extra columns are kept as audit columns."""
        base = self.version()
        version_number = base.number + 1
        segments, _ = self._write_pieces(
            df.selectExpr("*", f"{version_number} AS {WRITTEN_IN}"), version_number
        )
        empty_version = KeyedVersion(
            version_number,
            base.key,
            base.schema,
            rebuilt_in=version_number,
            notes=base.notes | notes,
        )
        return self._commit(replace(empty_version, batches=segments))

    def compact(
        self,
        min_superseded_bytes: int = 0,
        rows_per_file: int = 5_000_000,
        rows_per_sort: int = 1_000_000,
    ) -> None:
        """Rewrite the partitions that merges have added to, sorting by key and dropping superseded rows.

        Each partition is committed separately, so a failed run keeps its progress. Partitions whose delete files
        total less than ``min_superseded_bytes`` are skipped.

        One task sorts each file. To avoid spills, a partition is split into files of ``rows_per_sort`` rows, as
        far as that does not exceed the number of files already in its segments.
        """
        base = self.version()
        commit_lock = threading.Lock()
        delete_bytes = _bytes_by_partition(base.superseded)
        changed_partitions = {
            segment.part for segment in base.batches if not segment.is_compact
        }
        to_compact = [
            partition
            for partition in changed_partitions
            if delete_bytes[partition] >= min_superseded_bytes
        ]

        def compact_partition(partition: int, row_count: int) -> None:
            df = self._without(
                _filter_segments(base.superseded, [partition]),
                self._stored(base, [partition]),
            )
            num_input_files = len(
                self._read_pieces(
                    self._identity(), _filter_segments(base.batches, [partition])
                ).inputFiles()
            )
            num_files = max(
                math.ceil(row_count / rows_per_file),
                min(math.ceil(row_count / rows_per_sort), num_input_files),
            )
            segments, _ = self._write_pieces(df, base.number, num_files)
            with commit_lock:
                self._commit(
                    _replace_partition_segments(
                        self.version(), base, partition, segments
                    )
                )

        counts_df = (
            self._stored(base, to_compact)
            .selectExpr(f"{self._calendar.part} AS {_PARTITION_COLUMN}")
            .groupBy(_PARTITION_COLUMN)
            .count()
        )
        run_concurrently(
            self.spark,
            *(partial(compact_partition, *row) for row in counts_df.collect()),
        )

    def _apply(
        self,
        df: DataFrame,
        order: Sequence[str],
        ties_replace: bool,
        notes: dict,
        removed: str | None = None,
    ) -> MergeReport:
        base = self.version()
        version_number = base.number + 1
        schema = StructType.fromJson(base.schema)
        segments, batch_metrics = self._write_pieces(
            df.selectExpr(*schema.names, f"{version_number} AS {WRITTEN_IN}"),
            version_number,
            keys="count(*)",
            key_bytes=estimate_total_bytes(
                schema[name] for name in (*self.key, *order)
            ),
        )
        report = MergeReport(batch_metrics["keys"], version_before=base.number)
        partitions = [segment.part for segment in segments]
        if segments and (
            removed or base.snapshot or _filter_segments(base.batches, partitions)
        ):
            source_df = self._read_pieces(schema, segments)
            target_df = self._stored(base, partitions).where(
                self._calendar.on_dates(batch_metrics["dates"])
            )
            matched_df = self._contests(
                source_df, batch_metrics, target_df, order, ties_replace
            )
            superseded_df = self._without(
                _filter_segments(base.superseded, partitions), matched_df
            ).selectExpr(
                *self.key,
                f"if(offer_wins, {WRITTEN_IN}, {version_number}) AS {WRITTEN_IN}",
                "offer_wins",
            )
            if removed:
                superseded_df = superseded_df.union(
                    source_df.where(removed).selectExpr(
                        *self.key, str(version_number), "boolean(NULL)"
                    )
                )
            report = self._record_losers(superseded_df, partitions, report)
        if report.inserted or report.updated or notes:
            batches = [*base.batches, *segments]
            superseded = [*base.superseded, *report.losers]
            new_version = replace(
                base,
                number=version_number,
                batches=batches,
                superseded=superseded,
                notes=base.notes | notes,
            )
            self._commit(
                replace(new_version, rebuilt_in=version_number)
                if removed
                else new_version
            )
        return report

    def _contests(
        self,
        source_df: DataFrame,
        batch_metrics: dict,
        target_df: DataFrame,
        order: Sequence[str],
        ties_replace: bool,
    ) -> DataFrame:
        """Join source and target on the key, setting ``offer_wins`` where the source row takes precedence.

        Only the columns needed for this are read. If ``batch_metrics`` show the source is too large to broadcast,
        the target is first reduced with a Bloom filter, so data movement scales with the batch and not the table.
        """
        if batch_metrics["key_bytes"] <= BROADCAST_BYTES.value(self.spark):
            source_df = broadcast(source_df)
        else:
            projected_df = target_df.select(
                *dict.fromkeys([*self.key, *order, WRITTEN_IN])
            )
            candidates_df = bloom_prefilter(
                projected_df, source_df, self.key, batch_metrics["keys"]
            )
            target_df, target_metrics = materialize_with_metrics(
                candidates_df, bytes=estimate_total_bytes(candidates_df.schema)
            )
            target_df = broadcast_if_small(target_df, target_metrics["bytes"])
        order_expr = f"struct({comma_separated(['0', *order])})"
        source_df = source_df.selectExpr(*self.key, f"{order_expr} AS offered")
        target_df = target_df.selectExpr(
            *self.key, f"{order_expr} AS stored", WRITTEN_IN
        )
        update_condition = "offered >= stored" if ties_replace else "offered > stored"
        return null_safe_join(source_df, target_df, self.key).selectExpr(
            "*", f"{update_condition} AS offer_wins"
        )

    def _record_losers(
        self, superseded_df: DataFrame, partitions: Sequence[int], report: MergeReport
    ) -> MergeReport:
        size_exprs = (
            f"sum(if({self._calendar.part} = {partition}, {estimate_row_bytes(self._identity())}, 0))"
            for partition in partitions
        )
        segments, metrics = self._write_pieces(
            superseded_df,
            report.version_before + 1,
            updated="count_if(offer_wins)",
            kept="count_if(NOT offer_wins)",
            sizes=f"array({comma_separated(size_exprs)})",
        )
        updated = metrics["updated"]
        kept = metrics["kept"]
        partition_bytes = dict(zip(partitions, metrics["sizes"]))
        delete_segments = [
            segment._replace(size=partition_bytes[segment.part]) for segment in segments
        ]
        return replace(
            report,
            inserted=report.inserted - updated - kept,
            updated=updated,
            kept=kept,
            losers=delete_segments,
        )

    def _write_pieces(
        self,
        df: DataFrame,
        version_number: int,
        num_files: int = 0,
        **metric_exprs: str,
    ) -> tuple[list[PartitionSegment], dict]:
        """Write one segment per partition, sorted by key. Return the segments and metrics, including ``dates``.

        If ``num_files`` is given, the rows are range-partitioned by key into that many files.
        """
        folder = self._new_folder()
        partitioned_df = df.selectExpr(
            "*", f"{self._calendar.part} AS {_PARTITION_COLUMN}"
        )
        partitioned_df = (
            partitioned_df.repartitionByRange(num_files, *self.key)
            if num_files
            else rebalance_by_column(partitioned_df, _PARTITION_COLUMN)
        )
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *self.key)
        metrics = self._write_folder(
            sorted_df,
            folder,
            _PARTITION_COLUMN,
            dates=self._calendar.all_dates,
            **metric_exprs,
        )
        partitions = sorted({date[0] for date in metrics["dates"]})
        return [
            PartitionSegment(
                version_number, partition, f"{folder}/{_PARTITION_COLUMN}={partition}"
            )
            for partition in partitions
        ], metrics

    def _stored(
        self,
        version: KeyedVersion,
        partitions: Collection[int] = ALL_PARTITIONS,
        **audit_columns: DataType,
    ) -> DataFrame:
        """Read all rows in the given partitions, including superseded rows."""
        schema = build_schema(
            StructType.fromJson(version.schema), **audit_columns | {WRITTEN_IN: INT}
        )
        batches_df = self._read_pieces(
            schema, _filter_segments(version.batches, partitions)
        )
        if version.snapshot is None:
            return batches_df
        snapshot_df = (
            self.spark.read.schema(schema)
            .parquet(version.snapshot)
            .withColumn(WRITTEN_IN, lit(1))
        )
        if (uncompacted := set(partitions) - set(version.folded)) != ALL_PARTITIONS:
            snapshot_df = snapshot_df.where(self._calendar.in_parts(uncompacted))
        return snapshot_df.unionByName(batches_df) if version.batches else snapshot_df

    def _live(self, version: KeyedVersion, **audit_columns: DataType) -> DataFrame:
        """Read the live rows. The smallest delete sets are broadcast together; only other partitions are shuffled."""

        def read_partitions(partitions: Collection[int]) -> DataFrame:
            return self._without(
                _filter_segments(version.superseded, partitions),
                self._stored(version, partitions, **audit_columns),
            )

        delete_sizes = _bytes_by_partition(version.superseded).most_common()[::-1]
        running_totals = accumulate(size for _, size in delete_sizes)
        broadcast_limit = BROADCAST_BYTES.value(self.spark)
        to_shuffle = {
            partition
            for (partition, _), total in zip(delete_sizes, running_totals)
            if total > broadcast_limit
        }
        return (
            read_partitions(ALL_PARTITIONS - to_shuffle).unionByName(
                read_partitions(to_shuffle)
            )
            if to_shuffle
            else read_partitions(ALL_PARTITIONS)
        )

    def _without(
        self, delete_segments: Sequence[PartitionSegment], df: DataFrame
    ) -> DataFrame:
        return (
            null_safe_join(
                df, self._keys(delete_segments), self._identity().names, "anti"
            )
            if delete_segments
            else df
        )

    def _keys(self, delete_segments: Sequence[PartitionSegment]) -> DataFrame:
        return broadcast_if_small(
            self._read_pieces(self._identity(), delete_segments),
            sum(segment.size for segment in delete_segments),
        )

    def _read_pieces(
        self, columns: StructType, segments: Iterable[PartitionSegment]
    ) -> DataFrame:
        return self._read_folders(columns, *(segment.folder for segment in segments))

    def _identity(self) -> StructType:
        """Return the schema of the columns that uniquely identify a stored row."""
        return build_schema(
            (self._declared[name] for name in self.key), **{WRITTEN_IN: INT}
        )


def read_table_key(spark: SparkSession, path: str) -> list[str] | None:
    """Return the key columns of the keyed table at ``path``, or None if it does not exist."""
    return VersionedStore(spark, path, KeyedVersion).version().key


def open_keyed_table(spark: SparkSession, path: str) -> KeyedTable | None:
    """Open the keyed table at ``path`` with its stored key and schema, or return None if it does not exist."""
    version = VersionedStore(spark, path, KeyedVersion).version()
    return (
        KeyedTable(spark, path, version.key, StructType.fromJson(version.schema))
        if version.number
        else None
    )


def refresh_aggregate(
    target: KeyedTable, source: KeyedTable, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh ``target`` to ``aggregate(source)``, recomputing and writing only the changed groups.

    ``aggregate`` must group by the target's key. The target records the last source version processed, so a refresh
    can follow any number of merges, and repeating it is a no-op.
    """
    if source.key[0] not in target.key or not set(target.key) <= set(source.key):
        raise ValueError(
            f"the groups must be made of the key columns {source.key}, the first among them"
        )
    current = source.version()
    last_processed = target.version().notes.get("source_version", 0)
    if last_processed >= current.changed_in:
        return
    if not last_processed or last_processed < current.rebuilt_in:
        target.rebuild(aggregate(source.read(current)), source_version=current.number)
        return
    changed_keys_df = source.read_changes(last_processed, current).select(*target.key)
    target.upsert(
        aggregate(source.read_groups(changed_keys_df, current)),
        source_version=current.number,
    )


def _filter_segments(
    segments: Iterable[PartitionSegment], partitions: Collection[int]
) -> list[PartitionSegment]:
    return [segment for segment in segments if segment.part in partitions]


def _bytes_by_partition(delete_segments: Iterable[PartitionSegment]) -> Counter[int]:
    return sum(
        (Counter({segment.part: segment.size}) for segment in delete_segments),
        Counter(),
    )


def _replace_partition_segments(
    current: KeyedVersion,
    base: KeyedVersion,
    partition: int,
    segments: Sequence[PartitionSegment],
) -> KeyedVersion:
    """Return the next version, with ``segments`` replacing the segments that ``base`` had for the partition."""
    if current.rebuilt_in > base.number:
        raise RuntimeError("the table was rebuilt during its compaction")
    replaced = set(_filter_segments([*base.batches, *base.superseded], [partition]))
    compacted = [segment._replace(is_compact=True) for segment in segments]
    return replace(
        current,
        number=current.number + 1,
        compactions=list(range(current.changed_in + 1, current.number + 2)),
        folded=sorted({*current.folded, partition}),
        batches=[segment for segment in current.batches if segment not in replaced]
        + compacted,
        superseded=[
            segment for segment in current.superseded if segment not in replaced
        ],
    )
