"""Skew-tolerant window functions for ordered groups that may be too large for one task.

A standard window sends each group to one task. Here, hot groups are instead range-partitioned into blocks of
consecutive rows. Each block gets its own window, plus a carry value that summarizes the other blocks of its
group. All other groups use a standard window, with the task count scaled to their row count. Results are exact
either way; the sample used to detect hot groups and estimate row counts only affects the execution plan.

    OrderedGroups.of(legs, key=["tail_num"], order=["crs_dep_time"]).scan(leg_no=running_sum("1")).rows()
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from skystrata.functions.sql import (
    column_map,
    hash_columns,
    comma_separated,
    aliased_columns,
)
from skystrata.operators.joins import Lookup
from skystrata.operators.skew import find_hot_keys
from skystrata.runtime.scratch import materialize

_BLOCK = "_block"
_EVERY_ROW = "_every_row"
_GROUP_HASH = "_group_hash"
_MAX_BLOCKS = 50_000


class WindowScan(NamedTuple):
    """SQL templates for computing a window function of ``value`` block by block.

    ``within`` is the window function itself. ``summary`` aggregates a block to one value, ``carry`` derives each
    block's carry value from its group's summaries, and ``combined`` merges the carry value with ``within``.
    """

    value: str
    within: str
    summary: str
    carry: str
    combined: str = "coalesce({within}, {carry})"


def running_sum(value: str) -> WindowScan:
    """Build a scan for the group's cumulative sum, including the current row. Nulls count as 0."""
    return WindowScan(
        value,
        within="sum(coalesce({value}, 0)) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        summary="sum({value})",
        carry="sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        combined="{within} + coalesce({carry}, 0)",
    )


def lag_non_null(value: str) -> WindowScan:
    """Build a scan that returns the previous non-null value."""
    lag_expr = "lag({value}) IGNORE NULLS OVER ({window})"
    last_non_null = (
        "max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    )
    return WindowScan(value, within=lag_expr, summary=last_non_null, carry=lag_expr)


def lead_non_null(value: str) -> WindowScan:
    """Build a scan that returns the next non-null value."""
    lead_expr = "lead({value}) IGNORE NULLS OVER ({window})"
    first_non_null = (
        "min_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    )
    return WindowScan(value, within=lead_expr, summary=first_non_null, carry=lead_expr)


def forward_fill(value: str) -> WindowScan:
    """Build a scan that fills nulls with the previous non-null value."""
    scan = lag_non_null(value)
    return scan._replace(within=f"coalesce({{value}}, {scan.within})")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``, ascending with nulls first. Expressions are SQL strings."""

    key: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        ignore_copies: bool = False,
    ) -> Self:
        """Group ``df`` and split hot groups into blocks. ``df`` is read more than once and should be cheap to read.

        ``order`` must be unique within each group. Exact duplicates cannot be split across blocks; if they do not
        affect the result, set ``ignore_copies`` to deduplicate the hot groups.
        """
        hot_df, hot_keys = None, find_hot_keys(df, key)
        if hot_keys:
            hot_df = df.where(hot_keys.include(key))
            df = df.where(f"NOT {hot_keys.include(key)}")
            num_blocks = min(math.ceil(2 * sum(hot_keys.tasks.values())), _MAX_BLOCKS)
            hot_df = (
                hot_df.distinct() if ignore_copies else hot_df
            ).repartitionByRange(num_blocks, *key, *order)
            # Range boundaries are sampled, so checkpoint the block IDs before anything depends on them.
            hot_df = materialize(
                hot_df.withColumn(_BLOCK, spark_partition_id())
            ).repartitionById(num_blocks, _BLOCK)
        # Sorting by a hash first reduces most comparisons to a single number. Storing it as a column lets all scans
        # share one sort.
        ordinary_df = _repartition_by_key(df, key, hot_keys.other_tasks).withColumn(
            _GROUP_HASH, expr(hash_columns(key))
        )
        return cls(key, order, ordinary_df, hot_df)

    @classmethod
    def of_all(cls, df: DataFrame, order: Sequence[str]) -> Self:
        """Materialize ``df`` once and treat it as a single group, split into blocks if it is hot."""
        return cls.of(
            materialize(df.withColumn(_EVERY_ROW, lit(0))), [_EVERY_ROW], order
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        ordinary_df = self._ordinary.drop(_GROUP_HASH)
        df = (
            ordinary_df
            if self._hot is None
            else ordinary_df.unionByName(self._hot.drop(_BLOCK))
        )
        return df.drop(_EVERY_ROW)

    def with_columns(self, **exprs: str) -> Self:
        return self._transform(lambda df: df.withColumns(column_map(**exprs)))

    def where(self, condition: str) -> Self:
        return self._transform(lambda df: df.where(condition))

    def scan(self, **scans: WindowScan) -> Self:
        """Add a column for each named scan. Scans run in one pass, so they cannot reference each other's results."""
        groups = self.with_columns(**{name: scan.value for name, scan in scans.items()})
        window = _window_spec([_GROUP_HASH, *self.key], self.order)
        results = {
            name: scan.within.format(value=name, window=window)
            for name, scan in scans.items()
        }
        hot_df = None if self._hot is None else groups._scan_blocks(scans)
        return replace(
            self,
            _ordinary=groups._ordinary.withColumns(column_map(**results)),
            _hot=hot_df,
        )

    def _transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(
            self,
            _ordinary=func(self._ordinary),
            _hot=None if self._hot is None else func(self._hot),
        )

    def _scan_blocks(self, scans: Mapping[str, WindowScan]) -> DataFrame:
        block_key = [_BLOCK, *self.key]
        summaries, carries, results = {}, {}, {}
        for name, scan in scans.items():
            window_expr = scan.within.format(
                value=name, window=_window_spec(block_key, self.order)
            )
            summaries[name] = scan.summary.format(
                value=name, order=comma_separated(self.order)
            )
            carries[f"_carried_{name}"] = scan.carry.format(
                value=name, window=_window_spec(self.key, [_BLOCK])
            )
            results[name] = scan.combined.format(
                within=window_expr, carry=f"_carried_{name}"
            )
        carry_df = (
            self._hot.groupBy(*block_key)
            .agg(*aliased_columns(**summaries))
            .select(*block_key, *aliased_columns(**carries))
        )
        return (
            Lookup(carry_df, block_key)
            .join(self._hot)
            .withColumns(column_map(**results))
            .drop(*carries)
        )


def _repartition_by_key(
    df: DataFrame, key: Sequence[str], num_tasks: float
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count to ``num_tasks`` if that exceeds the parallelism.

    By default, Spark sizes partitions by compressed bytes, a small fraction of the memory needed to sort them,
    and never creates more than ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return df.repartition(*key)
    return df.repartition(
        max(min(math.ceil(num_tasks), _MAX_BLOCKS), shuffle_partitions), *key
    )


def _window_spec(key: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {comma_separated(key)} ORDER BY {comma_separated(order)}"
