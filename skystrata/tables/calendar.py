"""Date partitioning for keyed tables, and predicates for pruning by date."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql.types import StructType

from skystrata.functions.sql import comma_separated
from skystrata.schema import INT

# Nulls and values outside 0 to _LAST map to OTHER, so dirty data cannot inflate the number of distinct dates.
OTHER, _LAST = -1, 63
ALL_PARTITIONS = frozenset(range(OTHER, _LAST + 1))


@dataclass(frozen=True)
class Calendar:
    """Date partitioning on up to two leading INT key columns, such as month and day. The first is the partition key."""

    columns: Sequence[str]

    @classmethod
    def of(cls, key_columns: Sequence[str], schema: StructType) -> "Calendar":
        return cls(
            list(takewhile(lambda name: schema[name].dataType == INT, key_columns[:2]))
        )

    @property
    def part(self) -> str:
        return _partition_value_expr(self.columns[0]) if self.columns else f"({OTHER})"

    @property
    def all_dates(self) -> str:
        """SQL aggregate that collects the distinct dates (a few thousand at most) as arrays, partition value first."""
        return f"collect_set(array({comma_separated([self.part, *map(_partition_value_expr, self.columns[1:])])}))"

    def in_parts(self, partitions: Collection[int]) -> str:
        """Build a predicate for ``partitions`` that supports Parquet pushdown and never evaluates to null."""
        return (
            _in_predicate(self.columns[0], partitions)
            if self.columns
            else str(OTHER in partitions)
        )

    def on_dates(self, dates: Iterable[Sequence[int]]) -> str:
        """Build a null-safe pushdown predicate for the dates collected by ``all_dates``."""
        days_by_partition = defaultdict(list)
        for partition, *day in dates:
            days_by_partition[partition] += day
        if len(self.columns) < 2:
            return self.in_parts(days_by_partition)
        predicates = (
            f"{self.in_parts([partition])} AND {_in_predicate(self.columns[1], days_by_partition[partition])}"
            for partition in sorted(days_by_partition)
        )
        return " OR ".join(predicates) or "false"


def _partition_value_expr(column: str) -> str:
    return f"if({column} BETWEEN 0 AND {_LAST}, {column}, {OTHER})"


def _in_predicate(column: str, values: Collection[int]) -> str:
    predicates = (
        [f"{column} IS NULL OR {column} < 0 OR {column} > {_LAST}"]
        if OTHER in values
        else []
    )
    if in_range_values := sorted(set(values) - {OTHER}):
        predicates.append(
            f"{column} IS NOT NULL AND {column} IN ({comma_separated(map(str, in_range_values))})"
        )
    return f"({' OR '.join(predicates) or 'false'})"
