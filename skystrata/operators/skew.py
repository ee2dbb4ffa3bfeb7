"""Skew detection: find hot keys, which have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skystrata.functions.sql import hash_columns, comma_separated
from skystrata.runtime.settings import HOT_KEY_ROWS

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Any key outside the top 2,000 accounts for less than 0.05% of the rows.
_MAX_HOT_KEYS = 2_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, each mapped to the estimated number of tasks needed for its rows.

    ``other_tasks`` is the estimate for all remaining keys combined.
    """

    tasks: dict[int, float]
    other_tasks: float = 0

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def include(self, key: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows whose ``key`` is hot."""
        return (
            f"{hash_columns(key)} IN ({comma_separated(map(str, self.tasks))})"
            if self
            else "false"
        )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a sample. Callers use them to choose a plan, never to compute a result."""
    row_threshold = HOT_KEY_ROWS.value(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    counts_df = (
        df.selectExpr(f"{hash_columns(key)} AS key_hash")
        .sample(fraction, seed=1)
        .rollup("key_hash")
        .count()
    )
    estimates_df = counts_df.selectExpr(
        "key_hash", f"count / {row_threshold * fraction}D AS tasks"
    )
    top_keys_df = (
        estimates_df.where("tasks >= 1").orderBy(desc("tasks")).limit(_MAX_HOT_KEYS + 1)
    )
    tasks_by_hash = dict(map(tuple, top_keys_df.collect()))
    # Hashes are never null, so the null key is the rollup's grand total.
    total_tasks = tasks_by_hash.pop(None, 0)
    return HotKeys(tasks_by_hash, total_tasks - sum(tasks_by_hash.values()))
