"""File layout optimization for data skipping on multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from skystrata.functions.sql import aliased_columns

# A row's part-file number. Only valid for rows read directly from the output of a single Spark write.
FILE_NUMBER = (
    "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
)

_SAMPLE_ROWS = 10_000


def cluster_by_columns(
    df: DataFrame, columns: Sequence[str], files: int, key: Sequence[str]
) -> DataFrame:
    """Cluster rows into ``files`` evenly sized partitions that each cover a narrow range of every column.

    Uses sort-tile packing: each column but the last is split into quantile buckets, and rows are
    range-partitioned by their buckets and then the last column. A hash of ``key`` breaks ties, so a value
    with too many rows for one file is spread over several.
    """
    *bucket_cols, last_col = columns
    num_buckets = max(1, round(files ** (1 / len(columns))))
    tile = [
        _bucket_index(col(name), edges)
        for name, edges in _compute_bucket_boundaries(
            df, bucket_cols, num_buckets
        ).items()
    ]
    return df.repartitionByRange(
        files, *tile, last_col, xxhash64(*key)
    ).sortWithinPartitions(last_col, *bucket_cols)


def rebalance_by_column(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so that rare values do not produce a small file per task.

    Adaptive query execution (AQE) splits skewed partitions. This is a no-op when AQE is disabled.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", column) if aqe_enabled else df


def compute_file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and min/max values for ``columns``."""
    bounds = {
        f"{bound}_{name}": f"{bound}({name})"
        for name in columns
        for bound in ("min", "max")
    }
    value_counts_df = df.groupBy(
        *aliased_columns(file_no=FILE_NUMBER), *columns
    ).count()
    return value_counts_df.groupBy("file_no").agg(
        *aliased_columns(row_count="sum(count)", **bounds)
    )


def _compute_bucket_boundaries(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list]:
    """Estimate quantile boundaries for each column, of any type, from a fixed-size sample."""
    if not columns or num_buckets == 1:
        return {}
    sample_df = df.select(*columns).sample(
        _SAMPLE_ROWS / max(df.count(), _SAMPLE_ROWS), seed=1
    )
    sorted_df = sample_df.agg(
        *aliased_columns(
            **{name: f"sort_array(collect_list({name}))" for name in columns}
        )
    )
    steps = f"sequence(1, {num_buckets - 1})"
    quantiles = {
        name: f"transform({steps}, step -> get({name}, int(size({name}) * step / {num_buckets})))"
        for name in columns
    }
    edges = sorted_df.select(*aliased_columns(**quantiles)).first()
    return {name: sorted(set(edges[name]) - {None}) for name in columns}


def _bucket_index(value: Column, edges: list, offset: int = 0) -> Column:
    """Count the sorted ``edges`` at or below ``value`` using binary search. Nulls map to bucket 0."""
    if not edges:
        return lit(offset)
    mid = len(edges) // 2
    upper_index = _bucket_index(value, edges[mid + 1 :], offset + mid + 1)
    return when(value >= edges[mid], upper_index).otherwise(
        _bucket_index(value, edges[:mid], offset)
    )
