"""Approximate frequent keys (heavy hitters) using a fixed number of counters.

This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With ``num_counters``
counters over n rows, a key's estimate is never above its true count, and at most n / (num_counters + 1) below it,
regardless of how the rows were batched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skystrata.functions.sql import aliased_columns


def update_summary(
    summary_df: DataFrame, batch_df: DataFrame, key: Sequence[str], num_counters: int
) -> DataFrame:
    """Merge a batch into the summary, returning the ``key`` columns and ``estimated_rows``."""
    decrement = f"if(count(*) OVER () > {num_counters}, min(counted) OVER (), 0)"
    return (
        batch_df.selectExpr(*key, "1L AS estimated_rows")
        .unionByName(summary_df)
        .groupBy(*key)
        .agg(*aliased_columns(counted="sum(estimated_rows)"))
        .orderBy(desc("counted"), *key)
        .limit(num_counters + 1)
        .selectExpr(*key, f"counted - {decrement} AS estimated_rows")
        .where("estimated_rows > 0")
    )
