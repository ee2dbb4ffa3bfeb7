"""Select one row or value per key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from skystrata.functions.sql import hash_columns, comma_separated, aliased_columns


def group_by_key(df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by ``key`` for struct aggregates, for which Spark uses sort-based aggregation.

    The key's hash is the first grouping column, so most sort comparisons only need to compare one number.
    """
    return df.groupBy(*aliased_columns(_key_hash=hash_columns(key)), *key)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by ``order``, along with ``aggregates`` over all of that key's rows.

    Null keys are treated as equal. The result does not depend on the order of the input.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    latest_expr = f"max(struct({comma_separated([*order, *other_cols])}))"
    columns = [name if name in key else f"_newest.{name}" for name in df.columns]
    return (
        group_by_key(df, key)
        .agg(*aliased_columns(_newest=latest_expr, **aggregates))
        .selectExpr(*columns, *aggregates)
    )


def most_frequent(value: str, count: str) -> str:
    """Return a SQL aggregate for the non-null value with the highest ``count``; ties go to the smallest value."""
    return (
        f"min_by({value}, struct(-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )
