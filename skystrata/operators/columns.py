"""Helpers to avoid repeated evaluation of column expressions."""

from pyspark.sql import DataFrame


def with_non_inlined_column(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column, preventing Catalyst from inlining it into the filters and lambdas that use it.

    Catalyst inlines plain projections but never a generator, and this one yields exactly one row per input row.
    """
    return df.selectExpr("*", f"explode(array({expr})) AS {name}")
