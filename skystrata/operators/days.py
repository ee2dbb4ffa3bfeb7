"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from skystrata.functions.sql import comma_separated


def fill_missing_dates(
    df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    end_date: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing date per key, up to ``end_date`` or, by default, the key's last date.

    Each row is exploded over the gap that follows it, avoiding a calendar join. Rows with a null date are dropped.
    """
    next_date = f"lead({date_column}) OVER (PARTITION BY {comma_separated(key_columns)} ORDER BY {date_column})"
    gap_end = coalesce(
        expr(f"{next_date} - 1"), date_column if end_date is None else end_date
    )
    value_exprs = [
        f"if(_day = {date_column}, {name}, NULL) AS {name}"
        for name in df.columns
        if name not in (*key_columns, date_column)
    ]
    return (
        df.withColumn("_until", gap_end)
        .selectExpr(
            "*", f"explode(sequence(0, datediff(_until, {date_column}))) AS _days_after"
        )
        .selectExpr("*", f"{date_column} + _days_after AS _day")
        .selectExpr(*key_columns, f"_day AS {date_column}", *value_exprs)
    )
