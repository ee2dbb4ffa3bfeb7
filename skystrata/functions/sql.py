"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased Columns for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def hash_columns(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of the columns. Equal values need matching data types to produce the same hash."""
    return f"xxhash64({comma_separated(columns)})"


def null_safe_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash that accounts for null positions, since Spark's built-in hash skips nulls."""
    return hash_columns(f"{name}, {name} IS NULL" for name in columns)


def quoted(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"CAST(array({comma_separated(map(quoted, values))}) AS ARRAY<STRING>)"
