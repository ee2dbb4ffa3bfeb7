"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import io
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from skystrata.sources import datasets


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for dataset in datasets.ALL:
        connection.read_parquet(dataset.path(data_dir)).create_view(dataset.name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _arrow_to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class ReadCounter:
    """Wraps a DataFrame, exposed as ``rows``, and counts the rows read from it across all jobs."""

    def __init__(self, df: DataFrame):
        self._counter = counter = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def rows_read(self) -> int:
        return self._counter.value


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        full_key = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(value, float) else (not_null, value)
            for not_null, value in full_key
        ], full_key

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, allow_extra_columns: bool = False
) -> None:
    """Assert that ``df`` has the DuckDB query's rows and, unless ``allow_extra_columns``, exactly its columns."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    if not allow_extra_columns:
        assert df.columns == expected.column_names
    actual_rows = collect_rows(df, *expected.column_names)
    expected_rows = _arrow_to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
