"""Run Python functions over Arrow batches of text with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from skystrata.runtime.filesystem import Location
from skystrata.runtime.scratch import scratch_folder

# Intermediate arrays use tens of times as much memory as the input slice.
SLICE_BYTES = 2 * 1024**2

TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"
# A task buffers several batches off-heap in both the JVM and the Python worker. A batch ends with the first row that
# takes it over this limit, so it almost always fits in one slice.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = SLICE_BYTES * 7 // 8
_PACKAGE_DIR = Path(__file__).parents[1]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: pa.Schema,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``text`` and return a struct column. Only ``text`` and ``extra_cols`` leave the JVM.

    ``func`` takes a slice of non-null texts and the matching rows of ``extra_cols``, and returns one sequence per
    field of ``schema``.
    """
    _configure_executors(spark)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        slice_results = (
            func(texts[row_slice], *(column[row_slice] for column in extra_arrays))
            for row_slice in slice_by_bytes(texts, slice_bytes)
        )
        results = pa.concat_arrays(
            [
                build_record_batch(columns, schema).to_struct_array()
                for columns in slice_results
            ]
        )
        _release_memory()
        return results

    return arrow_udf(process_batch, from_arrow_schema(schema))(
        expr(TEXT_EXPR), *extra_cols
    )


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Map each partition to any number of rows. ``func`` yields output batches, each as one sequence per field."""
    _configure_executors(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield build_record_batch(columns, schema)
            _release_memory()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices with at most ``slice_bytes`` of text. An oversized row gets its own slice."""
    return slice_by_total_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows regardless of input batch size, flushing once the buffered text reaches ``target_bytes``."""
    buffer = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            buffer.append(batch[row_slice])
            if sum(chunk["text"].nbytes for chunk in buffer) >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def _release_memory() -> None:
    """Release unused memory. Arrow and NumPy each retain their peak allocation, which adds up in a reused worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _configure_executors(spark: SparkSession) -> None:
    """Ship this package to executors in case it is not installed, and set the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(_PACKAGE_DIR.parent)),
                module_path.read_bytes(),
            )
    archive_location = Location(spark, f"{scratch_folder(spark)}.zip")
    archive_location.create(archive.getvalue())
    spark.sparkContext.addPyFile(archive_location.resolve())
