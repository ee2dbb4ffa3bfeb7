"""Read and write CSV export files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skystrata.functions.sql import quoted
from skystrata.operators.joins import Lookup
from skystrata.operators.ordered import OrderedGroups, running_sum
from skystrata.runtime.scratch import materialize

CRLF = "\r\n"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_FILE_ID_PATH_PATTERN = quoted(r"/file_id=(-?\d+)/[^/]+$")


def read_export_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Recursively read the files at ``path`` into ``file_id``, ``line_no``, ``line_text`` and ``file_path``.

    Files are numbered in path order, except that files in a ``file_id=N`` directory are the parts of export N,
    ordered by name. Large files are split across tasks, so ``line_no`` preserves line order within an export but
    is not contiguous. If ``line_sep`` is omitted, CR, LF and CRLF are all treated as line separators.
    """
    lines = materialize(
        spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS split_start",
            f"monotonically_increasing_id() % {_ROWS_PER_TASK} AS place",
            "value AS line_text",
        )
    )
    split_key = ["file_path", "split_start"]
    splits = OrderedGroups.of_all(lines.select(*split_key).distinct(), split_key)
    numbered_splits = splits.scan(
        file_no=running_sum("int(split_start = 0)"), split_no=running_sum("1")
    ).with_columns(
        file_id=f"coalesce(try_cast(regexp_extract(file_path, {_FILE_ID_PATH_PATTERN}) AS BIGINT), file_no)"
    )
    line_no_expr = f"split_no * {_ROWS_PER_TASK} + place AS line_no"
    return (
        Lookup(numbered_splits.rows(), split_key)
        .join(lines)
        .selectExpr("file_id", line_no_expr, "line_text", "file_path")
    )


def write_export_files(
    lines: DataFrame, path: str, part_lines: int = 1_000_000
) -> None:
    """Write lines as CSV files with CRLF line endings to a new directory readable by ``read_export_lines``.

    Each export is written as one file, but may be split across tasks if its line numbers exceed ``part_lines``.
    """
    partitioned_df = lines.repartitionByRange(
        "file_id", expr(f"line_no DIV {part_lines}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line_text"
    )
    sorted_df.write.partitionBy("file_id").text(path, lineSep=CRLF)
