"""Parquet readers with explicit schemas, which avoid schema inference jobs and read missing columns as null."""

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skystrata.runtime.filesystem import Location
from skystrata.runtime.settings import BATCH_BYTES_PER_CORE

_MIN_SPLIT_BYTES = 4 * 1024**2
_CPU_BOUND_BYTES_PER_TASK = 256 * 1024


def read_parquet(spark: SparkSession, columns: StructType, *paths: str) -> DataFrame:
    """Recursively read the files currently at ``paths``; return an empty DataFrame if no paths are given."""
    if not paths:
        null_exprs = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in columns
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    # Spark treats scans with the same paths and options as identical, even if files were added between them.
    reader = spark.read.schema(columns).option("scanId", uuid.uuid4().hex)
    return reader.parquet(*paths, recursiveFileLookup=True)


def ensure_parallelism(df: DataFrame, *paths: str) -> DataFrame:
    """Repartition a DataFrame read from ``paths`` if the scan would leave cores idle.

    Spark sizes partitions by bytes on disk, which yields too few tasks for small tables with CPU-intensive payloads
    or text. Tables large enough to use all cores are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_bytes = sum(Location(spark, path).size() for path in paths)
    if input_bytes >= cores * _MIN_SPLIT_BYTES:
        return df
    num_splits = max(len(read_parquet(spark, df.schema, *paths).inputFiles()), 1)
    num_partitions = min(math.ceil(input_bytes / _CPU_BOUND_BYTES_PER_TASK), cores)
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def stream_parquet(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Stream a Parquet file or all files under a directory; fail fast if the path does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"the stream source {path} cannot be reached")
    batch_bytes = (
        BATCH_BYTES_PER_CORE.value(spark) * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(columns).option("maxBytesPerTrigger", batch_bytes)
    # The file stream source accepts only a directory or a glob, so match a single file with the glob "{name}".
    source = (
        location.path
        if location.is_folder()
        else re.sub(r"[^/]+$", r"{\g<0>}", location.path)
    )
    return reader.parquet(source, recursiveFileLookup=True)
