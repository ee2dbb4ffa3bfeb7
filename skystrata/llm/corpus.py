"""Readers for the tables in a corpus directory: ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession

from skystrata.runtime.parquet import ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )
