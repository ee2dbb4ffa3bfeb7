"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession

from skystrata.functions.sql import aliased_columns
from skystrata.runtime.filesystem import Location


def scratch_folder(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``, whose content lasts as long as the application."""
    return (
        _get_app_scratch_dir(spark, _resolve_checkpoint_dir(spark)).unique_child().path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` now and checkpoint them in ``spark.checkpoint.dir``, which cuts their lineage."""
    _resolve_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with the named aggregate metrics observed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_columns(**metrics))),
        observation.get,
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet, so readers of wide rows benefit from column pruning."""
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that runs several actions on them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@lru_cache(maxsize=1)
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> Location:
    return Location(spark, shared_folder).make_temporary_folder("skystrata-")


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory and set it on the context if unset. Optional only in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skystrata-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
