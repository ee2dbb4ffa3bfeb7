"""Spark session configuration, concurrent job submission and timeouts."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.2
_deadline: ContextVar[float | None] = ContextVar("deadline", default=None)


def session_builder() -> SparkSession.Builder:
    """The recommended settings. Master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("skystrata")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike the default INT96, this type has statistics, so time filters skip files.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # A stream blocked on its source must not also block the task that stops it.
        .config("spark.sql.streaming.stopTimeout", "60s")
        # Keyed tables have one directory per batch and month, few enough that driver-side listing is faster than a job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "128")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A refresh generates more classes than the default codegen cache holds, and every micro-batch reuses them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs and streams after ``seconds`` and raise ``TimeoutError``."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        finished.wait(seconds)
        while not finished.is_set():
            sc.cancelJobsWithTag(tag)
            finished.wait(_CANCEL_INTERVAL_SECONDS)

    token = _deadline.set(time.monotonic() + seconds)
    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if get_remaining_seconds() <= 0:
            raise TimeoutError(f"not finished within {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
        _deadline.reset(token)


def get_remaining_seconds() -> float | None:
    """Return the seconds remaining in the enclosing ``time_limit``, or ``None`` if there is none."""
    deadline = _deadline.get()
    return None if deadline is None else deadline - time.monotonic()
