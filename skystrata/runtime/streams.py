"""Run streaming queries with the ``availableNow`` trigger for scheduled refreshes."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from skystrata.runtime.filesystem import Location
from skystrata.runtime.session import get_remaining_seconds
from skystrata.runtime.settings import STATE_PARTITIONS

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_WAIT_SECONDS = 0.01

_settings_lock = threading.Lock()


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Pass each new micro-batch to ``write_batch``, and return once all available input is processed.

    ``write_batch`` also receives a batch name that is stable across replays and unique across checkpoints, so sinks
    can use it as an idempotency key for exactly-once writes.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            (Location(spark, checkpoint_dir) / "metadata").read_text()
        )["id"]
        write_batch(batch_df, f"{query_id}-{batch_id:010d}")

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with nullcontext() if output_mode == "append" else _override_state_settings(spark):
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir)
    try:
        timeout = get_remaining_seconds()
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(max(timeout, _MIN_WAIT_SECONDS)):
            raise TimeoutError(f"the stream at {checkpoint_dir} ran out of time")
    finally:
        query.stop()


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override session settings for a stateful query, which copies them on startup.

    State is kept off-heap in RocksDB unless the user configured a provider. State partitions are never coalesced and
    each opens its own store, so the session's shuffle partition count, sized for the largest table, is overridden.
    """
    num_partitions = (
        STATE_PARTITIONS.value(spark) or spark.sparkContext.defaultParallelism
    )
    with _settings_lock:
        overrides = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        _apply_settings(spark, overrides)
        try:
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
