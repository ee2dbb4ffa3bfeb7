"""Tuning thresholds read from the Spark configuration. They affect execution plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured in-memory size for broadcasting one side of a join.
BROADCAST_BYTES = Setting("spark.skystrata.broadcastBytes", 64 * 1024**2)
# Row count at which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.skystrata.hotKeyRows", 100_000)
# On-disk bytes per core that a file stream reads in one micro-batch. The default is a few minutes of work, so a
# task that times out has still committed some progress.
BATCH_BYTES_PER_CORE = Setting("spark.skystrata.batchBytesPerCore", 128 * 1024**2)
# Number of state store partitions, fixed on a stream's first run; 0 means one per core.
STATE_PARTITIONS = Setting("spark.skystrata.statePartitions", 0)
