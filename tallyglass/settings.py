"""Size thresholds that control how work is distributed across a cluster.

Each is read from the session at planning time and can be set with `--conf` or `spark.conf.set`.
They affect performance only, never results.
"""

import contextlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: keys with at most this many rows are never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.tallyglass.hotKeyRows", 20_000)

# Maximum row count of a broadcast lookup table.
BROADCAST_ROWS = Setting("spark.tallyglass.broadcastRows", 500_000)

# Maximum in-memory size of a broadcast lookup table, in bytes.
BROADCAST_BYTES = Setting("spark.tallyglass.broadcastBytes", 32 << 20)

# CSV files up to this size in bytes are read whole; larger files are split across tasks.
SPLIT_FILE_BYTES = Setting("spark.tallyglass.splitFileBytes", 8 << 20)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = Setting(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), aqe_partitions.get(spark)
    )


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to fully utilize the cluster."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


@contextlib.contextmanager
def applied(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
