"""Replay stored rows through a streaming job in arrival order, for example to backfill."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.ordering import split_by_range
from tallyglass.settings import shuffle_partitions
from tallyglass.streaming.job import StreamJob
from tallyglass.workspace import scratch_path

REPLAY_ROUNDS = 3

_ROWS_PER_STATE_PARTITION = 10_000


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, num_rounds: int = REPLAY_ROUNDS
) -> DataFrame:
    """Replay `df` through a job in rounds ordered by `arrival_col` and return the final result.

    The job stops after each round and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    input_path = scratch_path(spark, "inbox")
    row_count = df.count()
    state_partitions = _num_state_partitions(spark, row_count)
    # A small file is read by a single task, so write about one file per partition in each round.
    rows_per_file = (
        max(row_count // state_partitions, _ROWS_PER_STATE_PARTITION) // num_rounds
    )
    for chunk in split_by_range(df, arrival_col, num_rounds):
        chunk.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            input_path
        )
        job.catch_up(
            spark.readStream.schema(df.schema).parquet(input_path), state_partitions
        )
    return job.result()


def _num_state_partitions(spark: SparkSession, rows: int) -> int:
    """Scale the partition count linearly with `rows` up to one per core, then by the square root.

    Every task of a stateful operator reports a metric for every partition, so the metrics Spark
    collects per batch grow quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_by_size = rows // _ROWS_PER_STATE_PARTITION + 1
    partitions_per_core = max(math.isqrt(partitions_by_size) // cores, 1)
    return min(
        shuffle_partitions(spark), partitions_by_size, partitions_per_core * cores
    )
