"""Base class for streaming jobs, with checkpointing and exactly-once batch publishing."""

import json
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyglass.filesystem import Folder
from tallyglass.settings import applied, target_parallelism
from tallyglass.sources.commits import CommitLog, KeyedTable
from tallyglass.workspace import scratch_scope

# Exact results rule out a watermark, so state is unbounded and is kept on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class ClockError(RuntimeError):
    """Batch timestamps would not strictly increase, as the job requires."""


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and published result under one `path`.

    Spark may replay the last batch after a restart. Commits are tagged with the batch id, so
    replays are idempotent. Late rows are never dropped.
    """

    output_mode = "append"
    # Whether the job relies on strictly increasing batch timestamps to detect new values.
    needs_rising_time = False

    def __init__(
        self, spark: SparkSession, path: str, published: CommitLog | KeyedTable
    ):
        self.spark = spark
        self.path = path
        self.published = published

    def start(
        self,
        stream: DataFrame,
        state_partitions: int | None = None,
        **trigger: bool | str,
    ) -> StreamingQuery:
        """Start or resume the job. `trigger` takes the options of `DataStreamWriter.trigger`.

        `state_partitions` is fixed on the first start and defaults to the session's shuffle
        partitions. Every partition is checkpointed in every batch, so use few for small streams.

        Raises:
            ClockError: The system clock is behind the last batch. Retry once it has caught up.
        """
        if self.needs_rising_time:
            batch_ids = [
                int(name) for name in self._offsets().names() if name.isdigit()
            ]
            if batch_ids and self._batch_millis(max(batch_ids)) >= time.time() * 1000:
                raise ClockError(f"the clock is behind the last batch of {self.path}")
        session = stream.sparkSession
        settings = {
            key: session.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self._take)
        )
        # A streaming query captures the session config at startup.
        with applied(session, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # By default, Spark lists a backlog of files with one task per file.
        with applied(
            stream.sparkSession,
            {_LISTING_PARALLELISM_SETTING: str(target_parallelism(self.spark))},
        ):
            self.start(stream, state_partitions, availableNow=True).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `publish`."""
        return stream

    @abstractmethod
    def publish(self, batch: DataFrame, tag: str) -> None:
        """Update `published`, tagging the final commit with `tag`. Must read `batch` only once."""

    def result(self) -> DataFrame:
        """Return the latest published result."""
        return self.published.read()

    def keep(self, log: CommitLog, df: DataFrame, tag: str) -> DataFrame:
        """Idempotently append rows derived from a batch to `log` and return the stored rows."""
        if log.has(tag):
            _consume_batch(df)
        return log.read([log.add(df, tag)])

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.needs_rising_time and batch_id:
            if self._batch_millis(batch_id) <= self._batch_millis(batch_id - 1):
                entry = f"{self._offsets().path}/{batch_id}"
                raise ClockError(
                    f"the clock went back; to plan the batch anew, set {entry} aside"
                )
        tag = f"batch-{batch_id}"
        if self.published.has(tag):
            _consume_batch(batch)
        else:
            with scratch_scope(self.spark):
                self.publish(batch, tag)

    def _offsets(self) -> Folder:
        return Folder(self.spark, f"{self.path}/progress/offsets")

    def _batch_millis(self, batch_id: int) -> int:
        """Read a batch's timestamp from the second line of its offset log entry."""
        entry = self._offsets().read_text(str(batch_id))
        return json.loads(entry.splitlines()[1])["batchTimestampMs"]


def _consume_batch(batch: DataFrame) -> None:
    """Write to a no-op sink, as stateful operators commit state only when their output is read."""
    batch.write.save(format="noop", mode="append")
