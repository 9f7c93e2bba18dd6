"""Track upload progress with late, duplicate or out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, inline, when

from tallyglass.sources.commits import CommitLog, KeyedTable
from tallyglass.sources.uploads import filter_by_jobs
from tallyglass.streaming.job import StreamJob

# Records per bitmap word. Leaves headroom so the arithmetic below cannot overflow a signed long.
_BITS_PER_WORD = 62

_BITMAP_SCHEMA = """
    job_id bigint, word bigint, bits bigint, last_record bigint, last_sent_at timestamp_ntz
"""
_STATUS_SCHEMA = """
    job_id bigint, record_count bigint, last_record bigint, last_sent_at timestamp_ntz,
    first_missing bigint, gapless boolean
"""


class UploadProgressJob(StreamJob):
    """Maintains a status row per upload, with its record count and first missing record.

    Received record numbers are stored as a bitmap with one row per word. Setting a bit is
    idempotent, so deduplication needs no extra state, and the words of a large upload are
    distributed across the cluster like any other rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._received = CommitLog(spark, f"{path}/received", _BITMAP_SCHEMA)
        status = KeyedTable(spark, f"{path}/status", "job_id", _STATUS_SCHEMA)
        super().__init__(spark, path, status)

    def prepare(self, stream: DataFrame) -> DataFrame:
        bit_index = f"pmod(record_no, {_BITS_PER_WORD})"
        return stream.selectExpr(
            "job_id",
            f"(record_no - {bit_index}) DIV {_BITS_PER_WORD} AS word",
            f"shiftleft(1L, CAST({bit_index} AS INT)) AS bits",
            "record_no AS last_record",
            "sent_at AS last_sent_at",
        )

    def publish(self, batch: DataFrame, tag: str) -> None:
        batch_words = self.keep(self._received, _merged(batch), tag)
        self._received.merge_recent(
            lambda words: _merged(words).sortWithinPartitions("job_id")
        )
        affected_bitmaps = filter_by_jobs(
            self._received.read(), batch_words.select("job_id").distinct()
        )
        self.published.upsert(_compute_status(affected_bitmaps), tag)


def _merged(words: DataFrame) -> DataFrame:
    return words.groupBy("job_id", "word").agg(
        bit_or("bits").alias("bits"),
        F.max("last_record").alias("last_record"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def _compute_status(words: DataFrame) -> DataFrame:
    """Compute each upload's status from its bitmap.

    No sort is needed: the first gap must be in word 0, a received word or the word after one.
    """
    candidate_words = expr(
        "array(named_struct('word', word, 'bits', bits),"
        " named_struct('word', word + 1, 'bits', 0L), named_struct('word', 0L, 'bits', 0L))"
    )
    candidates = words.select(
        "job_id", "last_record", "last_sent_at", inline(candidate_words)
    )
    trailing_ones = expr("bit_count(bits & ~(bits + 1))")
    has_gap = (col("word") >= 0) & (trailing_ones < _BITS_PER_WORD)
    first_gap = F.min(when(has_gap, col("word") * _BITS_PER_WORD + trailing_ones))
    return (
        _merged(candidates)
        .groupBy("job_id")
        .agg(
            F.sum(bit_count("bits")).alias("record_count"),
            F.max("last_record").alias("last_record"),
            F.max("last_sent_at").alias("last_sent_at"),
            when(first_gap < F.max("last_record"), first_gap).alias("first_missing"),
        )
        .withColumn("gapless", col("first_missing").isNull())
    )
