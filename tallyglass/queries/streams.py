"""Streaming jobs that replay a source table in three batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyglass.operators.ordering import split_by_range
from tallyglass.plans.csv_tables import SOURCE_FILE_COL
from tallyglass.queries.csv_files import GRADE_SCHEMA
from tallyglass.queries.frequencies import SIGNUP_TEXT_COLUMNS
from tallyglass.sources.csv_files import CsvFiles, file_id_in, unpack_files
from tallyglass.sources.parquet import read_table
from tallyglass.streaming.csv_ingest import CsvIngestJob
from tallyglass.streaming.feed_histogram import HistogramJob
from tallyglass.streaming.feed_profiles import DailyProfileJob, ProfileJob, TopValuesJob
from tallyglass.streaming.job import StreamJob
from tallyglass.streaming.replay import REPLAY_ROUNDS, replay
from tallyglass.streaming.upload_profiles import UploadProfileJob
from tallyglass.streaming.upload_progress import UploadProgressJob
from tallyglass.workspace import scratch_path


def stream_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest grade CSVs from a watched directory into a typed table and return per-file stats."""
    csv_source = CsvFiles(spark, scratch_path(spark, "inbox"), file_key=file_id_in)
    job = CsvIngestJob(csv_source, GRADE_SCHEMA, scratch_path(spark, "ingest"))
    for batch in split_by_range(
        read_table(spark, data_dir, "grade_files"), "arrived_at", REPLAY_ROUNDS
    ):
        unpack_files(batch, csv_source.path)
        job.catch_up(job.arrivals())
    non_null_count = sum(count(name) for name in GRADE_SCHEMA.names)
    return (
        job.result()
        .groupBy(col(SOURCE_FILE_COL).alias("file_id"))
        .agg(
            count("*").alias("row_count"),
            (count("*") * len(GRADE_SCHEMA) - non_null_count).alias("null_cells"),
            F.min("exam_date").alias("first_exam"),
            F.max("exam_date").alias("last_exam"),
            F.sum("points").alias("points_total"),
        )
    )


def stream_upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each upload's progress and detect gaps in its records."""
    return _replay_upload_records(
        UploadProgressJob(spark, scratch_path(spark, "progress")), data_dir
    )


def stream_upload_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each upload's profile incrementally as its records arrive."""
    return _replay_upload_records(
        UploadProfileJob(spark, scratch_path(spark, "profiles")), data_dir
    )


def stream_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running profile of the sign-up stream."""
    return _replay_signups(
        ProfileJob(spark, scratch_path(spark, "profile"), "signup_id"), data_dir
    )


def stream_top_k_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running percentage shares of the most frequent channels and towns."""
    job = TopValuesJob(
        spark, scratch_path(spark, "top-values"), "signup_id", ["channel", "town"]
    )
    return _replay_signups(job, data_dir)


def stream_numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running histogram of payment amounts."""
    job = HistogramJob(spark, scratch_path(spark, "amounts"), "signup_id", "amount")
    return _replay_signups(job, data_dir)


def stream_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running histogram of sign-up dates."""
    job = HistogramJob(spark, scratch_path(spark, "days"), "signup_id", "signed_up_at")
    return _replay_signups(job, data_dir)


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the `signups` text columns per event day, updating for late-arriving rows."""
    job = DailyProfileJob(
        spark,
        scratch_path(spark, "daily-profile"),
        "signup_id",
        SIGNUP_TEXT_COLUMNS,
        event_time="signed_up_at",
        arrival_time="received_at",
    )
    counts = ["row_count", "late_count", "null_count", "distinct_count"]
    return _replay_signups(job, data_dir).select(
        "event_day", "column_name", *counts, "graph_type"
    )


def _replay_signups(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "signups"), "received_at")


def _replay_upload_records(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "upload_records"), "sent_at")
