"""Helpers for creating Spark sessions with config overrides and small test DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyglass.settings import BROADCAST_ROWS, HOT_KEY_ROWS, SPLIT_FILE_BYTES

# Force skew handling and file splitting, disable broadcasts, and use a time zone with DST.
LOW_THRESHOLD_CONF = {
    HOT_KEY_ROWS.key: "3",
    BROADCAST_ROWS.key: "0",
    SPLIT_FILE_BYTES.key: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    # Allow setting Spark core configs so that a test can use its own shared directory.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def create_single_column_df(
    spark: SparkSession, data_type: str, values: Iterable
) -> DataFrame:
    """Create a DataFrame with a single column named `x`."""
    return table(spark, f"x {data_type}", [(value,) for value in values])


def create_records_df(
    spark: SparkSession, records_by_job: Mapping[int, list[str | None]]
) -> DataFrame:
    """Create an upload records DataFrame from texts keyed by job ID. None marks a missing record."""
    rows = [
        (job_id, record_no, text)
        for job_id, texts in records_by_job.items()
        for record_no, text in enumerate(texts)
        if text is not None
    ]
    return table(spark, "job_id bigint, record_no bigint, record_text string", rows)


def create_uploads_df(spark: SparkSession, *uploads: tuple[int, str, int]) -> DataFrame:
    """Create an uploads DataFrame from (job ID, file name, day of January 2024) tuples."""
    rows = [
        (job_id, file_name, datetime(2024, 1, day))
        for job_id, file_name, day in uploads
    ]
    return table(
        spark, "job_id bigint, file_name string, uploaded_at timestamp_ntz", rows
    )
