"""Queries that write, filter and paginate typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyglass.operators import frequency, preview
from tallyglass.operators.columns import union_all
from tallyglass.plans.pages import store_pages
from tallyglass.sources.parquet import (
    WRITE_MODES,
    TableExistsError,
    query_table,
    read_table,
    write_table,
)
from tallyglass.workspace import materialize, scratch_path


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write older, then newer sign-ups to one target per write mode and report each outcome."""
    signups = read_table(spark, data_dir, "signups")
    is_old = col("received_at") < "2024-04-01"
    attempts = []
    for mode in WRITE_MODES:
        target = scratch_path(spark, "signups")
        for attempt, batch in enumerate(
            (signups.filter(is_old), signups.filter(~is_old)), start=1
        ):
            try:
                outcome = write_table(batch, target, mode)
            except TableExistsError:
                outcome = "refused"
            stored = spark.read.schema(signups.schema).parquet(target)
            summary = stored.select(
                lit(mode).alias("write_mode"),
                lit(attempt).alias("attempt"),
                lit(outcome).alias("outcome"),
                count("*").alias("stored_rows"),
                F.min("signup_id").alias("min_id"),
                F.max("signup_id").alias("max_id"),
            )
            # Materialize the summary now, because the next attempt may overwrite the target.
            attempts.append(materialize(summary, "attempt"))
    return union_all(attempts)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns of every type with SQL from a Parquet copy of the grades table."""
    path = scratch_path(spark, "grades")
    write_table(read_table(spark, data_dir, "grades"), path)
    return query_table(
        spark,
        path,
        """SELECT result_id, barcode, passed, score, fee_balance, exam_date, graded_at, remark,
                  legacy_code
           FROM {table}""",
    )


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grades with a non-blank remark."""
    grades = read_table(spark, data_dir, "grades")
    return frequency.filter_non_blank(grades, "remark").select("result_id", "remark")


def stringify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grades formatted as display strings."""
    return preview.stringify_rows(read_table(spark, data_dir, "grades"))


def preview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of grades, ordered by `result_id`."""
    return preview.preview_page(
        read_table(spark, data_dir, "grades"), ["result_id"], page=2
    )


def paginate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the grades as pages ordered by exam date and return each one's page and row number."""
    grades = read_table(spark, data_dir, "grades")
    pages = store_pages(
        grades, ["exam_date", "result_id"], scratch_path(spark, "pages")
    )
    return pages.selectExpr(
        "CAST(cells.result_id AS BIGINT) AS result_id", "page", "row_num"
    )
