"""Approximate and sampled profiles, and column role classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_format, explode, lit

from tallyglass.operators import approximate, preview
from tallyglass.plans import column_roles
from tallyglass.queries.histograms import GRADE_MEASURE_COLUMNS
from tallyglass.sources.parquet import read_table, write_table
from tallyglass.workspace import scratch_path


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile `grades` using approximate distinct counts."""
    return approximate.approx_profile_columns(read_table(spark, data_dir, "grades"))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily sketches of `signups` into monthly and all-time distinct counts."""
    signups = read_table(spark, data_dir, "signups")
    daily_sketches = approximate.write_sketches(
        signups.withColumn("day", col("received_at").cast("date")),
        scratch_path(spark, "daily-sketches"),
        ["signup_id", "email", "town", "birth_date"],
        by=["day"],
    )
    periods = array(date_format("day", "yyyy-MM"), lit("all"))
    return approximate.combine_sketches(
        daily_sketches.withColumn("period", explode(periods)), ["period", "column_name"]
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three most frequent emails, channels and towns in `signups`."""
    signups = read_table(spark, data_dir, "signups")
    return approximate.approx_top_values(signups, ["email", "channel", "town"])


def approx_equal_depth_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the measure columns in `grades`."""
    grades = read_table(spark, data_dir, "grades")
    return approximate.approx_equal_depth_bins(grades, GRADE_MEASURE_COLUMNS)


def sampled_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score and fee histograms from a 10% random sample of `grades`."""
    grades = read_table(spark, data_dir, "grades")
    return approximate.sampled_histogram(
        grades, ["score", "fee_balance"], key=["result_id"]
    )


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview page sampled uniformly from the whole `grades` table."""
    grades = read_table(spark, data_dir, "grades")
    preview_columns = [
        "result_id",
        "subject",
        "passed",
        "grade_level",
        "exam_date",
        "club",
    ]
    page = preview.sample_preview(grades, key=["result_id"], columns=preview_columns)
    return page.withColumn("result_id", col("result_id").cast("bigint"))


def learn_column_roles(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict the role of every uploaded column, training on labelled uploads before May 2024.

    Agreement with the labels of the later, held-out uploads is written as a single-row table to
    `report`, which defaults to `role-agreement-<id>` in the shared scratch directory.
    """
    training_result = column_roles.learn_column_roles(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_records"),
        read_table(spark, data_dir, "column_labels"),
        held_out=col("uploaded_at") >= "2024-05-01",
    )
    write_table(
        training_result.agreement, report or scratch_path(spark, "role-agreement")
    )
    return training_result.predictions
