"""Ranges, bins and histograms of numeric and date columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.operators import drift, histogram
from tallyglass.sources.parquet import read_table

GRADE_MEASURE_COLUMNS = ["score", "attendance", "fee_balance", "seconds_spent"]
SIGNUP_DATE_COLUMNS = ["signed_up_at", "birth_date", "intro_date", "start_date"]


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, rounded bounds and bin width of numeric columns in `grades`."""
    grades = read_table(spark, data_dir, "grades")
    return histogram.numeric_range(
        grades, ["grade_level", "cnt", *GRADE_MEASURE_COLUMNS]
    )


def numeric_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each grade a score bin and a fee bin, for drilling down from a bar to its rows."""
    grades = read_table(spark, data_dir, "grades").select(
        "result_id", "score", "fee_balance"
    )
    binned = histogram.numeric_bin(grades, "score", "score_bin", "score_edge")
    binned = histogram.numeric_bin(binned, "fee_balance", "fee_bin", "fee_edge")
    return binned.drop("score", "fee_balance")


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of numeric columns in `grades`."""
    grades = read_table(spark, data_dir, "grades")
    return histogram.numeric_histogram(grades, ["cnt", *GRADE_MEASURE_COLUMNS])


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, bin width and bin count of the date columns in `signups`."""
    signups = read_table(spark, data_dir, "signups")
    return histogram.date_range(signups, ["received_at", *SIGNUP_DATE_COLUMNS])


def date_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each grade to a bin by exam date."""
    grades = read_table(spark, data_dir, "grades").select("result_id", "exam_date")
    return histogram.date_bin(grades, "exam_date", "bin_index", "bin_start")


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of date columns in `signups`."""
    return histogram.date_histogram(
        read_table(spark, data_dir, "signups"), SIGNUP_DATE_COLUMNS
    )


def fill_empty_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per school on a shared axis, zero-filling empty bins."""
    grades = read_table(spark, data_dir, "grades")
    bins = histogram.histogram_by_group(
        grades, "score", ["school_id"], shared_axis=True
    )
    return bins.drop("width")


def date_histogram_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a `graded_at` histogram per school, binned over that school's own date range."""
    grades = read_table(spark, data_dir, "grades")
    bins = histogram.histogram_by_group(
        grades, "graded_at", ["school_id"], shared_axis=False
    )
    return bins.selectExpr(
        "school_id",
        "position",
        "CAST(width AS INT) AS width_days",
        "edge AS bin_start",
        "cnt",
    )


def histogram_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of exam date and score."""
    grid = histogram.histogram_grid(
        read_table(spark, data_dir, "grades"), "exam_date", "score"
    )
    return grid.toDF("date_bin", "score_bin", "bin_start", "edge", "cnt")


def histogram_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of grade measures, zooming in until outliers no longer hide the shape."""
    return histogram.histogram_zoom(
        read_table(spark, data_dir, "grades"), GRADE_MEASURE_COLUMNS
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of grades before 2023 and from 2023 onward, using shared bins."""
    grades = read_table(spark, data_dir, "grades")
    columns = ["score", "fee_balance", "subject", "club"]
    return drift.distribution_drift(grades, columns, col("exam_date") < "2023-01-01")
