"""Value counts and most frequent values."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators import frequency
from tallyglass.operators.charts import BAR_COLUMNS
from tallyglass.sources.parquet import read_table

GRADE_FREQUENCY_COLUMNS = [
    "student_id",
    "subject",
    "passed",
    "grade_level",
    "score",
    "exam_date",
    "club",
]
GRADE_TEXT_COLUMNS = ["term", "subject", "club", "remark", "legacy_code"]
SIGNUP_TEXT_COLUMNS = ["email", "channel", "tier", "town"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for selected `grades` columns, ranked by value."""
    return frequency.value_counts(
        read_table(spark, data_dir, "grades"), GRADE_FREQUENCY_COLUMNS
    )


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent values of each text column in `signups`."""
    return frequency.top_k_values(
        read_table(spark, data_dir, "signups"), SIGNUP_TEXT_COLUMNS
    )


def top_k_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three values and an "Other" bucket for text columns in `grades`."""
    bars = frequency.top_k_with_other(
        read_table(spark, data_dir, "grades"), GRADE_TEXT_COLUMNS
    )
    return bars.select("column_name", *BAR_COLUMNS)


def top_k_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage shares of the most frequent answers to each text question."""
    answers = read_table(spark, data_dir, "survey_answers")
    text_columns = [name for name, data_type in answers.dtypes if data_type == "string"]
    return frequency.top_k_share(answers, text_columns)


def top_k_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top three clubs and an "Other" bucket, with percentage shares."""
    grades = read_table(spark, data_dir, "grades")
    return frequency.top_k_share(grades, ["club"], by=["school_id"]).drop("column_name")


def profile_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile an array column and a struct column by their string representations."""
    answers = read_table(spark, data_dir, "survey_answers")
    bars = frequency.top_k_with_other(answers, ["tags", "device"])
    return bars.select("column_name", "distinct_count", *BAR_COLUMNS)
