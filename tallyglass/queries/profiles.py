"""Exact profiles of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from tallyglass.operators import keys, profile, references
from tallyglass.operators.charts import one_row_per_bar
from tallyglass.operators.columns import union_all
from tallyglass.plans.catalog import ProfileCatalog
from tallyglass.plans.incremental import IncrementalProfile
from tallyglass.rules import TOP4, ChartRules
from tallyglass.sources.parquet import read_table
from tallyglass.workspace import scratch_path

ROW_COUNT_TABLES = ["grades", "signups", "upload_records", "lineitem", "events"]
CATALOG_TABLES = [
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
]
FOREIGN_KEY_TABLES = ["region", "nation", *CATALOG_TABLES]
KEY_CANDIDATES = [
    "student_id",
    "school_id",
    "subject",
    "grade_level",
    "score",
    "seconds_spent",
    "exam_date",
]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct rows of each table in `ROW_COUNT_TABLES`."""
    return union_all(
        profile.row_count(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ROW_COUNT_TABLES
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column in `signups`."""
    return profile.distinct_count(read_table(spark, data_dir, "signups"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type class, counts and graph type of each column in `grades`."""
    return profile.profile_columns(read_table(spark, data_dir, "grades"))


def profile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a distribution chart for each column in `grades`, chosen from its profile."""
    return profile.profile_distributions(read_table(spark, data_dir, "grades"))


def profile_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile `grades`, treating bigints, decimals and timestamps as strings.

    Includes the most frequent value of each column with a TOP4 chart.
    """
    grades = read_table(spark, data_dir, "grades")
    charts = profile.chart_columns(grades, rules=ChartRules(wide_types=False))
    first_bar = get("bars", 0)
    top = when((col("graph_type") == TOP4) & ~first_bar["is_other"], first_bar)
    return charts.withColumns({"top_label": top["label"], "top_cnt": top["cnt"]}).drop(
        "bars"
    )


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and chart all 121 non-nested columns of `survey_answers` in one job."""
    answers = read_table(spark, data_dir, "survey_answers").drop("tags", "device")
    return one_row_per_bar(profile.chart_columns(answers), keep_barless=True)


def profile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile `grades` separately for each school."""
    return profile.profile_columns(
        read_table(spark, data_dir, "grades"), by=["school_id"]
    )


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a catalog of column profiles for `CATALOG_TABLES` and return its entries."""
    catalog = ProfileCatalog(spark, scratch_path(spark, "catalog"))
    catalog.refresh(
        {name: read_table(spark, data_dir, name) for name in CATALOG_TABLES}
    )
    return catalog.entries()


def catalog_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys: columns with at least 90% of their values in another table's key."""
    tables = {name: read_table(spark, data_dir, name) for name in FOREIGN_KEY_TABLES}
    return references.find_references(tables)


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `signups` profile after each of three incremental two-month loads."""
    signups = read_table(spark, data_dir, "signups")
    from_march, from_may = (
        col("received_at") >= day for day in ("2024-03-01", "2024-05-01")
    )
    incremental_profile = IncrementalProfile(
        spark, scratch_path(spark, "profile-state")
    )
    for load_no, period in enumerate(
        (~from_march, from_march & ~from_may, from_may), start=1
    ):
        incremental_profile.merge(load_no, signups.filter(period))
    return incremental_profile.history()


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and non-finite values in each column of `grades`."""
    return profile.column_completeness(read_table(spark, data_dir, "grades"))


def near_unique_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate values that prevent near-unique `signups` columns from being keys."""
    return profile.near_unique_repeats(read_table(spark, data_dir, "signups"))


def near_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets in `grades` whose distinct count is at least 99% of the rows."""
    return keys.near_key_search(read_table(spark, data_dir, "grades"), KEY_CANDIDATES)
