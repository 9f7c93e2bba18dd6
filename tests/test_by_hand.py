"""Tests with hand-computed results, to catch bugs shared by a job and its reference SQL."""

from datetime import date

import pytest
from pyspark.sql.functions import col

import tallyglass as tg
from tallyglass.plans.upload_history import (
    detect_schema_drift,
    detect_stale_tables,
    profile_by_file_name,
)
from tallyglass.plans.upload_typing import find_lossy_types, find_type_blockers
from tests.comparing import collect_rows
from tests.sessions import create_records_df, table, create_uploads_df


def test_histogram_grid_counts_rows_with_both_values_non_null(spark):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    rows = [(day1, 1.0), (day1, 4.9), (day2, 10.0), (day2, None), (None, 99.0)]
    grid_df = tg.histogram_grid(
        table(spark, "x date, y double", rows), "x", "y", tg.ChartRules(bins=2)
    )
    assert collect_rows(grid_df, "x_bin", "y_bin") == [
        (0, 0, day1, 0.0, 2),
        (0, 1, day1, 5.0, 0),
        (0, 2, day1, 10.0, 0),
        (1, 0, day2, 0.0, 0),
        (1, 1, day2, 5.0, 0),
        (1, 2, day2, 10.0, 1),
    ]


def test_distribution_drift_uses_same_bins_for_both_periods(spark):
    rows = [(True, "a")] * 3 + [(True, None), (False, "a"), (False, "b"), (None, "c")]
    drift_df = tg.distribution_drift(
        table(spark, "early boolean, x string", rows), ["x"], col("early")
    )
    assert collect_rows(drift_df.drop("column_name"), "position") == [
        (0, "a", False, 3, 1, 75.0, 50.0),
        (1, "b", False, 0, 1, 0.0, 50.0),
        (2, "Other", True, 1, 0, 25.0, 0.0),
    ]


def test_reports_duplicates_only_for_near_unique_columns(spark):
    near_unique_expr = (
        "CASE WHEN id < 2 THEN NULL WHEN id < 4 THEN 3 ELSE id END AS nearly"
    )
    df = spark.range(20).selectExpr("id", near_unique_expr, "least(id, 16) AS too_few")
    assert collect_rows(tg.near_unique_repeats(df), "label") == [
        ("nearly", "", True, 2),
        ("nearly", "3", False, 2),
    ]


def test_reports_type_blocker_only_when_enough_values_match_type(spark):
    records_df = create_records_df(
        spark, {1: ["n,m", "1,x", "N/A,y", *["2.5,3"] * 8, ","]}
    )
    assert collect_rows(find_type_blockers(tg.Uploads(records_df))) == [
        (1, 0, "N/A", "NUMBER", 1, 2)
    ]


def test_reports_leading_zero_and_precision_loss_only_for_lossy_types(spark):
    long_number = "1234567890123456"
    records_df = create_records_df(
        spark,
        {1: ["zip,mixed,id,code", "7,0.5,1,007", f"007,{long_number},{long_number},x"]},
    )
    assert collect_rows(find_lossy_types(tg.Uploads(records_df)), "ordinal") == [
        (1, 0, "int", 1, 0, 2),
        (1, 1, "double", 0, 1, 2),
    ]


@pytest.fixture
def three_versions(spark):
    """Return three uploads of one file name: the original, reordered rows, and a changed schema."""
    files = {
        1: ["n,s", "1,a", "2,a"],
        2: ["n,s", "2,a", "1,a"],
        3: ["N,t", "1,a", "1.5,b", "1,a"],
    }
    return create_uploads_df(
        spark, *((n, "a.csv", n) for n in files)
    ), create_records_df(spark, files)


def test_schema_drift_is_relative_to_previous_upload(three_versions):
    assert collect_rows(detect_schema_drift(*three_versions), "column_name") == [
        (3, "n", "a.csv", 2, "retyped", "int", "double"),
        (3, "s", "a.csv", 2, "removed", "string", None),
        (3, "t", "a.csv", 2, "added", None, "string"),
    ]


def test_stale_table_detection_ignores_row_order(three_versions):
    assert collect_rows(detect_stale_tables(*three_versions), "job_id") == [
        (2, "a.csv", 1, True, 0, 0, False),
        (3, "a.csv", 1, False, 2, 1, True),
    ]


def test_union_of_uploads_fills_missing_columns_with_nulls(three_versions):
    assert collect_rows(profile_by_file_name(*three_versions), "column_name") == [
        ("a.csv", "n", 3, "NUMBER", "PIE", 7, 3),
        ("a.csv", "s", 2, "STRING", "PIE", 7, 2),
        ("a.csv", "t", 1, "STRING", "PIE", 7, 3),
    ]
