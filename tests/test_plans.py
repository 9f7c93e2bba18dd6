"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

import tallyglass as tg
from tallyglass.operators import approximate
from tallyglass.operators.placement import (
    ColocatedPartitioning,
    SaltedPartitioning,
    attach,
    split_by_skew,
)
from tallyglass.operators.sizes import fits_broadcast
from tallyglass.plans.csv_tables import CsvProfile
from tallyglass.settings import BROADCAST_BYTES, BROADCAST_ROWS, HOT_KEY_ROWS
from tallyglass.sources.parquet import read_table
from tests.comparing import assert_same_rows
from tests.sessions import LOW_THRESHOLD_CONF, create_records_df, create_session, table


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    return create_session(spark, conf)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.mark.parametrize("job", [tg.chart_columns, tg.near_unique_repeats])
def test_chart_and_duplicate_jobs_scan_each_column_once_without_writes(
    large, data_dir, written, job
):
    plan = get_executed_plan(
        job(read_table(large, data_dir, "grades"), ["result_id", "score", "club"])
    )
    assert plan.count("FileScan") == 3 and not written


def test_deep_pagination_sorts_only_order_by_columns(large, data_dir, written):
    grades_df = read_table(large, data_dir, "grades")
    plan = get_executed_plan(tg.preview_page(grades_df, ["result_id"], page=30))
    assert {name for df in written for name in df.columns} & {*grades_df.columns} == {
        "result_id"
    }
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(result_id,", plan)
    assert not re.search("Exchange (hash|range)", plan)


def test_csv_preview_pushes_down_row_number_filter(large, tmp_path):
    large.range(9).selectExpr(
        "id", "0 AS source__file", "id AS source__row"
    ).write.parquet(str(tmp_path / "table"))
    profile = CsvProfile(large.read.parquet(str(tmp_path / "table")))
    assert "LessThanOrEqual(source__row,200)" in get_executed_plan(
        profile.preview(page=1)
    )


def test_key_search_does_not_shuffle_full_rows(large, data_dir, written):
    tg.near_key_search(
        read_table(large, data_dir, "grades"), ["student_id", "score", "subject"]
    )
    assert written and not any("RoundRobin" in get_executed_plan(df) for df in written)


def test_year_of_daily_sketches_avoids_sort_based_aggregation(spark, monkeypatch):
    def get_sort_fallback_counts(sketches_df, _path):
        sketches_df.collect()
        node = sketches_df._jdf.queryExecution().executedPlan()
        counts = []
        while node.children().nonEmpty():
            if node.metrics().contains("numTasksFallBacked"):
                counts.append(node.metrics().apply("numTasksFallBacked").value())
            node = node.children().head()
        return counts

    monkeypatch.setattr(approximate, "store_table", get_sort_fallback_counts)
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    df = session.range(9000).selectExpr("id % 365 AS day", "id", "string(id) AS text")
    assert approximate.write_sketches(df, "unused", by=["day"]) == [0, 0]


def test_fits_broadcast_enforces_byte_limit(spark):
    session = create_session(spark, {BROADCAST_BYTES.key: "1000"})
    assert fits_broadcast(session.range(10), 10) and not fits_broadcast(
        session.range(10), 100
    )
    for size, should_fit in ((5, True), (500, False)):
        wide_df = session.range(10).selectExpr(f"array(struct(repeat('x', {size})))")
        assert fits_broadcast(wide_df, 10) == should_fit


def test_profile_scans_each_column_once_without_python_udfs(large, data_dir):
    answers_df = read_table(large, data_dir, "survey_answers").drop("device")
    plan = get_executed_plan(tg.profile_columns(answers_df))
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(re.findall(r"(\w+):", ",".join(scans))) == sorted(answers_df.columns)
    assert len(scans) == len({data_type for _, data_type in answers_df.dtypes})
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_k_applies_limit_before_shuffle_and_scans_once(large, data_dir):
    plan = get_executed_plan(
        tg.top_k_share(read_table(large, data_dir, "grades"), ["club"], ["school_id"])
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("FileScan") == 1


def test_non_blank_filter_pushes_down_null_check(large, data_dir):
    filtered_df = tg.filter_non_blank(
        read_table(large, data_dir, "grades"), "remark"
    ).select("result_id")
    assert "PushedFilters: [IsNotNull(remark)]" in get_executed_plan(filtered_df)


def test_numeric_binning_avoids_shuffles_and_joins(large, data_dir):
    plan = get_executed_plan(
        tg.numeric_bin(read_table(large, data_dir, "grades"), "score", "bin", "edge")
    )
    assert not re.search("hashpartitioning|Join", plan)


def test_column_names_are_not_broadcast_even_for_small_headers(spark):
    header = ",".join(f"field {n}" for n in range(40))
    uploads = tg.Uploads(
        create_records_df(spark, {job_id: [header] for job_id in range(50)})
    )
    columns_df = spark.range(2000).selectExpr(
        "id DIV 40 AS job_id", "int(id % 40) AS ordinal"
    )
    result_df = uploads.with_column_names(columns_df)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.collect(), [(n // 40, n % 40, f"field_{n % 40}") for n in range(2000)]
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "100"], ids=["salted", "broadcast"])
def test_skewed_join_key_is_distributed_across_partitions(spark, broadcast_rows):
    conf = {HOT_KEY_ROWS.key: "500", BROADCAST_ROWS.key: broadcast_rows}
    session = create_session(
        spark, LOW_THRESHOLD_CONF | conf | {"spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = session.range(0, 30_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 10) AS key"
    )
    lookup_df = session.range(3000).selectExpr("id AS key", "-id AS found")
    assert [type(strategy) for strategy in split_by_skew(skewed_df, ["key"])] == [
        ColocatedPartitioning,
        SaltedPartitioning,
    ]

    joined_df = attach(skewed_df, lookup_df, ["key"]).filter("found = -key")

    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


@pytest.mark.parametrize("hot", [None, 7, -(2**63)])
def test_skew_join_preserves_rows_for_any_hot_key(crowded, hot):
    keys = [hot] * 9 + [None, 7, 8]
    skewed_df = table(crowded, "key bigint", [(key,) for key in keys])
    lookup_df = table(crowded, "key bigint, name string", [(7, "seven")])
    joined_df = attach(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(
        joined_df.collect(), [(key, "seven" if key == 7 else None) for key in keys]
    )
