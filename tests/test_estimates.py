"""Tests that compare approximate queries with exact results computed in Python."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import tallyglass as tg
from tallyglass.plans.column_roles import learn_column_roles
from tallyglass.queries import estimates
from tallyglass.queries.histograms import GRADE_MEASURE_COLUMNS
from tallyglass.queries.uploads_sql import INFERRED_TYPES
from tallyglass.sources.parquet import read_table
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.odd_tables import write_tables
from tests.sessions import create_single_column_df


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    return write_tables(
        tmp_path_factory.mktemp(request.param), data_dir, request.param == "empty"
    )


def load(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pydict()


def distinct(values):
    return len({value if value == value else "NaN" for value in values})


def sorted_finite_values(values):
    return sorted(
        float(value) for value in values if value is not None and math.isfinite(value)
    )


def collect_by_column(df):
    rows_by_column = defaultdict(list)
    for row in df.orderBy("position").collect():
        rows_by_column[row.column_name].append(row)
    return rows_by_column


def assert_close(estimate, exact):
    assert (
        estimate == exact
        if exact < 10
        else abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def assert_approx_top_k(top_rows, values):
    counts = Counter(value for value in values if value and value.strip(" "))
    tolerance = math.ceil(len(values) / 1000)
    labels = {row.label for row in top_rows}
    assert len(top_rows) == len(labels) == min(3, len(counts))
    assert [row.cnt_estimate for row in top_rows] == sorted(
        row.cnt_estimate for row in top_rows
    )[::-1]
    max_excluded_count = max(
        (cnt for label, cnt in counts.items() if label not in labels), default=0
    )
    for row in top_rows:
        assert (
            counts[row.label] and abs(row.cnt_estimate - counts[row.label]) <= tolerance
        )
        assert max_excluded_count <= counts[row.label] + 2 * tolerance


def test_approx_profile_is_within_tolerance(spark, tables):
    grades = load(tables, "grades")
    profile = (
        estimates.approx_profile_columns(spark, tables).orderBy("ordinal").collect()
    )
    assert [row.column_name for row in profile] == list(grades)
    for row in profile:
        assert row.distinct_estimate <= row.row_count == len(grades[row.column_name])
        assert_close(row.distinct_estimate, distinct(grades[row.column_name]))
    assert profile[0].graph_type == "LIKELY_UNIQUE"


def test_daily_sketches_roll_up_to_any_period(spark, tables):
    signups = load(tables, "signups")
    values = defaultdict(list)
    for name in ("signup_id", "email", "town", "birth_date"):
        for received_at, value in zip(
            signups["received_at"], signups[name], strict=True
        ):
            values[f"{received_at:%Y-%m}", name].append(value)
            values["all", name].append(value)
    rollup = estimates.approx_distinct_rollup(spark, tables).collect()
    assert sorted(row[:2] for row in rollup) == sorted(values)
    for row in rollup:
        assert row.row_count == len(values[row[:2]])
        assert_close(row.distinct_estimate, distinct(values[row[:2]]))


def test_approx_top_values_are_within_tolerance(spark, tables):
    top_values = collect_by_column(estimates.approx_top_values(spark, tables))
    for name in ("email", "channel", "town"):
        assert_approx_top_k(top_values[name], load(tables, "signups")[name])


@pytest.mark.parametrize("frequent", [{}, {"hot": 900, "warm": 400}])
def test_finds_top_values_when_cardinality_exceeds_sketch_capacity(spark, frequent):
    values = [f"value {number}" for number in range(150_000)] + list(
        Counter(frequent).elements()
    )
    random.Random(8).shuffle(values)
    top_values = collect_by_column(
        tg.approx_top_values(create_single_column_df(spark, "string", values))
    )
    assert_approx_top_k(top_values["x"], values)


def test_equal_depth_edges_split_the_values_evenly(spark, tables):
    bins_by_column = collect_by_column(estimates.approx_equal_depth_bins(spark, tables))
    for name in GRADE_MEASURE_COLUMNS:
        values = sorted_finite_values(load(tables, "grades")[name])
        edges = [row.edge for row in bins_by_column[name]]
        assert len(edges) == (11 if values else 0)
        assert edges == sorted(edges) and set(edges) <= set(values)
        assert edges[:1] + edges[-1:] == values[:1] + values[-1:]
        for row in bins_by_column[name]:
            target_rank = len(values) * row.position / 10
            tolerance = len(values) * 0.005 + 1
            assert row.finite_count == len(values)
            assert bisect.bisect_left(values, row.edge) <= target_rank + tolerance
            assert bisect.bisect_right(values, row.edge) >= target_rank - tolerance


def test_sampled_histogram_has_exact_edges_and_counts_within_tolerance(spark, tables):
    grades_df = read_table(spark, tables, "grades")
    exact = collect_by_column(tg.numeric_histogram(grades_df, ["score", "fee_balance"]))
    sampled = collect_by_column(estimates.sampled_histogram(spark, tables))
    assert sampled.keys() == exact.keys()
    for name in exact:
        for sampled_bin, exact_bin in zip(sampled[name], exact[name], strict=True):
            assert sampled_bin.edge == float(exact_bin.label)
            assert sampled_bin.cnt_estimate <= 10 * exact_bin.cnt
            assert abs(sampled_bin.cnt_estimate - exact_bin.cnt) <= 50 + 15 * math.sqrt(
                exact_bin.cnt
            )


def test_sample_preview_is_uniform_and_deterministic(spark, tables):
    grades_df = read_table(spark, tables, "grades")
    ids = sorted(load(tables, "grades")["result_id"])
    page = estimates.sample_preview(spark, tables).collect()
    sampled_ids = [row.result_id for row in page]
    assert [row.row_num for row in page] == list(range(1, min(100, len(ids)) + 1))
    assert sampled_ids == sorted(set(sampled_ids))
    quartile_counts = Counter(
        4 * ids.index(result_id) // len(ids) for result_id in sampled_ids
    )
    assert not ids or all(7 <= quartile_counts[quartile] <= 46 for quartile in range(4))
    repartitioned_page = tg.sample_preview(
        grades_df.repartition(5, "club"), ["result_id"]
    ).collect()
    assert [(int(row.result_id), row.club) for row in repartitioned_page] == [
        (row.result_id, row.club) for row in page
    ]


def test_predicts_known_role_for_every_column(spark, tables, tmp_path):
    roles_df = estimates.learn_column_roles(
        spark, tables, report=str(tmp_path / "agreement")
    )
    sql = f"""SELECT job_id, ordinal, uploaded_at >= '2024-05-01'
              FROM ({INFERRED_TYPES}) JOIN uploads USING (job_id)"""
    assert_same_rows(roles_df.drop("predicted_role").collect(), run_sql(tables, sql)[1])
    known_roles = set(load(tables, "column_labels")["column_role"])
    assert {row.predicted_role for row in roles_df.collect()} <= known_roles

    held_out_roles = {
        row[:2]: row.predicted_role for row in roles_df.filter("held_out").collect()
    }
    labels = zip(*load(tables, "column_labels").values(), strict=True)
    matches = [
        held_out_roles[label[:2]] == label[2]
        for label in labels
        if label[:2] in held_out_roles
    ]
    report_df = spark.read.parquet(str(tmp_path / "agreement"))
    assert collect_rows(report_df.select("labels", "agreed")) == [
        (len(matches), sum(matches))
    ]


def test_predicted_roles_match_held_out_labels_without_leakage(spark, data_dir):
    uploads_df, records_df, labels_df = (
        read_table(spark, data_dir, name)
        for name in ("uploads", "upload_records", "column_labels")
    )
    is_held_out = col("uploaded_at") >= "2024-05-01"
    result = learn_column_roles(uploads_df, records_df, labels_df, is_held_out)
    assert result.agreement.first().agreement >= 0.85

    train_labels_df = labels_df.join(
        uploads_df.filter(~is_held_out), "job_id", "left_semi"
    ).repartition(5)
    train_only_result = learn_column_roles(
        uploads_df, records_df.repartition(7), train_labels_df, is_held_out
    )
    assert_same_rows(
        train_only_result.predictions.collect(), result.predictions.collect()
    )

    unlabelled_result = learn_column_roles(
        uploads_df, records_df, labels_df.limit(0), is_held_out
    )
    assert collect_rows(
        unlabelled_result.predictions.select("predicted_role").distinct()
    ) == [(None,)]
