from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyglass import (
    TableExistsError,
    chart_columns,
    profile_columns,
    query_table,
    write_table,
)
from tallyglass.plans.catalog import ProfileCatalog
from tallyglass.plans.incremental import IncrementalProfile
from tallyglass.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import create_single_column_df, table


def create_failing_df(spark):
    return spark.range(1).selectExpr("int(raise_error('stopped midway')) AS x")


@pytest.mark.parametrize("mark", ["_writing", "_temporary"])
def test_incomplete_write_is_treated_as_missing_table_and_backed_up(
    spark, tmp_path, mark
):
    target = tmp_path / "table"
    write_table(create_single_column_df(spark, "int", [1]), str(target))
    (target / "_SUCCESS").unlink()
    (target / mark).mkdir()
    leftover_files = {path.name for path in target.glob("part-*")}

    assert (
        write_table(create_single_column_df(spark, "int", [2]), str(target), "ignore")
        == "written"
    )

    assert collect_rows(spark.read.parquet(str(target))) == [(2,)]
    assert {
        path.name for path in tmp_path.glob("_table.replaced-*/part-*")
    } == leftover_files


def test_failed_write_preserves_previous_state(spark, tmp_path):
    target = str(tmp_path / "table")
    with pytest.raises(Exception, match="stopped midway"):
        write_table(create_failing_df(spark), target)
    assert write_table(create_single_column_df(spark, "int", [1]), target) == "written"
    with pytest.raises(Exception, match="stopped midway"):
        write_table(create_failing_df(spark), target, "overwrite")
    assert collect_rows(spark.read.parquet(target)) == [(1,)]

    write_table(
        spark.read.parquet(target).selectExpr("x + 1 AS x"), target, "overwrite"
    )
    assert collect_rows(spark.read.parquet(target)) == [(2,)]


def test_detects_existing_table_without_success_marker(spark, tmp_path):
    target = str(tmp_path / "table")
    writer = create_single_column_df(spark, "int", [1]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        target
    )
    with pytest.raises(TableExistsError):
        write_table(create_single_column_df(spark, "int", [2]), target)
    assert (
        write_table(create_single_column_df(spark, "int", [2]), target, "ignore")
        == "skipped"
    )
    assert collect_rows(spark.read.parquet(target)) == [(1,)]


@pytest.mark.parametrize("mode", ["errorifexists", "ignore", "overwrite"])
def test_write_rejects_directory_with_unrelated_files(spark, tmp_path, mode):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(TableExistsError, match="other files"):
        write_table(create_single_column_df(spark, "int", [1]), str(tmp_path), mode)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_concurrent_queries_are_isolated(spark, tmp_path):
    def write_and_query(table_id):
        path = str(tmp_path / str(table_id))
        write_table(create_single_column_df(spark, "int", [table_id]), path)
        return query_table(spark, path, "SELECT x FROM {table}").first().x

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write_and_query, range(8))) == list(range(8))
    assert spark.sql("SHOW VIEWS").isEmpty()


def test_refreshing_a_table_replaces_only_its_entries(spark, tmp_path):
    catalog = ProfileCatalog(spark, str(tmp_path))
    catalog.refresh(
        {
            "a": table(spark, "p int, q int", [(1, 2)]),
            "b": create_single_column_df(spark, "int", []),
        }
    )
    catalog.refresh({"a": create_single_column_df(spark, "string", "zz")})
    assert collect_rows(catalog.entries(), "table_name") == [
        ("a", 0, "x", "STRING", "ALL_SAME", 2, 1),
        ("b", 0, "x", "NUMBER", "ALL_UNIQUE", 0, 0),
    ]


def test_incremental_merge_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    loads = [[None, "a", "a"], ["a", "b", None, ""], [], ["c", "b"]]
    profile = IncrementalProfile(spark, str(tmp_path))
    profile.merge(0, create_single_column_df(spark, "string", loads[0]))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalProfile, "_profile_after", raise_interrupted)
        profile.merge(1, create_single_column_df(spark, "string", loads[1]))

    restarted_profile = IncrementalProfile(spark, str(tmp_path))
    for load_no, values in enumerate(loads):
        restarted_profile.merge(
            load_no, create_single_column_df(spark, "string", values)
        )
    full_df = create_single_column_df(
        spark, "string", [value for values in loads for value in values]
    )
    assert_same_rows(
        restarted_profile.current().collect(), profile_columns(full_df).collect()
    )
    assert_same_rows(
        restarted_profile.charts().collect(), chart_columns(full_df).collect()
    )
    assert [
        row[-1] for row in collect_rows(restarted_profile.history(), "load_no")
    ] == [2, 4, 4, 5]


def test_cluster_requires_shared_folder_config():
    def create_cluster_session_stub(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    assert (
        shared_folder(
            create_cluster_session_stub({SHARED_FOLDER_SETTING: "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(create_cluster_session_stub({}))


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def get_first_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_first_input_path(materialize(spark.range(3), "lasting"))
    with scratch_scope(spark):
        scoped_path = get_first_input_path(materialize(spark.range(3), "passing"))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(urlparse(shared_folder(spark)).path)
