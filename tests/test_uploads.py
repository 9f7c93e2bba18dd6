import json

import pyarrow.parquet as pq
import pytest

from tallyglass import Uploads
from tallyglass.plans.upload_quality import (
    audit_records,
    detect_separators,
    normalize_separators,
    recover_cells,
    count_duplicate_rows,
)
from tallyglass.plans.upload_store import UploadStore
from tallyglass.queries.uploads import csv_recover_broken_quotes
from tallyglass.sources.uploads import filter_by_jobs
from tests.brute_force import parse_record
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import write_tables
from tests.sessions import create_records_df, create_uploads_df


def test_malformed_records_are_quarantined(spark, tmp_path):
    # The malformed records are synthetic test data.
    records_df = create_records_df(
        spark, {1: ["a,b", "1,2", "1", None, "1,2,", '1,"cut', ""]}
    )
    audit_df = audit_records(
        Uploads(records_df.union(records_df)), str(tmp_path / "malformed")
    )
    assert collect_rows(audit_df) == [(1, 12, 6, 1, 2, 1, 1, 3, 1, 1)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "malformed")), "record_no"
    ) == [
        (1, 2, "short", "1"),
        (1, 4, "long", "1,2,"),
        (1, 5, "broken", '1,"cut'),
    ]


def test_malformed_headers_and_rows_are_recovered(spark):
    # The malformed records are synthetic test data.
    records_df = create_records_df(
        spark, {1: ['a,"b', "1,2", '"x ""y"""'], 2: [None, "no header"]}
    )
    assert collect_rows(recover_cells(Uploads(records_df)), "record_no", "ordinal") == [
        (1, 1, 0, "1", False),
        (1, 1, 1, "2", False),
        (1, 2, 0, 'x "y"', True),
        (1, 2, 1, None, True),
    ]


@pytest.mark.parametrize("odd", [False, True], ids=["given", "odd"])
def test_recovery_keeps_all_records_and_leaves_valid_records_unchanged(
    crowded, data_dir, tmp_path, odd
):
    input_dir = write_tables(tmp_path, data_dir) if odd else data_dir
    input_rows = pq.read_table(f"{input_dir}/upload_records.parquet").to_pylist()
    text_by_record = {
        (row["job_id"], row["record_no"]): row["record_text"] for row in input_rows
    }
    cells_by_record = {}
    for row in csv_recover_broken_quotes(crowded, input_dir).collect():
        cells_by_record.setdefault((row.job_id, row.record_no), []).append(row)
    assert cells_by_record.keys() == {
        (job_id, record_no)
        for (job_id, record_no), text in text_by_record.items()
        if record_no
        and text
        and text_by_record.get((job_id, 0), "").removeprefix("\ufeff")
    }
    for record_key, cells in cells_by_record.items():
        strict_cells = parse_record(text_by_record[record_key])
        for cell in cells:
            assert cell.recovered == (strict_cells is None)
            assert cell.recovered or cell.cell == dict(enumerate(strict_cells)).get(
                cell.ordinal
            )


def test_upload_with_existing_name_does_not_overwrite_table(spark, tmp_path):
    name = "../../escape=[*].csv"
    records_df = create_records_df(
        spark, {1: ["n,a b", "07,x", "8"], 2: ["other", "1"]}
    )
    store = UploadStore(spark, str(tmp_path / "deep" / "store"))
    store.add_new_names(create_uploads_df(spark, (1, name, 5)), records_df)
    initial_data_paths = set(tmp_path.glob("deep/store/rows/*/*"))

    uploads_df = create_uploads_df(spark, (1, name, 5), (2, name, 1))
    store.add_new_names(uploads_df, records_df)
    paths_before_rerun = set(tmp_path.rglob("*"))
    store.add_new_names(uploads_df, records_df)

    assert initial_data_paths <= paths_before_rerun == set(tmp_path.rglob("*"))
    assert [path.name for path in tmp_path.glob("*/*")] == ["store"]
    assert store.table(name).dtypes == [("n", "int"), ("a_b", "string")]
    assert_same_rows(store.table(name).collect(), [(7, "x"), (8, None)])
    assert [row[2] for row in collect_rows(store.outcomes(uploads_df), "job_id")] == [
        "written",
        "skipped",
    ]
    with pytest.raises(KeyError):
        store.table("unknown.csv")


def test_counts_duplicate_rows_and_headers_in_concatenated_files(spark):
    records_df = create_records_df(
        spark, {1: ["a,b", "1,2", "\ufeffa,b", "1,2", "a,b"], 2: ["a"]}
    )
    actual_df = count_duplicate_rows(Uploads(records_df))
    assert collect_rows(actual_df, "job_id") == [(1, 4, 3, 2, 2), (2, 0, 0, 0, None)]


def test_duplicate_detection_compares_parsed_cells_not_raw_text(spark):
    records_df = create_records_df(
        spark, {1: ["a,b", "1,x", '1,"x"', "1,x,", '"a","b"', "1", "1,"]}
    )
    assert collect_rows(count_duplicate_rows(Uploads(records_df))) == [(1, 6, 3, 1, 4)]


def test_pagination_preserves_source_file_order(crowded, tmp_path):
    records_df = create_records_df(
        crowded, {1: ["n,row num", "09,c", None, "", "8", "8", "07,a"]}
    )
    store = UploadStore(crowded, str(tmp_path))
    store.add_new_names(
        create_uploads_df(crowded, (1, "a.csv", 1)), records_df.union(records_df)
    )
    assert [collect_rows(store.page("a.csv", page, size=3)) for page in range(3)] == [
        [(1, "9", "c"), (2, "8", ""), (3, "8", "")],
        [(1, "7", "a")],
        [],
    ]


@pytest.mark.parametrize("step", [1, 10**6], ids=["neighbouring ids", "scattered ids"])
def test_filter_by_jobs_returns_only_matching_rows(spark, step):
    input_df = spark.range(-100, 100).selectExpr(f"id * {step} AS job_id")
    jobs_df = spark.range(-100, 100, 2).selectExpr(f"id * {step} AS job_id")
    assert_same_rows(filter_by_jobs(input_df, jobs_df).collect(), jobs_df.collect())
