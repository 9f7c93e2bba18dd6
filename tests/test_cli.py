import json

import pytest

from tallyglass.cli import main
from tests.sessions import create_records_df


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success, and parses its JSON Lines output."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_profiles_csv_and_paginates_output_table(run, tmp_path, capsys):
    source = tmp_path / "pupils.csv"
    target = tmp_path / "table"
    source.write_text('pupil #;note\n3;"say ""hi"""\n1;\n2;\n')

    (report,) = run(
        "profile-csv", source, target, "--separator", ";", "--doubled-quotes"
    )
    assert report["data"] == [["3", 'say "hi"'], ["1", ""], ["2", ""]]
    assert report["graphs"][0] == {
        "columnName": "pupil",
        "distinctCount": 3,
        "dataType": "NUMBER",
        "graphType": "ALL_UNIQUE",
        "rowSize": 3,
        "graphData": None,
    }

    second_page = run("page", target, "--page", 1, "--size", 2)
    assert second_page == [{"row_num": 1, "pupil": "2", "note": ""}]
    assert [column["graph_type"] for column in run("profile", target)] == [
        "ALL_UNIQUE",
        "PIE",
    ]
    (note_profile,) = run("profile", target, "--approximate", "--columns", "note")
    assert note_profile["distinct_estimate"] == 2

    assert main(["convert", str(source), str(target)]) == 1
    assert "already holds a table" in capsys.readouterr().err


def test_runs_jobs_and_fetches_results(run, spark, tmp_path):
    uploads_path, records_path, results_path = (
        tmp_path / name for name in ("uploads", "records", "results")
    )
    records_df = create_records_df(spark, {7: ["n", "01"]})
    records_df.write.parquet(str(records_path))
    records_df.select("job_id").distinct().write.parquet(str(uploads_path))

    assert run("run-jobs", uploads_path, records_path, results_path) == [1]
    assert run("result", results_path, 7)[0]["data"] == [["1"]]
    assert run("result", results_path, 8) == [None]
