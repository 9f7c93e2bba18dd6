import random

import pytest
from pyspark.sql import types as T

from tallyglass import (
    ChartRules,
    csv_to_parquet,
    lines_to_parquet,
    load_with_schema,
    profile_columns,
    profile_csv,
)
from tests.brute_force import format_record
from tests.comparing import collect_rows
from tests.sessions import table

STUDENTS_CSV = """student_id,school,passed,level,score,club
1,North,true,1,3,chess
2,North,true,1,7,chess
3,North,true,1,12,chess
4,North,true,2,12,chess
5,North,true,2,25,art
6,North,true,2,38,art
7,North,true,3,41,art
8,North,false,3,55,band
9,North,false,3,88,band
10,North,false,10,95,drama
11,North,false,10,100," "
12,North,,10,,
"""


def write_input_files(tmp_path, files):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    return str(input_dir)


def test_lines_to_parquet_derives_column_names_from_header(spark, tmp_path):
    texts = ["", 'row num,"Long', 'name"', '1,"a', "", 'b"', "", "2"]
    lines_df = table(spark, "line_no bigint, line_text string", list(enumerate(texts)))
    result_df = lines_to_parquet(lines_df, str(tmp_path / "table"))
    assert result_df.columns == [
        "row_num",
        "first_line",
        "line_count",
        "row_num_2",
        "Long_name",
    ]
    assert collect_rows(result_df, "row_num") == [
        (1, 3, 3, "1", "a\n\nb"),
        (2, 7, 1, "2", None),
    ]


def test_parses_multiline_record_spanning_most_of_input(spark, tmp_path):
    text_expr = """CASE id WHEN 0 THEN 'h' WHEN 1 THEN '"opens' WHEN 200000 THEN 'closes"'
              ELSE repeat('x', 40) END"""
    lines_df = spark.range(200_002).selectExpr(
        "id AS line_no", f"{text_expr} AS line_text"
    )
    result_df = lines_to_parquet(lines_df, str(tmp_path / "table"), ["h"])
    assert collect_rows(result_df.drop("h"), "row_num") == [
        (1, 1, 200_000),
        (2, 200_001, 1),
    ]
