"""Load and profile CSV datasets: multi-file exam results and a single large ticket export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyglass.operators import preview
from tallyglass.operators.charts import one_row_per_bar
from tallyglass.operators.profile import chart_columns
from tallyglass.plans import csv_tables, report
from tallyglass.plans.csv_tables import SOURCE_FILE_COL, SOURCE_ROW_COL
from tallyglass.sources.csv_files import CsvFiles, file_id_in, unpack_files
from tallyglass.sources.parquet import read_table
from tallyglass.workspace import scratch_path

# Schema declared by the exam results exporter. Columns are matched by position.
GRADE_SCHEMA = (
    StructType()
    .add("result_id", LongType())
    .add("programme", StringType())
    .add("student_no", StringType())
    .add("school", StringType())
    .add("retake", BooleanType())
    .add("grade_level", IntegerType())
    .add("score", DoubleType())
    .add("points", IntegerType())
    .add("exam_date", DateType())
    .add("graded_at", TimestampNTZType())
    .add("club", StringType())
    .add("absences", IntegerType())
    .add("due_date", DateType())
    .add("remark", StringType())
)
TICKET_COLUMNS = ["ticket", "opened_on", "topic", "message", "rating"]


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every exam result record as strings, with its file ID and row number."""
    rows = _grade_files(spark, data_dir).scan(GRADE_SCHEMA.names)
    return rows.withColumnRenamed("file", "file_id")


def csv_load_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exam results with the declared schema and read back the valid and quarantined rows."""
    load_result = csv_tables.load_with_schema(
        _grade_files(spark, data_dir),
        GRADE_SCHEMA,
        target=scratch_path(spark, "results"),
        quarantine=scratch_path(spark, "quarantine"),
    )
    return load_result.all_rows().withColumnsRenamed(
        {SOURCE_FILE_COL: "file_id", SOURCE_ROW_COL: "row_num"}
    )


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exam results to one Parquet table with inferred types and return it as strings.

    The returned rows come from a second run, which finds the existing table and skips the write.
    """
    files = _grade_files(spark, data_dir)
    target = scratch_path(spark, "results")
    csv_tables.csv_to_parquet(files, target)
    stored = csv_tables.csv_to_parquet(files, target)
    formatted = preview.stringify_rows(stored, stored.columns[: len(GRADE_SCHEMA)])
    return formatted.toDF(*GRADE_SCHEMA.names)


def profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exam results end to end, returning one row per column and chart bar."""
    profile = csv_tables.profile_csv(
        _grade_files(spark, data_dir), scratch_path(spark, "results")
    )
    return one_row_per_bar(profile.charts(), keep_barless=True)


def profile_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the exam results JSON report, returning one row per chart or preview row."""
    profile = csv_tables.profile_csv(
        _grade_files(spark, data_dir), scratch_path(spark, "results")
    )
    path = scratch_path(spark, "report")
    report.save_report(profile.report(), path)
    return report.report_elements(report.load_report(spark, path))


def large_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ticket export, which has multiline messages, to Parquet with row numbers."""
    lines = read_table(spark, data_dir, "export_lines")
    return csv_tables.lines_to_parquet(
        lines, scratch_path(spark, "tickets"), TICKET_COLUMNS
    )


def profile_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the large ticket export end to end, returning one row per column and chart bar."""
    raw_tickets = large_csv_to_parquet(spark, data_dir).select(TICKET_COLUMNS)
    charts = chart_columns(csv_tables.with_inferred_types(raw_tickets, TICKET_COLUMNS))
    return one_row_per_bar(charts, keep_barless=True)


def _grade_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    csv_dir = scratch_path(spark, "csv")
    unpack_files(read_table(spark, data_dir, "grade_files"), csv_dir)
    return CsvFiles(spark, csv_dir, file_key=file_id_in)
