"""Queries that parse, profile, validate and store uploaded CSV files in bulk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.operators.ordering import split_by_range
from tallyglass.plans import (
    upload_history,
    upload_profiles,
    upload_quality,
    upload_typing,
)
from tallyglass.plans.job_results import JobResults
from tallyglass.plans.upload_store import UploadStore
from tallyglass.sources.parquet import read_table, store_by_key
from tallyglass.sources.uploads import Uploads, parse_header_columns
from tallyglass.workspace import materialize, scratch_path


def upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploads in long format, with one row per cell."""
    return Uploads(_read_upload_records(spark, data_dir)).cells()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload."""
    return upload_profiles.infer_schemas(Uploads(_read_upload_records(spark, data_dir)))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field with its normalized column name."""
    return parse_header_columns(_read_upload_records(spark, data_dir)).drop(
        "column_name"
    )


def dedupe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated column name and whether it needed a suffix."""
    return parse_header_columns(_read_upload_records(spark, data_dir)).selectExpr(
        "job_id", "ordinal", "column_name", "column_name != clean_name AS suffixed"
    )


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the column profiles of each upload."""
    profiles = upload_profiles.profile_uploads(
        Uploads(_read_upload_records(spark, data_dir))
    )
    return store_by_key(profiles, scratch_path(spark, "profiles"), "job_id")


def upload_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the chart bars for every column of each upload."""
    bars = upload_profiles.upload_distributions(
        Uploads(_read_upload_records(spark, data_dir))
    )
    return store_by_key(bars, scratch_path(spark, "bars"), "job_id")


def upload_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each upload as display strings."""
    return upload_profiles.upload_previews(
        Uploads(_read_upload_records(spark, data_dir))
    )


def upload_job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's outcome after simulating a partial run and a restart."""
    uploads = _read_uploads(spark, data_dir)
    records = _read_upload_records(spark, data_dir)
    path = scratch_path(spark, "job-results")
    first_batch, _ = split_by_range(uploads, "uploaded_at", 2)
    JobResults(spark, path).run_pending(first_batch, records)
    restarted = JobResults(spark, path)
    restarted.run_pending(uploads, records)
    return restarted.overview()


def upload_store_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's outcome in a store that keeps the first table per file name."""
    uploads = _read_uploads(spark, data_dir)
    store = UploadStore(spark, scratch_path(spark, "upload-store"))
    store.add_new_names(uploads, _read_upload_records(spark, data_dir))
    return store.outcomes(uploads)


def upload_store_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of the first table per file name as display strings, in file order."""
    store = UploadStore(spark, scratch_path(spark, "upload-store"))
    store.add_new_names(
        _read_uploads(spark, data_dir), _read_upload_records(spark, data_dir)
    )
    return store.all_pages()


def upload_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored tables after two quarterly loads that keep the latest upload per name."""
    uploads = _read_uploads(spark, data_dir)
    records = _read_upload_records(spark, data_dir)
    store = UploadStore(spark, scratch_path(spark, "upload-store"))
    is_first_quarter = col("uploaded_at") < "2024-04-01"
    store.replace_with_latest(uploads.filter(is_first_quarter), records)
    store.replace_with_latest(uploads.filter(~is_first_quarter), records)
    return store.contents()


def upload_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload's records and quarantine the malformed ones for review."""
    quarantine_path = scratch_path(spark, "malformed")
    return upload_quality.audit_records(
        Uploads(_read_upload_records(spark, data_dir)), quarantine_path
    )


def upload_type_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that cause a numeric, date or boolean column to be inferred as string."""
    return upload_typing.find_type_blockers(
        Uploads(_read_upload_records(spark, data_dir))
    )


def upload_lossy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that lose leading zeros or precision when cast to a numeric type."""
    return upload_typing.find_lossy_types(
        Uploads(_read_upload_records(spark, data_dir))
    )


def upload_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and repeated headers in each upload."""
    return upload_quality.count_duplicate_rows(
        Uploads(_read_upload_records(spark, data_dir))
    )


def upload_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely separator of each upload."""
    return upload_quality.detect_separators(_read_upload_records(spark, data_dir))


def profile_uploads_by_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload using its detected separator."""
    records = upload_quality.normalize_separators(_read_upload_records(spark, data_dir))
    return upload_profiles.profile_uploads(Uploads(materialize(records, "records")))


def csv_recover_broken_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upload cells, recovering and flagging those in records with malformed quotes."""
    return upload_quality.recover_cells(Uploads(_read_upload_records(spark, data_dir)))


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive uploads with the same file name."""
    return upload_history.detect_schema_drift(
        _read_uploads(spark, data_dir), _read_upload_records(spark, data_dir)
    )


def upload_stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag re-uploads that differ from the table stored under their file name."""
    return upload_history.detect_stale_tables(
        _read_uploads(spark, data_dir), _read_upload_records(spark, data_dir)
    )


def upload_union_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the union of all uploads for each file name."""
    return upload_history.profile_by_file_name(
        _read_uploads(spark, data_dir), _read_upload_records(spark, data_dir)
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def _read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_records")
