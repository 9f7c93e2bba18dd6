"""Mapping from each query with an exact, deterministic result to its reference SQL."""

from tallyglass.queries import (
    csv_files,
    csv_files_sql,
    frequencies,
    frequencies_sql,
    histograms,
    histograms_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    uploads,
    uploads_sql,
)

EXACT_QUERIES = {
    csv_files.profile_csv: csv_files_sql.RESULT_CHARTS,
    csv_files.profile_csv_report: csv_files_sql.REPORT_ELEMENTS,
    csv_files.csv_to_parquet: csv_files_sql.TYPED_RESULTS_AS_TEXT,
    csv_files.large_csv_to_parquet: csv_files_sql.TICKET_RECORDS,
    csv_files.profile_large_csv: csv_files_sql.TICKET_CHARTS,
    csv_files.csv_scan: csv_files_sql.RESULT_RECORDS,
    csv_files.csv_load_with_schema: csv_files_sql.CHECKED_RESULTS,
    uploads.upload_cells: uploads_sql.UPLOAD_CELLS,
    uploads.csv_infer_schema: uploads_sql.INFERRED_TYPES,
    uploads.normalize_columns: uploads_sql.CLEAN_NAMES,
    uploads.dedupe_columns: uploads_sql.UNIQUE_NAMES,
    uploads.profile_uploads: uploads_sql.UPLOAD_PROFILES,
    uploads.upload_distributions: uploads_sql.UPLOAD_CHARTS,
    uploads.upload_previews: uploads_sql.UPLOAD_PREVIEWS,
    uploads.upload_job_results: uploads_sql.JOB_OUTCOMES,
    uploads.upload_store_keep_first: uploads_sql.FIRST_UPLOAD_TABLES,
    uploads.upload_store_replace: uploads_sql.LATEST_TABLES,
    uploads.upload_store_pages: uploads_sql.STORED_PAGES,
    uploads.upload_record_audit: uploads_sql.RECORD_AUDIT,
    uploads.upload_type_blockers: uploads_sql.TYPE_BLOCKERS,
    uploads.upload_lossy_types: uploads_sql.LOSSY_TYPES,
    uploads.upload_repeated_rows: uploads_sql.DUPLICATE_ROWS,
    uploads.upload_separators: uploads_sql.LIKELY_SEPARATORS,
    uploads.upload_schema_drift: uploads_sql.SCHEMA_CHANGES,
    uploads.upload_stale_tables: uploads_sql.STALE_TABLES,
    uploads.upload_union_profile: uploads_sql.PROFILES_BY_FILE_NAME,
    tables.parquet_sink: tables_sql.WRITE_MODE_OUTCOMES,
    tables.parquet_scan: tables_sql.SELECTED_GRADE_COLUMNS,
    tables.filter_non_blank: tables_sql.NON_BLANK_REMARKS,
    tables.stringify_rows: tables_sql.GRADES_AS_TEXT,
    tables.preview_page: tables_sql.THIRD_PAGE,
    tables.paginate_table: tables_sql.PAGE_POSITIONS,
    histograms.numeric_range: histograms_sql.NUMBER_RANGES,
    histograms.numeric_bin: histograms_sql.SCORE_AND_FEE_BINS,
    histograms.numeric_histogram: histograms_sql.NUMBER_HISTOGRAMS,
    histograms.date_range: histograms_sql.DATE_RANGES,
    histograms.date_bin: histograms_sql.EXAM_PERIODS,
    histograms.date_histogram: histograms_sql.DATE_HISTOGRAMS,
    histograms.fill_empty_bins: histograms_sql.SCORES_BY_SCHOOL,
    histograms.date_histogram_by_group: histograms_sql.GRADING_DAYS_BY_SCHOOL,
    histograms.histogram_grid: histograms_sql.SCORES_OVER_TIME,
    histograms.histogram_zoom: histograms_sql.ZOOMED_HISTOGRAMS,
    histograms.distribution_drift: histograms_sql.DRIFT_BETWEEN_YEARS,
    frequencies.value_counts: frequencies_sql.GRADE_VALUE_COUNTS,
    frequencies.top_k_values: frequencies_sql.TOP_SIGNUP_VALUES,
    frequencies.top_k_with_other: frequencies_sql.TOP_GRADE_TEXTS,
    frequencies.top_k_share: frequencies_sql.ANSWER_SHARES,
    frequencies.top_k_by_group: frequencies_sql.CLUB_SHARES_BY_SCHOOL,
    frequencies.profile_nested_columns: frequencies_sql.TOP_NESTED_VALUES,
    profiles.row_count: profiles_sql.ROW_COUNTS,
    profiles.distinct_count: profiles_sql.SIGNUP_DISTINCT_COUNTS,
    profiles.profile_columns: profiles_sql.GRADE_PROFILE,
    profiles.profile_distributions: profiles_sql.GRADE_CHARTS,
    profiles.profile_narrow_types: profiles_sql.NARROW_GRADE_PROFILE,
    profiles.profile_wide_table: profiles_sql.ANSWER_CHARTS,
    profiles.profile_by_group: profiles_sql.PROFILES_BY_SCHOOL,
    profiles.profile_catalog: profiles_sql.CATALOG_ENTRIES,
    profiles.profile_incremental_merge: profiles_sql.PROFILES_AFTER_LOADS,
    profiles.column_completeness: profiles_sql.GRADE_COMPLETENESS,
    profiles.near_unique_repeats: profiles_sql.NEAR_UNIQUE_DUPLICATES,
    profiles.near_key_search: profiles_sql.NEAR_KEYS,
    streams.stream_csv_to_parquet: streams_sql.INGESTED_FILES,
    streams.stream_upload_progress: streams_sql.UPLOAD_PROGRESS,
    streams.stream_upload_profiles: uploads_sql.UPLOAD_PROFILES,
    streams.stream_profile_columns: streams_sql.FEED_PROFILE,
    streams.stream_top_k_share: streams_sql.FEED_SHARES,
    streams.stream_numeric_histogram: streams_sql.FEED_AMOUNT_HISTOGRAM,
    streams.stream_date_histogram: streams_sql.FEED_DAY_HISTOGRAM,
    streams.stream_daily_profile: streams_sql.DAILY_PROFILES,
}
