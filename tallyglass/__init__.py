"""Ingest, profile and preview tables with Spark."""

from tallyglass.functions.csv_text import Dialect
from tallyglass.operators.approximate import (
    approx_equal_depth_bins,
    approx_profile_columns,
    approx_top_values,
    combine_sketches,
    sampled_histogram,
    sketch_columns,
)
from tallyglass.operators.charts import one_row_per_bar
from tallyglass.operators.columns import dedupe_columns, normalize_columns
from tallyglass.operators.drift import distribution_drift
from tallyglass.operators.frequency import (
    filter_non_blank,
    top_k_share,
    top_k_values,
    top_k_with_other,
    value_counts,
)
from tallyglass.operators.histogram import (
    date_bin,
    date_histogram,
    date_range,
    histogram_by_group,
    histogram_grid,
    histogram_zoom,
    numeric_bin,
    numeric_histogram,
    numeric_range,
)
from tallyglass.operators.keys import near_key_search
from tallyglass.operators.preview import (
    paginate,
    preview_page,
    sample_preview,
    stringify_rows,
)
from tallyglass.operators.profile import (
    chart_columns,
    column_completeness,
    distinct_count,
    near_unique_repeats,
    profile_columns,
    profile_distributions,
    row_count,
)
from tallyglass.operators.references import find_references
from tallyglass.plans.csv_tables import (
    csv_to_parquet,
    lines_to_parquet,
    load_with_schema,
    profile_csv,
    read_typed,
)
from tallyglass.plans.header_check import compare_headers
from tallyglass.rules import ChartRules
from tallyglass.session import build_session
from tallyglass.sources.parquet import TableExistsError, query_table, write_table
from tallyglass.sources.text_files import NoCsvDataError
from tallyglass.sources.uploads import Uploads

__all__ = [
    "ChartRules",
    "Dialect",
    "NoCsvDataError",
    "TableExistsError",
    "Uploads",
    "approx_equal_depth_bins",
    "approx_profile_columns",
    "approx_top_values",
    "build_session",
    "chart_columns",
    "column_completeness",
    "combine_sketches",
    "compare_headers",
    "csv_to_parquet",
    "date_bin",
    "date_histogram",
    "date_range",
    "dedupe_columns",
    "distinct_count",
    "distribution_drift",
    "filter_non_blank",
    "find_references",
    "histogram_by_group",
    "histogram_grid",
    "histogram_zoom",
    "lines_to_parquet",
    "load_with_schema",
    "near_key_search",
    "near_unique_repeats",
    "normalize_columns",
    "numeric_bin",
    "numeric_histogram",
    "numeric_range",
    "one_row_per_bar",
    "paginate",
    "preview_page",
    "profile_columns",
    "profile_csv",
    "profile_distributions",
    "query_table",
    "read_typed",
    "row_count",
    "sample_preview",
    "sampled_histogram",
    "sketch_columns",
    "stringify_rows",
    "top_k_share",
    "top_k_values",
    "top_k_with_other",
    "value_counts",
    "write_table",
]
