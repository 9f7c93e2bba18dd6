"""Parse uploaded CSV files stored in a single table with one row per record.

Records have `job_id`, `record_no` and `record_text`, and may be out of order or duplicated.
Record 0 is an upload's header, which is valid unless it is missing, empty or malformed. Data
rows are the subsequent records that are neither empty nor malformed.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, posexplode, size, when

from tallyglass.functions.basics import built_once
from tallyglass.functions.csv_text import (
    DEFAULT_DIALECT,
    Dialect,
    PerRowDialect,
    to_csv_record,
    pad_or_truncate,
    is_well_formed,
    record_cells,
    split_fields,
    unquote,
    unquote_all,
    strip_byte_order_mark,
)
from tallyglass.functions.names import clean_names, deduplicate_names
from tallyglass.operators.columns import union_all
from tallyglass.operators.placement import PartitionStrategy, attach, split_by_skew
from tallyglass.workspace import materialize

RECORD_COLUMNS = ("job_id", "record_no", "record_text")
COLUMN_KEYS = ["job_id", "ordinal"]

PartitionedTransform = Callable[[DataFrame, PartitionStrategy], DataFrame]

# Limits for the job_id range predicates pushed down to the scan: range count and ids per range.
_MAX_ID_RANGES = 32
_IDS_PER_RANGE = 4096


class Uploads:
    """A table of CSV records that supports per-upload transformations.

    Attributes:
        records: The raw input records.
        dialect: The CSV dialect shared by all records.
    """

    def __init__(self, records: DataFrame, dialect: Dialect = DEFAULT_DIALECT):
        self.records = records.select(*RECORD_COLUMNS)
        self.dialect = dialect

    @cached_property
    def manifest(self) -> DataFrame:
        """One materialized row per upload: `job_id`, `delivered` count, `header_text` and `width`.

        `width` is the number of header fields, or null if the header is invalid.
        """
        uploads = self.records.selectExpr(
            "job_id", "if(record_no = 0, record_text, NULL) AS text"
        )
        sizes = uploads.groupBy("job_id").agg(
            count("*").alias("delivered"), F.max("text").alias("record_text")
        )
        return materialize(_add_header_text_and_width(sizes, self.dialect), "manifest")

    @cached_property
    def placements(self) -> list[PartitionStrategy]:
        """Partition strategies by upload size. Joined tables may have a row per upload column."""
        return split_by_skew(
            self.manifest, ["job_id"], "sum(delivered)", "sum(coalesce(width, 1))"
        )

    def headers(self) -> DataFrame:
        """Return one row per valid header, with `job_id`, `header_text` and `width`."""
        return self.manifest.filter("width IS NOT NULL").drop("delivered")

    def columns(self) -> DataFrame:
        """Return one row per header field, as in `parse_header_columns`."""
        return _explode_header_fields(self.headers(), self.dialect)

    def with_column_names(self, df: DataFrame) -> DataFrame:
        """Add `column_name` to a table with one row per `job_id` and `ordinal`."""
        names = self.columns().select(*COLUMN_KEYS, "column_name")
        # Force a sort-merge join: Spark estimates the size of the names from the compressed
        # headers and would otherwise broadcast them.
        return names.hint("merge").join(df, COLUMN_KEYS)

    def map_rows(self, transform: PartitionedTransform) -> DataFrame:
        """Apply `transform(rows, strategy)` to the small and large uploads and union the results.

        Rows have `job_id`, `record_no`, `record_text` and `fields`. Fields are still quoted and
        are padded or truncated to the header width. Duplicates and uploads without a valid header
        are dropped. The header is kept as record 0 so that uploads without data rows still appear.
        """
        return union_all(
            transform(self._rows(strategy), strategy) for strategy in self.placements
        )

    def map_cells(self, transform: PartitionedTransform) -> DataFrame:
        """Like `map_rows`, with a row per cell: `job_id`, `record_no`, `ordinal`, `cell`, `cnt`.

        `cnt` is 1 for data cells. The header adds a null placeholder with `cnt` 0 for each column.
        """
        return self.map_rows(
            lambda rows, strategy: transform(
                _explode_cells(rows, self.dialect), strategy
            )
        )

    def cells(self) -> DataFrame:
        """Return a `cell` per data row and header column, by `job_id`, `record_no`, `ordinal`."""
        return self.map_cells(
            lambda cells, _: cells.filter("record_no > 0").drop("cnt")
        )

    def _rows(self, strategy: PartitionStrategy) -> DataFrame:
        is_header_or_data, fields, resized_fields = _row_parsing_exprs(self.dialect)
        rows = strategy.place(self.records.filter(is_header_or_data)).distinct()
        return (
            strategy.attach(rows, self.headers().select("job_id", "width"), ["job_id"])
            .select("*", fields)
            .select(*RECORD_COLUMNS, resized_fields)
        )


def normalize_records(
    records: DataFrame, dialect: Dialect | PerRowDialect
) -> DataFrame:
    """Convert records to the default dialect, dropping empty and malformed ones.

    This is a projection, so it works on both batch and streaming DataFrames. It lets every upload
    job, including the stores and streaming jobs, accept records in any dialect.
    """
    text = col("record_text")
    without_bom = when(col("record_no") == 0, strip_byte_order_mark(text)).otherwise(
        text
    )
    is_valid = (text != "") & dialect.applied(
        lambda row_dialect: is_well_formed(text, row_dialect)
    )
    valid_records = records.withColumn("record_text", without_bom).filter(is_valid)
    return valid_records.withColumn("record_text", to_csv_record(record_cells(dialect)))


def parse_valid_headers(
    records: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return the same rows as `Uploads.headers`, for jobs that only need the headers."""
    header_records = (
        records.filter("record_no = 0").select("job_id", "record_text").distinct()
    )
    return _add_header_text_and_width(header_records, dialect).filter(
        "width IS NOT NULL"
    )


def parse_header_columns(
    records: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return one row per field of each valid header, keyed by `job_id` and `ordinal`.

    `raw_name` is the original field, `clean_name` is its sanitized identifier and `column_name`
    is that identifier made unique within the upload.
    """
    return _explode_header_fields(parse_valid_headers(records, dialect), dialect)


def filter_named_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose `file_name` is neither null nor empty."""
    return uploads.filter("file_name != ''")


def filter_by_jobs(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Semi-join `df` on `job_id` to `jobs`, which must have unique ids and is read more than once.

    Jobs in the same load or batch usually have adjacent ids. Their id ranges are also pushed down
    to the scan, which uses file statistics to skip the rest of a long history.
    """
    aggs = [
        count("*").alias("jobs"),
        F.min("job_id").alias("lo"),
        F.max("job_id").alias("hi"),
    ]
    id_ranges = (
        jobs.groupBy(F.expr(f"job_id DIV {_IDS_PER_RANGE}"))
        .agg(*aggs)
        .take(_MAX_ID_RANGES + 1)
    )
    if len(id_ranges) > _MAX_ID_RANGES:
        id_ranges = [jobs.agg(*aggs).first()]
    predicate = " OR ".join(
        f"job_id BETWEEN {row.lo}L AND {row.hi}L" for row in id_ranges
    )
    df = df.filter(predicate or "false")
    job_count = sum(row.jobs for row in id_ranges)
    return attach(df, jobs.select("job_id"), ["job_id"], "left_semi", job_count)


def _add_header_text_and_width(
    header_records: DataFrame, dialect: Dialect
) -> DataFrame:
    text, width = _header_exprs(dialect)
    return header_records.select("*", text).select("*", width).drop("record_text")


def _explode_header_fields(headers: DataFrame, dialect: Dialect) -> DataFrame:
    for name, expr in _column_name_exprs(dialect).items():
        headers = headers.withColumn(name, expr)
    fields = posexplode(arrays_zip(*_column_name_exprs(dialect))).alias(
        "ordinal", "names"
    )
    return headers.select("job_id", fields).select(*COLUMN_KEYS, "names.*")


def _explode_cells(rows: DataFrame, dialect: Dialect) -> DataFrame:
    fields = rows.selectExpr(
        "job_id", "record_no", "posexplode(fields) AS (ordinal, field)"
    )
    return fields.select(
        "job_id", "record_no", "ordinal", *_cell_and_count_exprs(dialect)
    )


@built_once
def _header_exprs(dialect: Dialect) -> tuple[Column, Column]:
    """Return expressions for `header_text` and the `width` derived from it."""
    text = col("header_text")
    is_valid = (text != "") & is_well_formed(text, dialect)
    return (
        strip_byte_order_mark(col("record_text")).alias("header_text"),
        when(is_valid, size(split_fields(text, dialect))).alias("width"),
    )


@built_once
def _column_name_exprs(dialect: Dialect) -> dict[str, Column]:
    return {
        "raw_name": unquote_all(split_fields(col("header_text"), dialect), dialect),
        "clean_name": clean_names(col("raw_name")),
        "column_name": deduplicate_names(col("clean_name")),
    }


@built_once
def _row_parsing_exprs(dialect: Dialect) -> tuple[Column, Column, Column]:
    """Return the header-or-data filter, the fields, and the fields resized to the header width."""
    record_no = col("record_no")
    text = col("record_text")
    return (
        (record_no == 0)
        | ((record_no > 0) & (text != "") & is_well_formed(text, dialect)),
        split_fields(text, dialect).alias("fields"),
        pad_or_truncate(col("fields"), col("width")).alias("fields"),
    )


@built_once
def _cell_and_count_exprs(dialect: Dialect) -> tuple[Column, Column]:
    is_data = col("record_no") > 0
    cell = when(is_data, unquote(col("field"), dialect))
    return cell.alias("cell"), is_data.cast("bigint").alias("cnt")
