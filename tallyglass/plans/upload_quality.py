"""Data quality checks for uploads: missing, duplicate or malformed records and CSV dialects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallyglass.functions.csv_text import (
    SEPARATOR_NAMES,
    Dialect,
    PerRowDialect,
    pad_or_truncate,
    is_well_formed,
    parse_malformed_record,
    split_fields,
    unquote_all,
    strip_byte_order_mark,
)
from tallyglass.operators.columns import union_all
from tallyglass.operators.placement import PartitionStrategy, attach
from tallyglass.sources.parquet import write_table
from tallyglass.sources.uploads import RECORD_COLUMNS, Uploads, normalize_records
from tallyglass.workspace import materialize

SEPARATORS = tuple(SEPARATOR_NAMES)


def audit_records(
    uploads: Uploads, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Audit the records of every upload and quarantine the malformed ones for review.

    Returns one row per upload with counts of delivered, resent, missing, empty, broken, short and
    long records. The last three kinds are written to `quarantine_path` with their `reason`.
    """
    classified = union_all(
        _classify_records(uploads, partitioning) for partitioning in uploads.placements
    )
    classified = materialize(classified, "audit")
    malformed = classified.filter("record_text IS NOT NULL")
    write_table(
        malformed.select("job_id", "record_no", "reason", "record_text"),
        quarantine_path,
        mode,
    )

    def null_if_no_header(count: Column) -> Column:
        return when(F.max("width").isNotNull(), count)

    reason = col("reason")
    expected_count = greatest(F.max("record_no"), lit(-1)) + 1
    return classified.groupBy("job_id").agg(
        F.sum("copies").alias("delivered"),
        (F.sum("copies") - F.count("*")).alias("resent"),
        (expected_count - count_if(col("record_no") >= 0)).alias("missing"),
        F.max("width").alias("header_fields"),
        count_if(reason == "empty").alias("empty_records"),
        count_if(reason == "broken").alias("broken_records"),
        count_if(reason.isin("short", "long", "sound")).alias("data_rows"),
        null_if_no_header(count_if(reason == "short")).alias("short_rows"),
        null_if_no_header(count_if(reason == "long")).alias("long_rows"),
    )


def count_duplicate_rows(uploads: Uploads) -> DataFrame:
    """Return `data_rows`, `distinct_rows`, `header_repeats` and `first_header_repeat` per upload.

    Duplicate rows and repeated headers both suggest concatenated files. Duplicates break the
    uniqueness of ID columns, and a header in the data causes every column to be inferred as text.
    Rows are compared on their unquoted cells, padded or truncated to the header width. A repeated
    header may still start with a byte order mark (BOM).
    """
    dialect = uploads.dialect
    text = col("record_text")
    header = unquote_all(split_fields(col("header_text"), dialect), dialect)
    headers = uploads.headers().select("job_id", header.alias("header"))
    fields_without_bom = pad_or_truncate(
        split_fields(strip_byte_order_mark(text), dialect), size("fields")
    )
    cells_without_bom = when(
        text != strip_byte_order_mark(text), unquote_all(fields_without_bom, dialect)
    )
    is_repeated_header = (col("record_no") > 0) & (
        coalesce(cells_without_bom, "cells") == col("header")
    )

    def count_duplicates(rows: DataFrame, partitioning: PartitionStrategy) -> DataFrame:
        return (
            partitioning.attach(rows, headers, ["job_id"])
            .withColumn("cells", unquote_all(col("fields"), dialect))
            .withColumn("repeat_no", when(is_repeated_header, col("record_no")))
            .groupBy("job_id", "cells")
            .agg(
                expr("count_if(record_no > 0) AS cnt"),
                F.count("repeat_no").alias("repeats"),
                F.min("repeat_no").alias("repeat_no"),
            )
            .groupBy("job_id")
            .agg(
                F.sum("cnt").alias("data_rows"),
                expr("count_if(cnt > 0) AS distinct_rows"),
                F.sum("repeats").alias("header_repeats"),
                F.min("repeat_no").alias("first_header_repeat"),
            )
        )

    return uploads.map_rows(count_duplicates)


def detect_separators(
    records: DataFrame, candidates: Sequence[str] = SEPARATORS
) -> DataFrame:
    """Detect each upload's most likely `separator`, with its `column_count` and `matching_rows`.

    A file read with the wrong separator parses as a single text column. A candidate qualifies if
    it splits the header into multiple well-formed fields. Candidates are ranked by how many rows
    match the header's field count, with ties broken by higher field count and then by earlier
    position in `candidates`. Uploads with no qualifying candidate are omitted.
    """
    text = col("record_text")
    dialects = [Dialect(separator) for separator in candidates]
    field_counts = (
        when(
            text.contains(dialect.separator) & is_well_formed(text, dialect),
            size(split_fields(text, dialect)),
        )
        for dialect in dialects
    )
    text_without_bom = when(
        col("record_no") == 0, strip_byte_order_mark(text)
    ).otherwise(text)
    best_candidate = F.max(
        struct("matching_rows", "column_count", -col("place"), "separator")
    )
    return (
        records.select("job_id", "record_no", text_without_bom.alias("record_text"))
        .distinct()
        .select("*", posexplode(array(*field_counts)).alias("place", "column_count"))
        .filter("column_count > 1")
        .groupBy("job_id", "place", "column_count")
        .agg(
            expr("count_if(record_no > 0) AS matching_rows"),
            expr("any(record_no = 0) AS fits_header"),
        )
        .filter("fits_header")
        .withColumn("separator", get(lit(list(candidates)), "place"))
        .groupBy("job_id")
        .agg(best_candidate.alias("best"))
        .select("job_id", "best.separator", "best.column_count", "best.matching_rows")
    )


def normalize_separators(
    records: DataFrame, candidates: Sequence[str] = SEPARATORS
) -> DataFrame:
    """Apply `normalize_records` to each upload using its detected separator.

    Falls back to the first candidate when no separator is detected.
    """
    separators = detect_separators(records, candidates).select("job_id", "separator")
    separators = materialize(separators, "separators")
    with_separator = attach(records, separators, ["job_id"], "left", separators.count())
    dialects = PerRowDialect(tuple(map(Dialect, candidates)))
    normalized = normalize_records(
        with_separator.fillna(candidates[0], ["separator"]), dialects
    )
    return normalized.drop("separator")


def recover_cells(uploads: Uploads) -> DataFrame:
    """Return the cells of all uploads, including those from records with malformed quoting.

    Well-formed records are parsed strictly. Malformed records are parsed on a best-effort basis
    and flagged as `recovered`. Headers are recovered the same way, so only empty records and
    uploads with a missing or empty header are dropped.
    """
    text = col("record_text")
    dialect = uploads.dialect
    is_valid = is_well_formed(text, dialect)
    strict_cells = unquote_all(split_fields(text, dialect), dialect)
    cells = when(is_valid, strict_cells).otherwise(
        parse_malformed_record(text, dialect)
    )
    widths = (
        uploads.manifest.withColumnRenamed("header_text", "record_text")
        .filter(text != "")
        .select("job_id", size(cells).alias("width"))
    )
    data_records = uploads.records.filter((col("record_no") > 0) & (text != ""))
    rows = union_all(
        partitioning.attach(
            partitioning.place(data_records).distinct(), widths, ["job_id"]
        )
        for partitioning in uploads.placements
    )
    exploded_cells = posexplode(pad_or_truncate(col("cells"), col("width"))).alias(
        "ordinal", "cell"
    )
    return rows.withColumns({"cells": cells, "recovered": ~is_valid}).select(
        "job_id", "record_no", exploded_cells, "recovered"
    )


def _classify_records(uploads: Uploads, partitioning: PartitionStrategy) -> DataFrame:
    """Deduplicate records, adding `copies` and `reason`. Only malformed records keep their text."""
    text = col("record_text")
    field_count = col("fields")
    reason = (
        when(col("record_no") <= 0, "header")
        .when(text == "", "empty")
        .when(~is_well_formed(text, uploads.dialect), "broken")
        .when(field_count < col("width"), "short")
        .when(field_count > col("width"), "long")
        .otherwise("sound")
    )
    records = partitioning.place(uploads.records)
    deduplicated = records.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        partitioning.attach(
            deduplicated,
            uploads.headers().select("job_id", "width"),
            ["job_id"],
            "left",
        )
        .withColumn("fields", size(split_fields(text, uploads.dialect)))
        .withColumn("reason", reason)
        .withColumn(
            "record_text", when(col("reason").isin("broken", "short", "long"), text)
        )
        .drop("fields")
    )
