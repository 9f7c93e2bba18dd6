"""Byte spans within documents, as half-open intervals `[start, end)`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

SPAN_SCHEMA = "doc_id long, start long, end long"


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    marked = spans.withColumn("opening", group_start)
    grouped = marked.withColumn("start", F.max("opening").over(window))
    return grouped.groupBy("doc_id", "start").agg(F.max("end").alias("end"))


def span_to_slices(start: Column, end: Column, stride: int, length: int) -> Column:
    """Split a span of at least `length` bytes into an array of overlapping `(start, size)` slices.

    Every `length`-byte n-gram in the span is contained in exactly one slice.
    """

    def build_slice(slice_start: Column) -> Column:
        size = least(lit(stride + length - 1), end - slice_start)
        return struct(slice_start.alias("start"), size.alias("size"))

    max_start = greatest(start, end - length)
    return transform(sequence(start, max_start, lit(stride)), build_slice)


def explode_slices(docs: DataFrame, slices: Column) -> DataFrame:
    """Return one row per document slice, with the slice's fields and its bytes as `text`."""
    with_slices = docs.select(
        "doc_id", text_bytes().alias("text"), slices.alias("slices")
    )
    slice_text = expr("substring(text, int(start + 1), int(size))")
    return with_slices.select("doc_id", "text", inline("slices")).withColumn(
        "text", slice_text
    )
