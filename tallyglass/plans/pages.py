"""Pagination for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyglass.operators.ordering import SortOrder
from tallyglass.operators.preview import paginate, preview_page
from tallyglass.plans.csv_tables import SOURCE_FILE_COL, SOURCE_ROW_COL
from tallyglass.rules import PAGE_SIZE
from tallyglass.sources.parquet import store_table


def read_table_page(
    spark: SparkSession,
    path: str,
    page: int = 0,
    size: int = PAGE_SIZE,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Read one page of a Parquet table, formatted as display strings.

    If `order` is omitted, tables converted from CSV keep their source order. Other tables are
    sorted by file path and row index.
    """
    df = spark.read.parquet(path)
    source_cols = [SOURCE_FILE_COL, SOURCE_ROW_COL]
    if not set(source_cols) <= set(df.columns):
        metadata_cols = col("_metadata.file_path"), col("_metadata.row_index")
        df = df.withColumns(dict(zip(source_cols, metadata_cols, strict=True)))
    return preview_page(
        df, order or source_cols, page, size, df.drop(*source_cols).columns
    )


def store_pages(
    df: DataFrame,
    order: SortOrder,
    path: str,
    size: int = PAGE_SIZE,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write and return the output of `paginate`, so that every page is equally cheap to read."""
    return store_table(paginate(df, order, size), path, mode)


def fetch_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """Read a stored page in row order. Files hold page ranges, so statistics prune most of them."""
    rows = spark.read.parquet(path).filter(col("page") == page)
    return rows.orderBy("row_num").select("row_num", "cells.*")
