"""Table previews: display formatting, pagination and uniform sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, struct, xxhash64
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

from tallyglass.functions.basics import built_once, named
from tallyglass.functions.values import as_text, null_to_empty
from tallyglass.operators.columns import Field, resolve_fields
from tallyglass.operators.ordering import SortOrder, add_row_numbers
from tallyglass.operators.placement import attach, coalesce_partitions
from tallyglass.rules import PAGE_SIZE
from tallyglass.workspace import scratch_path, scratch_scope

# Pages within this many rows use a top-N query, which merges all candidates in a single task.
_TOP_N_ROWS = 2_000

# Page bounds are pushed down to the scan via strings. These types round-trip in any time zone.
_LOSSLESS_TEXT_TYPES = (NumericType, StringType, DateType, TimestampNTZType)

_ROW_INDEX_COL = "row__index"
_ROW_KEY_COL = "row__key"


def stringify_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Format every cell as a display string, replacing nulls with empty strings."""
    return df.select(*_format_columns(df, columns))


def preview_page(
    df: DataFrame,
    order_by: Sequence[str],
    page: int = 0,
    size: int = PAGE_SIZE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one page of formatted rows. `page` is 0-based and `row_num` is 1-based.

    `order_by` must be a unique sort key, or pages could overlap. For large offsets, only the key
    columns are sorted, and the page's rows are then fetched by key range.
    """
    if page < 0 or size < 1:
        raise ValueError("the page must be at least 0 and its size at least 1")
    keys = [named(name) for name in order_by]
    if (page + 1) * size > _TOP_N_ROWS:
        page_df = _slice_rows(df, keys, page * size, size).orderBy(*keys).limit(size)
    else:
        page_df = coalesce_partitions(df).orderBy(*keys).offset(page * size).limit(size)
    return _number_page_rows(page_df, keys, columns)


def paginate(
    df: DataFrame,
    order_by: SortOrder,
    size: int = PAGE_SIZE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's 0-based `page`, its `row_num` within the page and its formatted `cells`."""
    if size < 1:
        raise ValueError("the page size must be at least 1")
    return add_row_numbers(df, order_by, _ROW_INDEX_COL).select(
        expr(f"{_ROW_INDEX_COL} DIV {size} AS page"),
        expr(f"{_ROW_INDEX_COL} % {size} + 1 AS row_num"),
        struct(*_format_columns(df, columns)).alias("cells"),
    )


def sample_preview(
    df: DataFrame,
    key: Sequence[str],
    size: int = PAGE_SIZE,
    columns: Sequence[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a page of uniformly sampled rows, numbered in order of the unique `key`.

    The rows with the lowest key hashes are selected, so the sample does not depend on how the
    table is stored or partitioned.
    """
    sample_df = (
        coalesce_partitions(df).orderBy(xxhash64(lit(seed), *key), *key).limit(size)
    )
    return _number_page_rows(sample_df, key, columns)


def _slice_rows(
    df: DataFrame, keys: Sequence[Column], offset: int, limit: int
) -> DataFrame:
    """Return up to `limit` rows, skipping the first `offset` when ordered by `keys`."""
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "page-keys")
    with scratch_scope(spark):
        numbered = add_row_numbers(df.select(*keys), keys, _ROW_INDEX_COL)
        numbered.filter(
            col(_ROW_INDEX_COL).between(offset, offset + limit - 1)
        ).write.parquet(path)
    page_keys = spark.read.schema(numbered.schema).parquet(path)
    first_key = keys[0]
    first_key_type = df.select(keys[0]).schema[0].dataType
    if isinstance(first_key_type, _LOSSLESS_TEXT_TYPES):
        bounds = page_keys.agg(
            F.min(first_key).cast("string"), F.max(first_key).cast("string")
        ).first()
        lower, upper = (lit(bound).cast(first_key_type) for bound in bounds)
        df = df.filter(first_key.isNull() | first_key.between(lower, upper))
    # Wrap the keys in a struct to make the join null-safe.
    key = struct(*keys).alias(_ROW_KEY_COL)
    return attach(
        df.select("*", key), page_keys.select(key), [_ROW_KEY_COL], "left_semi", limit
    ).drop(_ROW_KEY_COL)


def _number_page_rows(
    page: DataFrame, order_by: SortOrder, columns: Sequence[str] | None
) -> DataFrame:
    """Number and format a page's rows. The unpartitioned window covers only that page."""
    row_num = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return page.select(row_num.alias("row_num"), *_format_columns(page, columns))


def _format_columns(df: DataFrame, columns: Sequence[str] | None) -> list[Column]:
    return [_format_field(field) for field in resolve_fields(df, columns)]


@built_once
def _format_field(field: Field) -> Column:
    return null_to_empty(as_text(field.value, field.data_type)).alias(field.name)
