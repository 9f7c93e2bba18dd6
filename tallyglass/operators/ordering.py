"""Row numbering, top-N and range splits that avoid sorting a whole table or group in one task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyglass.operators.placement import attach, coalesce_partitions
from tallyglass.settings import shuffle_partitions
from tallyglass.workspace import materialize

SortOrder = Sequence[str | Column]

_RANGE_INDEX_COL = "range__index"
_RANGE_ROW_COL = "range__row"
_RANGE_GROUP_COL = "range__group"
_RANGE_OFFSET_COL = "range__shift"


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number as `output_col`, sorted by `order` within each `by` group.

    Rows are range partitioned, and each partition is offset by the number of preceding rows.
    Partition boundaries come from sampling, so rows are materialized before they are counted.
    `order` must have no ties. Nulls in `by` are grouped like any other value.
    """
    id_cols = {
        _RANGE_INDEX_COL: spark_partition_id(),
        _RANGE_ROW_COL: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order).withColumns(id_cols), "ranges")
    # Wrap the grouping columns in a struct to make the join null-safe.
    sorted_df = sorted_df.withColumn(_RANGE_GROUP_COL, struct(*by, lit(0)))
    join_keys = [_RANGE_GROUP_COL, _RANGE_INDEX_COL] if by else [_RANGE_INDEX_COL]
    ranges_df = sorted_df.groupBy(*join_keys).agg(
        count("*").alias("size"), F.min(_RANGE_ROW_COL).alias("start")
    )
    # This window processes only one row per range partition.
    rows_before = F.sum("size").over(
        Window.partitionBy(*join_keys[:-1]).orderBy(_RANGE_INDEX_COL)
    ) - col("size")
    offsets_df = ranges_df.select(
        *join_keys, (rows_before - col("start")).alias(output_col)
    )
    num_offsets = ranges_df.count() if by else shuffle_partitions(df.sparkSession)
    joined_df = attach(sorted_df, offsets_df, join_keys, lookup_rows=num_offsets)
    return joined_df.withColumn(output_col, col(output_col) + col(_RANGE_ROW_COL)).drop(
        _RANGE_GROUP_COL, _RANGE_INDEX_COL, _RANGE_ROW_COL
    )


def add_prefix_sums(
    df: DataFrame, order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `amounts`, sorted by `order`.

    Sums are computed per range partition, as in `add_row_numbers`. Amounts must not be null.
    """
    id_cols = {
        _RANGE_INDEX_COL: spark_partition_id(),
        _RANGE_ROW_COL: monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order).withColumns({**amounts, **id_cols}), "ranges"
    )

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            name
        )

    ranges_df = sorted_df.groupBy(_RANGE_INDEX_COL).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    # This window processes only one row per range partition.
    offset = struct(
        *(
            sum_preceding(name, Window.orderBy(_RANGE_INDEX_COL)).alias(name)
            for name in amounts
        )
    )
    offsets_df = ranges_df.select(_RANGE_INDEX_COL, offset.alias(_RANGE_OFFSET_COL))
    partition_window = Window.partitionBy(_RANGE_INDEX_COL).orderBy(_RANGE_ROW_COL)
    local_sums_df = sorted_df.withColumns(
        {name: sum_preceding(name, partition_window) for name in amounts}
    )
    joined_df = attach(
        local_sums_df,
        offsets_df,
        [_RANGE_INDEX_COL],
        lookup_rows=shuffle_partitions(df.sparkSession),
    )
    prefix_sums = {name: col(name) + col(_RANGE_OFFSET_COL)[name] for name in amounts}
    return joined_df.withColumns(prefix_sums).drop(
        _RANGE_INDEX_COL, _RANGE_ROW_COL, _RANGE_OFFSET_COL
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a zero-based row number in `rank_col`.

    Spark rewrites a row number filter as a window group limit before the shuffle, so each task
    emits at most `n` rows per group regardless of group size. That optimization only applies up
    to a threshold; above it, rows are numbered using range partitioning instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        top_n_df = add_row_numbers(df, order, rank_col, by).filter(col(rank_col) < n)
        return top_n_df.withColumn(rank_col, col(rank_col).cast("int"))
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n).withColumn(rank_col, col(rank_col) - 1)


def collect_list_ordered(value: Column, order_col: str) -> Column:
    """Collect `value` into an array sorted by the unique `order_col`. For bounded groups only."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` on a non-null `column` into `num_splits` ordered ranges of similar row count."""
    if num_splits < 2:
        return [df] * num_splits
    value = col(column)
    quantiles = percentile_approx(
        value, [i / num_splits for i in range(1, num_splits)], 50 * num_splits
    )
    quantile_values = (
        coalesce_partitions(df).agg(quantiles.cast("array<string>")).first()[0]
    )
    if quantile_values is None:
        return [df] * num_splits
    bounds = [
        lit(quantile).cast(df.schema[column].dataType) for quantile in quantile_values
    ]
    inner_predicates = [
        (value > start) & (value <= end) for start, end in itertools.pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (value <= bounds[0], *inner_predicates, value > bounds[-1])
    ]
