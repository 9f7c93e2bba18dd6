"""Value frequencies: sorted value counts and top-k values with an "other" bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from tallyglass.functions.basics import named, percent
from tallyglass.functions.values import is_non_blank, null_to_empty, value_sort_keys
from tallyglass.operators.charts import (
    BAR_COLUMNS,
    make_bar,
    one_row_per_bar,
    append_other_bar,
)
from tallyglass.operators.columns import (
    resolve_fields,
    column_name,
    group_key,
    unpack_group_columns,
)
from tallyglass.operators.ordering import top_n_per_group, add_row_numbers
from tallyglass.operators.tally import count_table_values
from tallyglass.rules import DEFAULT_RULES


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is not null, empty or all spaces."""
    return df.filter(is_non_blank(named(column)))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's distinct values with their `cnt` and `position`, numbered by value.

    Null sorts first and is labelled with the empty string. A column may have as many distinct
    values as rows, so positions are assigned by range partitioning instead of a per-column window.
    """
    counts_df = (
        count_table_values(df, resolve_fields(df, columns))
        .filter("cnt > 0")
        .drop("data_type")
    )
    order = value_sort_keys(col("label"), col("number"))
    return add_row_numbers(counts_df, order, "position", by=["ordinal"]).select(
        column_name(df), "position", null_to_empty(col("label")).alias("label"), "cnt"
    )


def top_k_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = DEFAULT_RULES.top
) -> DataFrame:
    """Return the `k` most frequent non-blank values per column. Ties sort by ascending label."""
    counts_df = count_table_values(df, resolve_fields(df, columns)).filter(
        is_non_blank(col("label"))
    )
    ranked_df = top_n_per_group(
        counts_df, ["ordinal"], [desc("cnt"), "label"], k, "position"
    )
    return ranked_df.select(column_name(df), "position", "label", "cnt")


def top_k_with_other(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    k: int = DEFAULT_RULES.top,
) -> DataFrame:
    """Return the `top_k_values` rows plus an `is_other` row that counts all remaining rows.

    With `by`, bars are computed per group. Each row includes the `row_count` and
    `distinct_count` of its column.
    """
    keys = [*group_key(by), "ordinal"]
    bars_df = top_k_bars(
        count_table_values(df, resolve_fields(df, columns, by), by), keys, k
    )
    return bars_df.select(
        *unpack_group_columns(by),
        column_name(df),
        *BAR_COLUMNS,
        col("totals.cnt").alias("row_count"),
        "distinct_count",
    )


def top_k_share(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    k: int = DEFAULT_RULES.top,
) -> DataFrame:
    """Return the `top_k_with_other` bars, each with its percentage `share` of the row count."""
    keys = [*group_key(by), "ordinal"]
    bars_df = top_k_bars(
        count_table_values(df, resolve_fields(df, columns, by), by), keys, k
    )
    share = percent(col("cnt"), col("totals.cnt")).alias("share")
    return bars_df.select(
        *unpack_group_columns(by), column_name(df), *BAR_COLUMNS, share
    )


def top_k_bars(
    counts_df: DataFrame,
    keys: Sequence[str],
    k: int,
    count_cols: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Return each profiled column's top `k` values by `cnt` and an "other" bar, one row per bar.

    Each column in `count_cols` is broken down by bar, with its sum in the `totals` struct. Blanks
    are ranked last and hidden, not filtered out, so an all-blank column still gets an "other" bar.
    """
    sums = struct(*(F.sum(name).alias(name) for name in count_cols)).alias("totals")
    totals_df = counts_df.groupBy(*keys).agg(
        sums, expr("count_if(cnt > 0) AS distinct_count")
    )

    label = col("label")
    order = [when(is_non_blank(label), col("cnt")).desc_nulls_last(), label]
    entry = struct(
        "rank", make_bar(label, {name: col(name) for name in count_cols}).alias("bar")
    )
    entries = sort_array(collect_list(when(is_non_blank(label), entry)))
    top_k_df = (
        top_n_per_group(counts_df, keys, order, k, "rank")
        .groupBy(*keys)
        .agg(entries.alias("entries"))
    )

    bars = append_other_bar(
        col("entries.bar"), {name: col("totals")[name] for name in count_cols}
    )
    charts_df = (
        totals_df.join(top_k_df, list(keys)).withColumn("bars", bars).drop("entries")
    )
    return one_row_per_bar(charts_df)
