"""Build column profiles and charts from value counts."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from tallyglass.functions.axes import all_bin_indexes, bin_index, bin_label, fitted_axis
from tallyglass.functions.basics import bind, built_once
from tallyglass.functions.values import (
    finite_or_null,
    is_non_blank,
    null_to_empty,
    value_sort_keys,
)
from tallyglass.operators.ordering import top_n_per_group
from tallyglass.operators.placement import PartitionStrategy
from tallyglass.rules import (
    ALL_SAME,
    ALL_UNIQUE,
    COLUMN,
    DATE,
    DEFAULT_RULES,
    NUMBER,
    OTHER,
    PIE,
    TOP4,
    ChartRules,
)

PROFILE_COLUMNS = ("data_type", "graph_type", "row_count", "distinct_count")
PROFILE_SCHEMA = """
    ordinal int, column_name string, data_type string, graph_type string,
    row_count bigint, distinct_count bigint
"""
BAR_COLUMNS = ("position", "label", "cnt", "is_other")

_VALUE_COLUMNS = ("label", "number", "cnt")

# Chart modes, which determine how a column's values map to bars.
_NOTHING, _BINS, _TOP_VALUES, _ALL_VALUES = range(4)


def graph_type(rules: ChartRules) -> Column:
    """Derive the graph type from `data_type`, `row_count` and `distinct_count`."""
    return expr(f"""CASE WHEN distinct_count = row_count THEN '{ALL_UNIQUE}'
                 WHEN distinct_count = 1 THEN '{ALL_SAME}'
                 WHEN distinct_count <= {rules.pie_max} THEN '{PIE}'
                 WHEN data_type IN ('{NUMBER}', '{DATE}') THEN '{COLUMN}'
                 ELSE '{TOP4}' END""")


def column_count_aggregates() -> dict[str, Column]:
    """Return the aggregates that compute `row_count` and `distinct_count` from value counts."""
    return {"row_count": F.sum("cnt"), "distinct_count": expr("count_if(cnt > 0)")}


def summarize(
    counts_df: DataFrame, keys: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per profiled column with `keys`, the profile columns and `null_count`."""
    count_aggs = (
        agg_expr.alias(name) for name, agg_expr in column_count_aggregates().items()
    )
    null_count = expr("sum(if(label IS NULL, cnt, 0)) AS null_count")
    summary_df = counts_df.groupBy(*keys, "data_type").agg(*count_aggs, null_count)
    return summary_df.withColumn("graph_type", graph_type(rules))


def build_charts(
    counts_df: DataFrame,
    keys: Sequence[str],
    strategy: PartitionStrategy,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate value counts into one row per column with its metadata, profile and `bars`.

    `bars` is an array of (`label`, `cnt`, `is_other`) structs, or null if all values are unique.
    Each value is annotated with its column's chart mode and mapped to a candidate bar: its bin,
    the value itself or null. Only the top-ranked candidates per column are collected into a row.
    """
    exprs = _build_chart_expressions(rules)
    metadata_cols = [name for name in counts_df.columns if name not in _VALUE_COLUMNS]
    candidates_df = (
        strategy.annotate(counts_df, keys, exprs.measures)
        .withColumns({"drawing": exprs.drawing, "axis": fitted_axis(rules)})
        .select(*metadata_cols, *exprs.measures, "drawing", *exprs.candidate, "cnt")
    )
    merged_df = strategy.merge_counts(
        candidates_df, col("drawing").isin(_NOTHING, _BINS)
    )
    return (
        top_n_per_group(merged_df, keys, exprs.order, rules.max_bars, "rank")
        .groupBy(*metadata_cols, *exprs.measures, "drawing")
        .agg(exprs.entries)
        .withColumn("axis", fitted_axis(rules))
        .select(*metadata_cols, *exprs.result)
    )


def one_row_per_bar(charts_df: DataFrame, keep_barless: bool = False) -> DataFrame:
    """Explode `bars` into rows with a zero-based `position`.

    With `keep_barless`, a column without bars keeps one row, in which the bar columns are null.
    """
    explode_fn = posexplode_outer if keep_barless else posexplode
    exploded_df = charts_df.select("*", explode_fn("bars").alias("position", "bar"))
    return exploded_df.select("*", "bar.*").drop("bars", "bar")


def make_bar(
    label: Column, counts: Mapping[str, Column], is_other: bool = False
) -> Column:
    """Build the struct for one chart bar."""
    named_counts = (count.alias(name) for name, count in counts.items())
    return struct(label.alias("label"), *named_counts, lit(is_other).alias("is_other"))


def append_other_bar(bars: Column, totals: Mapping[str, Column]) -> Column:
    """Append an "other" bar holding each total minus the counts already in `bars`."""
    remainders = {
        name: aggregate(bars[name], total, lambda acc, count: acc - count)
        for name, total in totals.items()
    }
    return concat(bars, array(make_bar(lit(OTHER), remainders, is_other=True)))


class _ChartExpressions(NamedTuple):
    """Column expressions used by `build_charts`, in the order they are applied."""

    measures: dict[str, Column]
    drawing: Column
    candidate: list[Column]
    order: list[Column]
    entries: Column
    result: list[Column | str]


@built_once
def _build_chart_expressions(rules: ChartRules) -> _ChartExpressions:
    number = col("number")
    label = col("label")
    cnt = col("cnt")
    bounds = {
        "min_value": F.min(finite_or_null(number)),
        "max_value": F.max(finite_or_null(number)),
    }

    chart_type = graph_type(rules)
    chart_mode = (
        when(chart_type == ALL_UNIQUE, _NOTHING)
        .when(chart_type == TOP4, _TOP_VALUES)
        .when(
            (chart_type == COLUMN) & (col("distinct_count") >= rules.bin_threshold),
            _BINS,
        )
        .otherwise(_ALL_VALUES)
    )
    is_binned, is_top_k, is_all_values = (
        col("drawing") == mode for mode in (_BINS, _TOP_VALUES, _ALL_VALUES)
    )
    candidate_cols = [
        when(is_binned, bin_index()).alias("bin"),
        when(is_top_k | is_all_values, label).alias("label"),
        when(is_all_values, number).alias("number"),
    ]
    order = [
        when(is_top_k & is_non_blank(label), cnt).desc_nulls_last(),
        asc_nulls_last("bin"),
    ]

    is_visible = (
        when(is_top_k, is_non_blank(label) & (col("rank") < rules.top))
        .when(is_all_values, cnt > 0)
        .otherwise(col("bin").isNotNull())
    )
    entry = struct(
        "rank", "bin", make_bar(null_to_empty(label), {"cnt": cnt}).alias("bar")
    )
    bars = (
        when(
            is_binned,
            bind(map_from_arrays("entries.bin", "entries.bar.cnt"), _bins_to_bars),
        )
        .when(is_top_k, append_other_bar(col("entries.bar"), {"cnt": col("row_count")}))
        .when(is_all_values, col("entries.bar"))
    )
    return _ChartExpressions(
        measures=column_count_aggregates() | bounds,
        drawing=chart_mode,
        candidate=candidate_cols,
        order=[*order, *value_sort_keys(label, number)],
        entries=sort_array(collect_list(when(is_visible, entry))).alias("entries"),
        result=[
            chart_type.alias("graph_type"),
            "row_count",
            "distinct_count",
            bars.alias("bars"),
        ],
    )


def _bins_to_bars(counts: Column) -> Column:
    def make_bin_bar(index: Column) -> Column:
        return make_bar(bin_label(index), {"cnt": coalesce(counts[index], lit(0))})

    return transform(all_bin_indexes(), make_bin_bar)
