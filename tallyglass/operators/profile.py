"""Profiling for typed tables: counts, summary kinds and charts for all columns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyglass.functions.values import finite_or_null, to_grouping_key, null_to_empty
from tallyglass.operators.charts import (
    BAR_COLUMNS,
    PROFILE_COLUMNS,
    build_charts,
    column_count_aggregates,
    one_row_per_bar,
    summarize,
)
from tallyglass.operators.columns import (
    Field,
    resolve_fields,
    column_name,
    group_key,
    unpack_group_columns,
)
from tallyglass.operators.placement import SaltedPartitioning
from tallyglass.operators.tally import count_table_values
from tallyglass.rules import DEFAULT_RULES, ChartRules


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the total `row_count` and the deduplicated count `distinct_rows`."""
    group_cols = [
        to_grouping_key(field.value, field.data_type).alias(f"value_{field.ordinal}")
        for field in resolve_fields(df, None)
    ]
    row_counts = df.groupBy(*group_cols).count()
    return row_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count", "count(*) AS distinct_rows"
    )


def distinct_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's exact `distinct_count`, counting null as a value, and `has_null`."""
    summary = summarize(
        count_table_values(df, resolve_fields(df, columns)), ["ordinal"]
    )
    has_null = (col("null_count") > 0).alias("has_null")
    return summary.select("ordinal", column_name(df), "distinct_count", has_null)


def profile_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each column's type class, summary kind, row count and exact distinct count.

    If `by` is given, each group is profiled separately, and null forms its own group.
    """
    value_counts = count_table_values(df, resolve_fields(df, columns, by), by, rules)
    summary = summarize(value_counts, [*group_key(by), "ordinal"], rules)
    return summary.select(
        *unpack_group_columns(by), "ordinal", column_name(df), *PROFILE_COLUMNS
    )


def chart_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the output of `profile_columns` plus a `bars` array with each column's chart."""
    fields = resolve_fields(df, columns)
    strategy = SaltedPartitioning(len(fields), stages_rows=False)
    charts = build_charts(
        count_table_values(df, fields, rules=rules), ["ordinal"], strategy, rules
    )
    return charts.select("ordinal", column_name(df), *PROFILE_COLUMNS, "bars")


def profile_distributions(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per column and chart bar. Unique columns have no chart."""
    return one_row_per_bar(chart_columns(df, columns, rules)).select(
        "column_name", *BAR_COLUMNS
    )


def column_completeness(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the null, blank, non-finite and usable values in each column.

    Charts either omit the unusable values or include them in the remainder bucket.
    """
    counts = array(*map(_completeness_agg, resolve_fields(df, columns)))
    totals = df.agg(count("*").alias("row_count"), counts.alias("counts"))
    return totals.select("row_count", inline("counts")).select(
        "ordinal",
        column_name(df),
        "row_count",
        F.expr("row_count - present AS null_count"),
        "blank_count",
        "non_finite_count",
        F.expr("present - blank_count - non_finite_count AS usable_count"),
    )


def near_unique_repeats(
    df: DataFrame, columns: Sequence[str] | None = None, min_percent: int = 90
) -> DataFrame:
    """Return duplicate values in columns whose distinct count is at least `min_percent` of rows.

    Only these duplicates prevent such a column from being a unique key.
    """
    fields = resolve_fields(df, columns)
    value_counts = count_table_values(df, fields)
    stats = value_counts.groupBy("ordinal").agg(
        *(expr.alias(name) for name, expr in column_count_aggregates().items())
    )
    nearly_unique = stats.filter(
        col("distinct_count") * 100 >= col("row_count") * min_percent
    )
    duplicates = SaltedPartitioning(len(fields)).attach(
        value_counts.filter("cnt > 1"), nearly_unique, ["ordinal"]
    )
    return duplicates.select(
        column_name(df),
        null_to_empty(col("label")).alias("label"),
        col("label").isNull().alias("is_null"),
        "cnt",
    )


def _completeness_agg(field: Field) -> Column:
    value = field.value
    blank_count = non_finite_count = lit(0).cast("bigint")
    if isinstance(field.data_type, StringType):
        blank_count = count_if(trim(value) == "")
    elif isinstance(field.data_type, (FloatType, DoubleType)):
        non_finite_count = count(value) - count(finite_or_null(value))
    return struct(
        lit(field.ordinal).alias("ordinal"),
        count(value).alias("present"),
        blank_count.alias("blank_count"),
        non_finite_count.alias("non_finite_count"),
    )
