"""Compare column distributions between two periods using shared bins and categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, try_divide

from tallyglass.functions.axes import bin_label
from tallyglass.operators.columns import Field, resolve_fields, column_name, union_all
from tallyglass.operators.frequency import top_k_bars
from tallyglass.operators.histogram import (
    compute_column_axes,
    count_bins,
    fill_empty_bins,
    unpivot_with_axes,
)
from tallyglass.operators.tally import empty_value_counts, unpivot_labels
from tallyglass.rules import DATE, DEFAULT_RULES, NUMBER, ChartRules

_PERIOD_COUNTS = ("cnt_before", "cnt_after")


def distribution_drift(
    df: DataFrame,
    columns: Sequence[str],
    is_before: Column,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each column's bars with their counts and percentages in two periods.

    `is_before` assigns each row to a period; rows where it is null are excluded. Bars are computed
    over both periods combined: bins for numbers and dates, top-k values for other types.
    """
    filtered_df = df.filter(is_before.isNotNull())
    weights = [
        is_before.cast("bigint").alias("cnt_before"),
        (~is_before).cast("bigint").alias("cnt_after"),
    ]
    fields = resolve_fields(df, columns)
    binnable_fields = [
        field for field in fields if rules.type_class(field.data_type) in (NUMBER, DATE)
    ]
    categorical_fields = [field for field in fields if field not in binnable_fields]
    bars_df = union_all(
        build_bars(filtered_df, field_group, weights, rules).select(
            column_name(df), "position", "label", "is_other", *_PERIOD_COUNTS
        )
        for build_bars, field_group in (
            (_build_histogram_bars, binnable_fields),
            (_build_top_k_bars, categorical_fields),
        )
        if field_group
    )
    period_totals = filtered_df.agg(
        array(count_if(is_before), count_if(~is_before))
    ).scalar()
    return bars_df.withColumns(
        {
            "share_before": try_divide(col("cnt_before") * 100.0, period_totals[0]),
            "share_after": try_divide(col("cnt_after") * 100.0, period_totals[1]),
        }
    )


def _build_histogram_bars(
    rows: DataFrame,
    fields: Sequence[Field],
    weights: Sequence[Column],
    rules: ChartRules,
) -> DataFrame:
    keys = ["ordinal", "data_type"]
    unpivoted_df = unpivot_with_axes(
        rows, fields, compute_column_axes(rows, fields, rules), *weights
    )
    bins_df = fill_empty_bins(
        count_bins(unpivoted_df, keys, _PERIOD_COUNTS), keys, _PERIOD_COUNTS
    )
    label = bin_label(col("position"))
    return bins_df.withColumns({"label": label, "is_other": lit(False)})


def _build_top_k_bars(
    rows: DataFrame,
    fields: Sequence[Field],
    weights: Sequence[Column],
    rules: ChartRules,
) -> DataFrame:
    zero_counts_df = empty_value_counts(rows.sparkSession, fields, rules).select(
        "ordinal", "label", *(col("cnt").alias(name) for name in _PERIOD_COUNTS)
    )
    counts_df = (
        unpivot_labels(rows, fields, *weights)
        .groupBy("ordinal", "label")
        .agg(*(F.sum(name).alias(name) for name in _PERIOD_COUNTS))
        .unionByName(zero_counts_df)
        .withColumn("cnt", col("cnt_before") + col("cnt_after"))
    )
    return top_k_bars(counts_df, ["ordinal"], rules.top, _PERIOD_COUNTS)
