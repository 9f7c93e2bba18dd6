"""Histogram axes.

An axis is a struct of `lo`, `hi`, `width` and `last_bin`, or null for a column with no values.
Dates are represented as days since the Unix epoch, so the same expressions bin numbers and dates.
Axes are passed by column name because the expressions reference them more than once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyglass.functions.basics import built_once
from tallyglass.functions.values import finite_or_null
from tallyglass.rules import DATE, ChartRules

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGRAL_THRESHOLD = float(2**52)


def build_numeric_axis(
    min_value: Column, max_value: Column, rules: ChartRules
) -> Column:
    """Build equal-width bins between outward-rounded bounds, plus a bin for the upper bound."""
    step = float(rules.round_to)
    lo = _floor_double(min_value / step) * step
    rounded_max = 0.0 - _floor_double(-max_value / step) * step
    hi = greatest(rounded_max, lo + step)
    return _build_axis(min_value, lo, hi, (hi - lo) / rules.bins, lit(rules.bins))


def build_date_axis(first_day: Column, last_day: Column, rules: ChartRules) -> Column:
    """Build bins a whole number of days wide, starting at `first_day` and covering `last_day`."""
    span = last_day - first_day
    width = greatest(floor(span / rules.date_bins), lit(1)).cast("double")
    return _build_axis(
        first_day, first_day, last_day, width, floor(span / width).try_cast("int")
    )


@built_once
def fitted_axis(rules: ChartRules) -> Column:
    """Build an axis from the `data_type`, `min_value` and `max_value` columns."""
    bounds = col("min_value"), col("max_value")
    is_date = col("data_type") == DATE
    return when(is_date, build_date_axis(*bounds, rules)).otherwise(
        build_numeric_axis(*bounds, rules)
    )


@built_once
def bin_index(value_col: str = "number", axis_col: str = "axis") -> Column:
    """Return the bin index of a double, or null if it is null, NaN or infinite.

    Near the limits of the double range, the computed index can fall outside the axis. It is
    clamped so that a histogram always counts every finite value.
    """
    index = floor(
        try_divide(col(value_col) - col(f"{axis_col}.lo"), f"{axis_col}.width")
    )
    clamped_index = least(greatest(index, lit(0)), f"{axis_col}.last_bin").cast("int")
    return when(finite_or_null(col(value_col)).isNotNull(), clamped_index)


def all_bin_indexes(axis_col: str = "axis") -> Column:
    """Return an array of all bin indexes on an axis."""
    return sequence(lit(0), f"{axis_col}.last_bin")


def bin_edge(index: Column, axis_col: str = "axis") -> Column:
    """Return the lower edge of a bin."""
    return col(f"{axis_col}.lo") + index * col(f"{axis_col}.width")


def days_to_date(days: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(days.try_cast("int"))


def bin_start(index: Column, type_class: str, axis_col: str = "axis") -> Column:
    """Return the lower edge of a bin as a double, or as a date for a DATE column."""
    edge = bin_edge(index, axis_col)
    return days_to_date(edge) if type_class == DATE else edge


def bin_label(index: Column) -> Column:
    """Format a bin's lower edge as yyyy-MM-dd or to one decimal, using `data_type` and `axis`."""
    edge = bin_edge(index)
    date_label = days_to_date(edge).cast("string")
    return when(col("data_type") == DATE, date_label).otherwise(
        format_string("%.1f", edge)
    )


def _floor_double(value: Column) -> Column:
    """Return the floor as a double, since Spark's `floor` is limited to 64-bit integers."""
    return when(
        F.abs(value) < _DOUBLE_INTEGRAL_THRESHOLD, floor(value).cast("double")
    ).otherwise(value)


def _build_axis(
    min_value: Column, lo: Column, hi: Column, width: Column, last_bin: Column
) -> Column:
    fields = (
        lo.alias("lo"),
        hi.alias("hi"),
        width.alias("width"),
        last_bin.alias("last_bin"),
    )
    return when(min_value.isNotNull(), struct(*fields))
