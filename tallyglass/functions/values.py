"""Convert typed values to string labels and numeric axis positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    format_string,
    get,
    length,
    lit,
    printf,
    regexp_replace,
    rpad,
    substring_index,
    timestamp_add,
    transform,
    translate,
    trim,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampType,
)

from tallyglass.functions.basics import bind
from tallyglass.rules import CALENDAR_TYPES

_GROUPABLE_TYPES = (NumericType, BooleanType, *CALENDAR_TYPES)


def is_non_blank(text: Column) -> Column:
    """Check whether a string is non-null and has a non-space character. Tabs are non-blank."""
    return text.isNotNull() & (trim(text) != "")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < float("inf"), number)


def to_grouping_key(value: Column, data_type: DataType) -> Column:
    """Return a grouping key: the value itself, or its string form for nested types."""
    return value if isinstance(data_type, _GROUPABLE_TYPES) else value.cast("string")


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, independent of locale and time zone. Nulls are preserved."""
    if isinstance(data_type, DoubleType):
        return format_double(value)
    return _to_utc_ntz(value, data_type).cast("string")


def as_label(value: Column, data_type: DataType) -> Column:
    """Like `as_text`, but normalize -0.0 to 0.0 so that equal values get the same label."""
    if isinstance(data_type, (FloatType, DoubleType)):
        value = value + lit(0).cast(data_type)
    return as_text(value, data_type)


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert numbers to doubles, dates and timestamps to epoch days, and other types to null."""
    if isinstance(data_type, NumericType):
        return value.cast("double")
    if isinstance(data_type, CALENDAR_TYPES):
        return unix_date(_to_utc_ntz(value, data_type).cast("date")).cast("double")
    return lit(None).cast("double")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string for display."""
    return coalesce(text, lit(""))


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 7.0, 0.25, 1.25E7, 5.0E-4.

    Before Java 19, casting some very large or very small doubles produces extra digits, such as
    1.9999999999999998E23 for 2.0E23. These use the shortest string that parses to the same value.
    """
    default_text = value.cast("string")
    rounded = transform(
        expr("array(15, 16, 17)"),
        lambda precision: _format_scientific(value, precision),
    )
    # Doubles are spaced twice as far apart above a power of two, so a rounded-up candidate may
    # round-trip even when the nearest one does not.
    candidates = bind(
        rounded,
        lambda arr: array(arr[0], arr[1], _increment_last_digit(arr[1]), arr[2]),
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    may_have_extra_digits = ~F.abs(value).between(1e-3, 1e15) & (
        length(default_text) > 18
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3")
    return when(may_have_extra_digits, normalized).otherwise(default_text)


def value_sort_keys(label: Column, number: Column) -> list[Column]:
    """Return sort keys for a column's values in their type's natural order, nulls first.

    Distinct longs and decimals can be equal as doubles, so their exact digits break ties.
    """
    needs_tiebreaker = (
        number.isNotNull() & (length(label) > 15) & label.rlike(r"\A-?[0-9.]+\z")
    )
    tiebreaker = when(
        needs_tiebreaker, translate(label, ".", "").try_cast("decimal(38,0)")
    )
    return [number, tiebreaker, label]


def _format_scientific(value: Column, precision: Column) -> Column:
    """Format a double in scientific notation with `precision` significant digits.

    Java's formatter rounds integral values of up to 64 bits twice, which can change the last
    digit. This function rounds them once, from their exact value.
    """
    exact_digits = F.abs(value).try_cast("bigint").cast("string")
    leading_digits = (
        rpad(exact_digits, precision + 1, lit("0")).cast("bigint") + 5
    ).cast("string")
    mantissa = regexp_replace(leading_digits, r"\A(\d)(\d+)\d", "$1.$2")
    sign = when(value < 0, "-").otherwise("")
    formatted = format_string("%s%se%d", sign, mantissa, length(exact_digits) - 1)
    is_long = (F.abs(value) >= 2.0**53) & (F.abs(value) < 2.0**63)
    return when(is_long, formatted).otherwise(
        printf(format_string("%%.%de", precision - 1), value)
    )


def _increment_last_digit(text: Column) -> Column:
    """Increment the last mantissa digit of a scientific-notation string, away from zero."""
    digits = translate(substring_index(text, "e", 1), "-.", "").try_cast("bigint") + 1
    mantissa = regexp_replace(digits.cast("string"), r"\A\d", "$0.")
    sign = when(text.startswith("-"), "-").otherwise("")
    return concat(sign, mantissa, lit("e"), substring_index(text, "e", -1))


def _to_utc_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC. Other types are returned unchanged."""
    if not isinstance(data_type, TimestampType):
        return value
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(value), epoch)
