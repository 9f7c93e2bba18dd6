"""Type inference and casting for CSV cells.

A cell's compatible types are stored as a bitmask. A column's type is the narrowest one shared by
all of its cells, so inference is a single `bit_and`, which is order-independent and supports
partial aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    create_map,
    get,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyglass.functions.basics import built_once
from tallyglass.functions.values import as_label, as_number, as_text
from tallyglass.rules import ChartRules

# The types that can be inferred, narrowest first.
CELL_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(CELL_TYPES)}

# Accepted formats. Spark's casts are more lenient (e.g. padding or "yes"), so they are used
# only for conversion, not format validation.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_FLOAT_PATTERN = (
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf(?:inity)?"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"

_DECLARED_TYPE_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    (FractionalType, _FLOAT_PATTERN),
    (BooleanType, _BOOLEAN_PATTERN),
    (DateType, _DATE_PATTERN),
    ((TimestampType, TimestampNTZType), f"{_DATE_PATTERN} {_TIME_PATTERN}"),
)


@built_once
def fitting_types(col_name: str) -> Column:
    """Return a bitmask of a cell's compatible types. Null cells fit any type and return null."""
    cell = col(col_name)
    # Integers of up to nine characters always fit an int, so most cells skip the range check.
    decimal_value = cell.try_cast(CELL_TYPES["decimal"])
    is_int = (octet_length(cell) <= 9) | decimal_value.between(-(2**31), 2**31 - 1)
    integer_mask = (
        when(is_int, _build_type_mask("int", "bigint", "decimal", "double"))
        .when(
            decimal_value.between(-(2**63), 2**63 - 1),
            _build_type_mask("bigint", "decimal", "double"),
        )
        .when(decimal_value.isNotNull(), _build_type_mask("decimal", "double"))
        .otherwise(_build_type_mask("double"))
    )
    datetime_mask = (
        when(cell.try_cast("date").isNull(), _build_type_mask())
        .when(octet_length(cell) == 10, _build_type_mask("date", "timestamp"))
        .otherwise(_build_type_mask("timestamp"))
    )
    numeric_or_datetime_mask = (
        when(_matches_pattern(cell, _INTEGER_PATTERN), integer_mask)
        .when(_matches_pattern(cell, _FLOAT_PATTERN), _build_type_mask("double"))
        .when(_matches_pattern(cell, _TIMESTAMP_PATTERN), datetime_mask)
        .otherwise(_build_type_mask())
    )
    # Signs, the decimal point and digits sort from "+" to "9", so most text skips regex matching.
    return (
        when((cell >= "+") & (cell < ":"), numeric_or_datetime_mask)
        .when(cell.isin("NaN", "Inf", "Infinity"), _build_type_mask("double"))
        .when(
            octet_length(cell).isin(4, 5) & _matches_pattern(cell, _BOOLEAN_PATTERN),
            _build_type_mask("boolean"),
        )
        .when(cell.isNotNull(), _build_type_mask())
    )


def includes_type(type_mask: Column, type_name: str) -> Column:
    """Check whether a bitmask from `fitting_types` includes the given type."""
    return type_mask.bitwiseAND(_TYPE_BITS[type_name]) != 0


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, or `string` for an empty column."""
    trailing_zeros = bit_count(type_mask.bitwiseAND(-type_mask) - 1)
    return coalesce(get(lit(list(CELL_TYPES)), trailing_zeros), lit("string"))


def type_mask_from_name(type_name: Column) -> Column:
    """Return a bitmask whose narrowest type is `type_name`."""
    return create_map(*(lit(item) for pair in _TYPE_BITS.items() for item in pair))[
        type_name
    ]


def infer_type_class(type_mask: Column, rules: ChartRules) -> Column:
    """Return the type class of the narrowest type in a bitmask."""
    return _dispatch_on_narrowest_type(
        type_mask, lambda data_type: lit(rules.type_class(data_type))
    )


def cell_text(cell: Column, type_mask: Column) -> Column:
    """Normalize a cell's text using its column's narrowest type, e.g. `007` to `7` for an int."""
    return _dispatch_on_narrowest_type(
        type_mask, lambda data_type: _normalize_cell(cell, data_type, as_text)
    )


def cell_label(cell: Column, type_mask: Column) -> Column:
    """Like `cell_text`, but equal values always produce the same string."""
    return _dispatch_on_narrowest_type(
        type_mask, lambda data_type: _normalize_cell(cell, data_type, as_label)
    )


def cell_number(cell: Column, type_mask: Column) -> Column:
    """Convert a numeric or date cell to its position on a histogram axis."""
    epoch_days = as_number(cell.try_cast("date"), CELL_TYPES["date"])
    numeric_value = when(includes_type(type_mask, "double"), cell.try_cast("double"))
    return numeric_value.when(includes_type(type_mask, "timestamp"), epoch_days)


def cast_to_declared_type(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to a declared type, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return cell
    for spark_types, pattern in _DECLARED_TYPE_PATTERNS:
        if isinstance(data_type, spark_types):
            return when(_matches_pattern(cell, pattern), cell.try_cast(data_type))
    raise TypeError(f"a CSV cell cannot hold a {data_type.simpleString()}")


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A(?:{pattern})\z")


def _build_type_mask(*type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in (*type_names, "string"))


def _normalize_cell(
    cell: Column, data_type: DataType, formatter: Callable[[Column, DataType], Column]
) -> Column:
    is_canonical = isinstance(data_type, (DateType, StringType))
    return cell if is_canonical else formatter(cell.try_cast(data_type), data_type)


def _dispatch_on_narrowest_type(
    type_mask: Column, build_expr: Callable[[DataType], Column]
) -> Column:
    first, *others, last = CELL_TYPES
    case_expr = when(includes_type(type_mask, first), build_expr(CELL_TYPES[first]))
    for name in others:
        case_expr = case_expr.when(
            includes_type(type_mask, name), build_expr(CELL_TYPES[name])
        )
    return case_expr.otherwise(build_expr(CELL_TYPES[last]))
