"""In-memory size estimates used to decide whether a table can be broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyglass.functions.basics import named
from tallyglass.settings import BROADCAST_BYTES, BROADCAST_ROWS

# An in-memory row has one slot per field, plus one for its null bitmap.
_SLOT_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def fits_broadcast(
    df: DataFrame, max_rows: int | None = None, row_bytes: int | None = None
) -> bool:
    """Return whether `df` is within the broadcast row and byte limits.

    No scan is needed if the upper bound `max_rows` is given and rows are either fixed-width or
    bounded by `row_bytes`. Otherwise the size is measured, which evaluates `df` once.
    """
    spark = df.sparkSession
    if max_rows is not None and max_rows > BROADCAST_ROWS.get(spark):
        return False
    row_width = row_bytes or _fixed_width_bytes(df.schema)
    if max_rows is not None and row_width is not None:
        return max_rows * row_width <= BROADCAST_BYTES.get(spark)
    size_expr = sum(
        (_estimate_bytes(named(field.name), field.dataType) for field in df.schema),
        _SLOT_BYTES,
    )
    num_rows, total_bytes = df.agg(count("*"), F.sum(size_expr)).first()
    return num_rows <= BROADCAST_ROWS.get(spark) and (
        total_bytes or 0
    ) <= BROADCAST_BYTES.get(spark)


def _fixed_width_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        field_widths = [_fixed_width_bytes(field.dataType) for field in data_type]
        return None if None in field_widths else _SLOT_BYTES + sum(field_widths)
    return None if isinstance(data_type, _VARIABLE_WIDTH_TYPES) else _SLOT_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if (fixed_width := _fixed_width_bytes(data_type)) is not None:
        return lit(fixed_width).cast("long")
    if isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(data_type.keyType))
        data_bytes = key_bytes + _estimate_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        header_bytes = lit(_SLOT_BYTES).cast("long")
        data_bytes = aggregate(
            value, header_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
        )
    else:
        data_bytes = octet_length(value).cast("long")
    return coalesce(data_bytes, lit(0)) + _SLOT_BYTES
