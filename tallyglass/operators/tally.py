"""Value counts: the frequency of each value in each column.

Every exact profile and chart is derived from value counts, whether the source is a typed table,
CSV text or stored state. In addition to the keys that identify a column, the schema has:

* `data_type`: the column's type class.
* `label`: the value as a string, or null for a null value.
* `number`: the value's position on a numeric axis, for numbers and dates.
* `cnt`: the number of rows with the value. A row with `cnt` 0 is a placeholder for the column.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import DataType

from tallyglass.functions.basics import built_once, array_literal, quoted
from tallyglass.functions.cell_types import (
    cell_label,
    cell_number,
    fitting_types,
    infer_type_class,
)
from tallyglass.functions.values import as_label, as_number, to_grouping_key
from tallyglass.operators.columns import Field, group_key, pack_group_columns, union_all
from tallyglass.operators.placement import PartitionStrategy, sum_counts
from tallyglass.rules import DEFAULT_RULES, ChartRules

# With more columns than this, the generated code is too large for the JVM to compile.
_COLUMNS_PER_SCAN = 24


def count_table_values(
    df: DataFrame,
    fields: Sequence[Field],
    by: Sequence[str] = (),
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute value counts for a typed table, keyed by `ordinal` and, if `by` is given, `group`.

    Values are counted in their native type, with partial aggregation before a single shuffle.
    Only the distinct values are converted to strings.
    """
    keys = [*group_key(by), "ordinal"]
    count_dfs = [
        cells.groupBy(*keys, "value")
        .count()
        .select(*keys, *_value_count_exprs(data_type, rules))
        for data_type, cells in unpivot_by_type(df, fields, by)
    ]
    if not by:
        count_dfs.append(empty_value_counts(df.sparkSession, fields, rules))
    return union_all(count_dfs)


def count_text_values(
    cells: DataFrame,
    keys: Sequence[str],
    strategy: PartitionStrategy,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute value counts and each column's set of compatible `types` from CSV text.

    `cells` has the `keys` columns, `cell` and `cnt`. Strings are counted first, so each distinct
    string is classified and converted once. Strings that parse to the same value under the
    column's type, such as 7 and 007, are then merged.
    """
    common_types, value_exprs, data_type = _type_inference_exprs(rules)
    text_counts = sum_counts(cells.select(*keys, "cell", "cnt"))
    typed = strategy.annotate(text_counts, keys, {"types": common_types})
    return sum_counts(typed.select(*keys, "types", *value_exprs, "cnt")).select(
        "*", data_type
    )


def empty_value_counts(
    spark: SparkSession, fields: Sequence[Field], rules: ChartRules
) -> DataFrame:
    """Return the value counts of an empty table: one zero-count placeholder per column."""
    placeholders = [
        {
            "ordinal": field.ordinal,
            "data_type": rules.type_class(field.data_type),
            "cnt": 0,
        }
        for field in fields
    ]
    row_type = (
        "struct<ordinal:int, data_type:string, label:string, number:double, cnt:bigint>"
    )
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(placeholders, f"array<{row_type}>"))
    )


@built_once
def field_label(field: Field) -> Column:
    """Return the `label` expression for a field's values."""
    return as_label(field.value, field.data_type).alias("label")


def unpivot_labels(
    df: DataFrame, fields: Sequence[Field], *id_cols: str | Column
) -> DataFrame:
    """Unpivot `fields` to one row per cell, with `id_cols`, `ordinal` and `label`."""
    cells = [
        struct(lit(field.ordinal).alias("ordinal"), field_label(field))
        for field in fields
    ]
    return df.select(*id_cols, inline(array(*cells)))


def unpivot_by_type(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> Iterator[tuple[DataType, DataFrame]]:
    """Yield each data type with its columns unpivoted to rows of `ordinal` and `value`.

    Each DataFrame scans only its own columns, so a columnar source is read once overall. Write
    any other source to Parquet first.
    """
    fields_by_type = defaultdict(list)
    for field in fields:
        fields_by_type[field.data_type].append(field)
    for data_type, type_fields in fields_by_type.items():
        batch_starts = range(0, len(type_fields), _COLUMNS_PER_SCAN)
        scans = (
            _unpivot_columns(df, type_fields[start : start + _COLUMNS_PER_SCAN], by)
            for start in batch_starts
        )
        yield data_type, union_all(scans)


@built_once
def _value_count_exprs(data_type: DataType, rules: ChartRules) -> tuple[Column, ...]:
    value = col("value")
    return (
        lit(rules.type_class(data_type)).alias("data_type"),
        as_label(value, data_type).alias("label"),
        as_number(value, data_type).alias("number"),
        col("count").alias("cnt"),
    )


@built_once
def _type_inference_exprs(
    rules: ChartRules,
) -> tuple[Column, tuple[Column, Column], Column]:
    """Return the `types` aggregate and the value and type class expressions derived from it."""
    cell, types = col("cell"), col("types")
    return (
        bit_and(fitting_types("cell")),
        (
            cell_label(cell, types).alias("label"),
            cell_number(cell, types).alias("number"),
        ),
        infer_type_class(types, rules).alias("data_type"),
    )


def _unpivot_columns(
    df: DataFrame, same_type_fields: Sequence[Field], by: Sequence[str]
) -> DataFrame:
    values = array(*(quoted(field.name) for field in same_type_fields))
    ordinals = ", ".join(str(field.ordinal) for field in same_type_fields)
    return df.select(
        *pack_group_columns(by), posexplode(values).alias("place", "value")
    ).select(
        *group_key(by),
        expr(f"array({ordinals})[place] AS ordinal"),
        to_grouping_key(col("value"), same_type_fields[0].data_type).alias("value"),
    )
