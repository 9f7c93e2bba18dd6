"""Foreign key discovery: find columns whose values are mostly contained in another table's key.

To avoid pairwise joins, the cells of all columns are grouped by value once, and each value is
reduced to the set of columns that contain it (Kruse et al., 2015). There are few distinct sets,
and their counts give the overlap of every column pair.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tallyglass.functions.basics import array_literal
from tallyglass.operators.columns import Field, resolve_fields, union_all
from tallyglass.workspace import materialize

_COMPARABLE_TYPES = (IntegralType, StringType)
_DIGEST_BYTES = 32


def find_references(
    tables: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Find columns with at least `min_percent` of their distinct values in another table's key.

    A key is an integer or string column with no duplicates, counting null as a value. Integers
    are compared regardless of width, and strings must match exactly. Column names are ignored.

    Each row has `table_name`, `column_name`, `key_table` and `key_column`; the distinct counts of
    the column, the key and their intersection (`value_count`, `key_count`, `matched_count`); and
    `orphan_rows`, the number of rows with no matching key value. These counts exclude nulls.
    """
    columns = [
        (name, field)
        for name, table in tables.items()
        for field in resolve_fields(table, None)
        if isinstance(field.data_type, _COMPARABLE_TYPES)
    ]
    if not columns:
        raise ValueError("the tables have no integer or string column")
    overlap_dfs = []
    for comparable_type in _COMPARABLE_TYPES:
        cell_exprs = {name: [] for name in tables}
        for column_id, (name, field) in enumerate(columns):
            if isinstance(field.data_type, comparable_type):
                cell_exprs[name].append(
                    struct(lit(column_id).alias("column"), _comparison_key(field))
                )
        scans = [
            tables[name].select(inline(array(*exprs)))
            for name, exprs in cell_exprs.items()
            if exprs
        ]
        overlap_dfs += [_count_value_overlaps(union_all(scans))] if scans else []
    overlaps = materialize(union_all(overlap_dfs), "overlaps")

    column_stats = overlaps.groupBy("column").agg(
        expr("sum(if(is_null, 0, values)) AS value_count"),
        expr("sum(if(is_null, 0, rows)) AS filled_rows"),
        expr("sum(values) = sum(rows) AS is_key"),
    )
    keys = column_stats.filter("is_key").selectExpr(
        "column AS key", "value_count AS key_count"
    )
    pairs = overlaps.filter("NOT is_null").withColumn("key", explode("holders"))
    matches = pairs.groupBy("column", "key").agg(
        F.sum("values").alias("matched_count"), F.sum("rows").alias("matched_rows")
    )
    names = array_literal(
        [[name, field.name] for name, field in columns], "array<array<string>>"
    )
    child = names[col("column")]
    parent = names[col("key")]
    meets_threshold = col("matched_count") * 100 >= col("value_count") * min_percent
    references = (
        matches.join(column_stats, "column")
        .join(keys, "key")
        .filter(meets_threshold & (child[0] != parent[0]))
    )
    return references.select(
        child[0].alias("table_name"),
        child[1].alias("column_name"),
        parent[0].alias("key_table"),
        parent[1].alias("key_column"),
        "value_count",
        "key_count",
        "matched_count",
        expr("filled_rows - matched_rows AS orphan_rows"),
    )


def _comparison_key(field: Field) -> Column:
    """Return the `value` to compare, using SHA-256 for strings at least as long as the digest."""
    if isinstance(field.data_type, IntegralType):
        return field.value.cast("bigint").alias("value")
    raw_bytes = field.value.cast("binary")
    digest = unhex(sha2(raw_bytes, 8 * _DIGEST_BYTES))
    return (
        when(length(raw_bytes) < _DIGEST_BYTES, raw_bytes)
        .otherwise(digest)
        .alias("value")
    )


def _count_value_overlaps(cells: DataFrame) -> DataFrame:
    """Count distinct `values` and their `rows` per column and `holders` set.

    `holders` is the exact set of columns that contain a value.
    """
    value_counts = cells.groupBy("value", "column").count()
    entries = sort_array(collect_list(struct("column", "count"))).alias("entries")
    columns_by_value = value_counts.groupBy("value").agg(entries)
    return (
        columns_by_value.selectExpr(
            "value IS NULL AS is_null", "entries.column AS holders", "inline(entries)"
        )
        .groupBy("column", "holders", "is_null")
        .agg(count("*").alias("values"), F.sum("count").alias("rows"))
    )
