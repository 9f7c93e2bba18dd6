"""Helpers for selecting and renaming DataFrame columns."""

import functools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, struct
from pyspark.sql.types import DataType

from tallyglass.functions.basics import built_once, array_literal, named, quoted
from tallyglass.functions.names import clean_names, deduplicate_names

_NAME_ARRAY_TYPE = "array<string>"


class Field(NamedTuple):
    """A DataFrame column and its zero-based position in the schema."""

    ordinal: int
    name: str
    data_type: DataType

    @property
    def value(self) -> Column:
        return named(self.name)


def resolve_fields(
    df: DataFrame, columns: Sequence[str] | None, by: Sequence[str] = ()
) -> list[Field]:
    """Resolve `columns` against the schema, defaulting to all columns not in `by`."""
    fields_by_name = {
        field.name: Field(ordinal, field.name, field.dataType)
        for ordinal, field in enumerate(df.schema)
    }
    if len(fields_by_name) < len(df.schema):
        raise ValueError(
            "the table has columns of the same name; dedupe_columns renames them"
        )
    names = (
        [name for name in fields_by_name if name not in by]
        if columns is None
        else columns
    )
    if missing_cols := [name for name in (*names, *by) if name not in fields_by_name]:
        raise ValueError(f"the table has no columns named {missing_cols}")
    if not names:
        raise ValueError("at least one column is needed")
    return [fields_by_name[name] for name in dict.fromkeys(names)]


def column_name(df: DataFrame) -> Column:
    """Return an expression that maps each row's `ordinal` to its column name in `df`."""
    return array_literal(df.columns, "array<string>")[col("ordinal")].alias(
        "column_name"
    )


def pack_group_columns(by: Sequence[str]) -> list[Column]:
    """Pack the grouping columns into a `group` struct, or return an empty list if there are none.

    The struct avoids name collisions with an operator's own columns and makes joins null-safe.
    """
    return [struct(*map(quoted, by)).alias("group")] if by else []


def group_key(by: Sequence[str]) -> list[str]:
    return ["group"] if by else []


def unpack_group_columns(by: Sequence[str]) -> list[str]:
    return ["group.*"] if by else []


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to valid unquoted SQL identifiers."""
    return df.toDF(
        *_evaluate_names(df.sparkSession, clean_names(_names_literal(df.columns)))
    )


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate column names case-insensitively by appending `_2`, `_3` and so on."""
    return df.toDF(
        *_evaluate_names(
            df.sparkSession,
            deduplicate_names(array_literal(df.columns, _NAME_ARRAY_TYPE)),
        )
    )


def sanitize_column_names(
    spark: SparkSession, header: Sequence[str | None], taken: Sequence[str] = ()
) -> list[str]:
    """Clean and deduplicate header names, avoiding collisions with the names in `taken`."""
    names_df = _single_row_df(spark).select(
        _names_literal(taken).alias("taken"), _names_literal(header).alias("header")
    )
    return names_df.select(_sanitized_names_expr()).first()[0][len(taken) :]


@built_once
def _sanitized_names_expr() -> Column:
    return deduplicate_names(concat("taken", clean_names(col("header"))))


def _names_literal(names: Sequence[str | None]) -> Column:
    return array_literal([name or None for name in names], _NAME_ARRAY_TYPE)


def _evaluate_names(spark: SparkSession, names_expr: Column) -> list[str]:
    """Evaluate names in Spark so single tables and batches of uploads share the same logic."""
    return _single_row_df(spark).select(names_expr).first()[0]


def _single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row local relation, which Spark projects during planning without a job."""
    return spark.sql("VALUES (0)")
