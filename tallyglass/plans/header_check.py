"""Detect header mismatches between files before they are unioned by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    get,
    lit,
    lower,
    min_by,
    size,
    struct,
    transform,
    when,
)

from tallyglass.functions.basics import named
from tallyglass.functions.names import clean_names, deduplicate_names
from tallyglass.operators.placement import attach
from tallyglass.workspace import materialize


def compare_headers(files: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Compare each file's `header` array with that of the lowest `key` in its `by` group.

    Cleaned column names are compared case-insensitively, and null is a valid `by` value. The
    output replaces `header` with `first_<key>`, `status`, and the counts `missing_columns`,
    `extra_columns` and `moved_columns`. The status is `different` if any column is missing or
    extra, `reordered` if only the order differs, and `same` otherwise. Files with a null header
    get the status `empty` and nulls in the other comparison columns.
    """
    header = col("header")
    baseline = col("first.header")
    names = transform(deduplicate_names(clean_names(header)), lambda name: lower(name))
    group_key = struct(*map(named, by), lit(0))
    normalized = materialize(
        files.withColumns({"header": names, "header__group": group_key}), "headers"
    )
    first_file = min_by(struct(named(key).alias("key"), "header"), named(key)).alias(
        "first"
    )
    baselines = (
        normalized.filter(header.isNotNull()).groupBy("header__group").agg(first_file)
    )

    missing = size(array_except(baseline, header))
    extra = size(array_except(header, baseline))
    unmoved = F.filter(header, lambda name, index: name == get(baseline, index))
    moved = size(header) - extra - size(unmoved)
    status = (
        when(missing + extra > 0, "different")
        .when(moved > 0, "reordered")
        .otherwise("same")
    )
    result_columns = {
        f"first_{key}": col("first.key"),
        "status": status,
        "missing_columns": missing,
        "extra_columns": extra,
        "moved_columns": moved,
    }
    compared = attach(normalized, baselines, ["header__group"], "left").select(
        *map(named, files.drop("header").columns),
        *(
            when(header.isNotNull(), column).alias(name)
            for name, column in result_columns.items()
        ),
    )
    return compared.fillna("empty", ["status"])
