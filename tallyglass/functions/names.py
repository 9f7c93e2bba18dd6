"""Convert CSV header fields to column names that are valid unquoted SQL identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

from tallyglass.functions.basics import bind


def clean_names(header: Column) -> Column:
    """Sanitize an array of header fields into SQL identifiers.

    Case-insensitive duplicates get their index appended, as in Spark's CSV reader. Runs of
    non-alphanumeric characters become one underscore, a trailing underscore is removed and a
    leading digit is prefixed with an underscore. Empty names become `_c` plus their index.
    For example, `price ($)` becomes `price` and `2023 sales` becomes `_2023_sales`.
    The resulting names can still collide.
    """

    def clean_fields(lower_names: Column) -> Column:
        def clean_field(field: Column, index: Column) -> Column:
            suffix = index.cast("string")
            count = size(lower_names) - size(
                array_remove(lower_names, lower_names[index])
            )
            name = when(count > 1, concat(field, suffix)).otherwise(field)
            name = regexp_replace(name, r"[^\p{L}\p{Nd}]+", "_")
            name = regexp_replace(
                regexp_replace(name, r"_\z", ""), r"\A(?=\p{Nd})", "_"
            )
            return coalesce(regexp_substr(name, lit(".+")), concat(lit("_c"), suffix))

        return transform(header, clean_field)

    return bind(_lowercase_names(header), clean_fields)


def deduplicate_names(names: Column) -> Column:
    """Make an array of names case-insensitively unique, working from left to right.

    Each duplicate gets the first available suffix: `_2`, `_3` and so on.
    """

    def append_unique(acc: Column, name: Column) -> Column:
        def make_unique(used_names: Column) -> Column:
            lower_name = lower(name)
            suffixes = sequence(lit(2), size(used_names) + 2)
            candidates = transform(suffixes, lambda n: concat_ws("_", lower_name, n))
            suffix = substring_index(array_except(candidates, used_names)[0], "_", -1)
            is_duplicate = array_contains(used_names, lower_name)
            return when(is_duplicate, concat_ws("_", name, suffix)).otherwise(name)

        return array_append(acc, bind(_lowercase_names(acc), make_unique))

    def resolve_collisions(raw_names: Column) -> Column:
        has_duplicates = size(array_distinct(_lowercase_names(raw_names))) < size(
            raw_names
        )
        unique_names = aggregate(
            raw_names, array().cast("array<string>"), append_unique
        )
        return when(has_duplicates, unique_names).otherwise(raw_names)

    return bind(names, resolve_collisions)


def _lowercase_names(names: Column) -> Column:
    return transform(names, lambda name: lower(name))
