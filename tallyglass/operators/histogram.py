"""Equal-width histograms for numeric and date columns.

A histogram scans its columns twice and shuffles only counts: the first scan computes the bounds
(one row per column), and the second counts the values per bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from tallyglass.functions.axes import (
    all_bin_indexes,
    days_to_date,
    bin_edge,
    bin_index,
    bin_label,
    bin_start,
    fitted_axis,
)
from tallyglass.functions.basics import built_once, named
from tallyglass.functions.values import as_number, finite_or_null
from tallyglass.operators.columns import (
    Field,
    resolve_fields,
    column_name,
    pack_group_columns,
    union_all,
)
from tallyglass.operators.placement import SaltedPartitioning, split_by_skew, sum_counts
from tallyglass.rules import DATE, DEFAULT_RULES, NUMBER, ChartRules
from tallyglass.workspace import materialize


def numeric_range(
    df: DataFrame, columns: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count, min, max and histogram axis of each column's finite values."""
    axes_df = compute_column_axes(
        df, resolve_binnable_fields(df, columns, NUMBER), rules
    )
    return axes_df.select(
        column_name(df),
        "finite_count",
        "min_value",
        "max_value",
        "axis.lo",
        "axis.hi",
        "axis.width",
    )


def date_range(
    df: DataFrame, columns: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each column's first and last date, span in days, bin width and bin count."""
    return compute_column_axes(
        df, resolve_binnable_fields(df, columns, DATE), rules
    ).select(
        column_name(df),
        days_to_date(col("min_value")).alias("first_date"),
        days_to_date(col("max_value")).alias("last_date"),
        expr("CAST(max_value - min_value AS INT) AS span_days"),
        expr("CAST(axis.width AS INT) AS width_days"),
        expr("axis.last_bin + 1 AS bin_count"),
    )


def numeric_bin(
    df: DataFrame,
    column: str,
    index_col: str,
    edge_col: str,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the bin index and lower edge as `index_col` and `edge_col`; null unless finite."""
    return _add_bin_columns(
        df, *resolve_binnable_fields(df, [column], NUMBER), index_col, edge_col, rules
    )


def date_bin(
    df: DataFrame,
    column: str,
    index_col: str,
    start_col: str,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the bin index and start date as `index_col` and `start_col`; null for null dates."""
    return _add_bin_columns(
        df, *resolve_binnable_fields(df, [column], DATE), index_col, start_col, rules
    )


def numeric_histogram(
    df: DataFrame, columns: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Count each column's finite values per bin, labelled by lower edge. Includes empty bins."""
    return _compute_histogram(df, resolve_binnable_fields(df, columns, NUMBER), rules)


def date_histogram(
    df: DataFrame, columns: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Count each column's dates per bin, labelled by start date. Includes empty bins."""
    return _compute_histogram(df, resolve_binnable_fields(df, columns, DATE), rules)


def histogram_by_group(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    shared_axis: bool,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a histogram per group, including empty bins: `position`, `width`, `edge` and `cnt`.

    With `shared_axis`, bins are fitted to the whole table so groups are comparable, and a group
    without values gets zero counts. Otherwise bins are fitted to each group separately.
    """
    (field,) = resolve_binnable_fields(df, [column], NUMBER, DATE)
    number = finite_or_null(as_number(field.value, field.data_type)).alias("number")
    values_df = df.select(*pack_group_columns(by), number, lit(1).alias("cnt"))
    if shared_axis:
        with_axes_df = values_df.withColumn("axis", _axis_subquery(df, field, rules))
    else:
        with_axes_df = _with_group_axes(values_df, _type_class(field), rules)
    return fill_empty_bins(count_bins(with_axes_df, ["group"]), ["group"]).select(
        "group.*",
        "position",
        "axis.width",
        bin_start(col("position"), _type_class(field)).alias("edge"),
        "cnt",
    )


def histogram_grid(
    df: DataFrame, x: str, y: str, rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a 2D histogram with columns `x_bin`, `y_bin`, `x_edge`, `y_edge` and `cnt`.

    Only rows with finite values in both columns contribute to the counts and bounds.
    """
    fields_by_dim = dict(
        zip("xy", resolve_binnable_fields(df, [x, y], NUMBER, DATE), strict=True)
    )
    numbers = {
        dim: as_number(field.value, field.data_type)
        for dim, field in fields_by_dim.items()
    }
    finite_df = df.filter(
        finite_or_null(numbers["x"]).isNotNull()
        & finite_or_null(numbers["y"]).isNotNull()
    )
    with_axes_df = finite_df.select(
        *(number.alias(dim) for dim, number in numbers.items()),
        *(
            _axis_subquery(finite_df, field, rules).alias(f"{dim}_axis")
            for dim, field in fields_by_dim.items()
        ),
    )
    bin_cols = [
        bin_index(dim, f"{dim}_axis").alias(f"{dim}_bin") for dim in fields_by_dim
    ]
    bin_key = struct("x_bin", "y_bin")
    grid_df = (
        with_axes_df.groupBy("x_axis", "y_axis", *bin_cols)
        .count()
        .groupBy("x_axis", "y_axis")
        .agg(map_from_entries(collect_list(struct(bin_key, "count"))).alias("counts"))
        .withColumn("x_bin", explode(all_bin_indexes("x_axis")))
        .withColumn("y_bin", explode(all_bin_indexes("y_axis")))
    )
    edges = {
        f"{dim}_edge": bin_start(col(f"{dim}_bin"), _type_class(field), f"{dim}_axis")
        for dim, field in fields_by_dim.items()
    }
    cnt = coalesce(col("counts")[bin_key], lit(0)).alias("cnt")
    return grid_df.withColumns(edges).select("x_bin", "y_bin", *edges, cnt)


def histogram_zoom(
    df: DataFrame, columns: Sequence[str], rules: ChartRules = DEFAULT_RULES
) -> DataFrame:
    """Compute histograms, repeatedly subdividing any bin that holds over half of the values.

    That bin is flagged as `zoomed`, and only its values are rebinned at the next `depth`. Zooming
    stops at the minimum bin width allowed by `rules`. Each bin tracks its min and max, so each
    depth needs only one scan of the columns still being zoomed.
    """
    fields = resolve_binnable_fields(df, columns, NUMBER)
    axes_df = compute_column_axes(df, fields, rules)
    levels = []
    while fields:
        level_df = materialize(_compute_zoom_level(df, fields, axes_df, rules), "zoom")
        levels.append(level_df.withColumn("depth", lit(len(levels))))
        axes_df = (
            level_df.filter("fullest IS NOT NULL")
            .select("ordinal", lit(NUMBER).alias("data_type"), "fullest.*")
            .withColumn("axis", fitted_axis(rules))
        )
        active_ordinals = {
            row["ordinal"] for row in axes_df.select("ordinal").collect()
        }
        fields = [field for field in fields if field.ordinal in active_ordinals]
    return _explode_bin_map(union_all(levels), ["cnt"]).select(
        column_name(df),
        "depth",
        "position",
        bin_edge(col("position")).alias("edge"),
        "cnt",
        col("position").eqNullSafe(col("fullest.position")).alias("zoomed"),
    )


def resolve_binnable_fields(
    df: DataFrame, columns: Sequence[str], *type_classes: str
) -> list[Field]:
    """Resolve `columns` and validate that each belongs to one of `type_classes`."""
    fields = resolve_fields(df, columns)
    if invalid_cols := [
        field.name for field in fields if _type_class(field) not in type_classes
    ]:
        raise TypeError(
            f"the columns {invalid_cols} are not of class {' or '.join(type_classes)}"
        )
    return fields


def compute_column_axes(
    df: DataFrame, fields: Sequence[Field], rules: ChartRules
) -> DataFrame:
    """Return one row per column with `ordinal`, `data_type`, `finite_count`, bounds and `axis`."""
    bounds_df = df.agg(array(*map(_aggregate_bounds, fields)).alias("columns")).select(
        inline("columns")
    )
    return bounds_df.withColumn("axis", fitted_axis(rules))


def unpivot_with_axes(
    df: DataFrame, fields: Sequence[Field], axes_df: DataFrame, *weights: Column
) -> DataFrame:
    """Unpivot `fields` into rows of `ordinal`, `number` and `weights`, joined to their axes.

    `axes_df` is small: at most one row per column, holding a few numbers and a type class name.
    """
    unpivoted_df = df.select(
        inline(array(*map(_numeric_cell_struct, fields))), *weights
    )
    return SaltedPartitioning(len(fields), row_bytes=256).attach(
        unpivoted_df, axes_df, ["ordinal"]
    )


def count_bins(
    df: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum `count_cols` per key and bin of `number` on `axis`. Position is null if no bin fits."""
    position = bin_index().alias("position")
    sums = (F.sum(name).alias(name) for name in count_cols)
    return df.groupBy(*keys, "axis", position).agg(*sums)


def fill_empty_bins(
    bins_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Expand `count_bins` output to one row per key and bin, filling missing counts with 0."""
    return _explode_bin_map(
        bins_df.groupBy(*keys, "axis").agg(_collect_bin_map(count_cols)), count_cols
    )


@built_once
def _aggregate_bounds(field: Field) -> Column:
    number = finite_or_null(as_number(field.value, field.data_type))
    return struct(
        lit(field.ordinal).alias("ordinal"),
        lit(_type_class(field)).alias("data_type"),
        count(number).alias("finite_count"),
        (F.min(number) + 0.0).alias("min_value"),
        (F.max(number) + 0.0).alias("max_value"),
    )


@built_once
def _numeric_cell_struct(field: Field) -> Column:
    number = as_number(field.value, field.data_type)
    return struct(lit(field.ordinal).alias("ordinal"), number.alias("number"))


def _collect_bin_map(count_cols: Sequence[str]) -> Column:
    entry = when(col("position").isNotNull(), struct("position", struct(*count_cols)))
    return map_from_entries(collect_list(entry)).alias("bins")


def _explode_bin_map(bin_map_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    bin_counts = col("bins")[col("position")]
    return (
        bin_map_df.withColumn("position", explode(all_bin_indexes()))
        .withColumns({name: coalesce(bin_counts[name], lit(0)) for name in count_cols})
        .drop("bins")
    )


def _compute_histogram(
    df: DataFrame, fields: Sequence[Field], rules: ChartRules
) -> DataFrame:
    keys = ["ordinal", "data_type"]
    unpivoted_df = unpivot_with_axes(
        df, fields, compute_column_axes(df, fields, rules), lit(1).alias("cnt")
    )
    label = bin_label(col("position")).alias("label")
    bins_df = fill_empty_bins(count_bins(unpivoted_df, keys), keys)
    return bins_df.select(column_name(df), "position", label, "cnt")


def _add_bin_columns(
    df: DataFrame, field: Field, index_col: str, edge_col: str, rules: ChartRules
) -> DataFrame:
    temp_cols = {
        "bin__number": as_number(field.value, field.data_type),
        "bin__axis": _axis_subquery(df, field, rules),
    }
    return (
        df.withColumns(temp_cols)
        .withColumn(index_col, bin_index(*temp_cols))
        .withColumn(
            edge_col, bin_start(named(index_col), _type_class(field), "bin__axis")
        )
        .drop(*temp_cols)
    )


def _axis_subquery(df: DataFrame, field: Field, rules: ChartRules) -> Column:
    """Return a column's axis as a scalar subquery, computed once before the main scan."""
    return compute_column_axes(df, [field], rules).select("axis").scalar()


def _with_group_axes(
    values_df: DataFrame, type_class: str, rules: ChartRules
) -> DataFrame:
    counts_df = materialize(
        sum_counts(values_df.filter("number IS NOT NULL")), "group-values"
    )
    bounds = {"min_value": F.min("number"), "max_value": F.max("number")}
    with_bounds_df = union_all(
        strategy.annotate(strategy.place(counts_df), ["group"], bounds)
        for strategy in split_by_skew(counts_df, ["group"])
    )
    return with_bounds_df.withColumn("data_type", lit(type_class)).withColumn(
        "axis", fitted_axis(rules)
    )


def _compute_zoom_level(
    df: DataFrame, fields: Sequence[Field], axes_df: DataFrame, rules: ChartRules
) -> DataFrame:
    """Return one row per column with its in-range `bins` and the `fullest` bin to zoom, if any."""
    in_range_df = unpivot_with_axes(df, fields, axes_df).filter(
        "number BETWEEN min_value AND max_value"
    )
    position = bin_index().alias("position")
    bins_df = in_range_df.groupBy("ordinal", "axis", position).agg(
        count("*").alias("cnt"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    # Require multiple non-empty bins to avoid an infinite loop. All values can only fall into
    # one wide bin through rounding of very large doubles.
    has_majority_bin = (F.max("cnt") * 2 > F.sum("cnt")) & (count("*") > 1)
    can_narrow = col("axis.width") > rules.round_to / rules.bins
    modal_bin = max_by(struct("position", "min_value", "max_value"), "cnt")
    return bins_df.groupBy("ordinal", "axis").agg(
        _collect_bin_map(["cnt"]),
        when(has_majority_bin & can_narrow, modal_bin).alias("fullest"),
    )


def _type_class(field: Field) -> str:
    return DEFAULT_RULES.type_class(field.data_type)
