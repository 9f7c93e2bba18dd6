"""Approximate profiling with sketches and samples, for tables too large to shuffle every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyglass.functions.axes import bin_edge
from tallyglass.functions.values import (
    as_number,
    finite_or_null,
    to_grouping_key,
    is_non_blank,
)
from tallyglass.operators.charts import graph_type
from tallyglass.operators.columns import (
    Field,
    resolve_fields,
    column_name,
    pack_group_columns,
    unpack_group_columns,
)
from tallyglass.operators.histogram import (
    compute_column_axes,
    count_bins,
    fill_empty_bins,
    resolve_binnable_fields,
    unpivot_with_axes,
)
from tallyglass.operators.ordering import top_n_per_group
from tallyglass.operators.placement import coalesce_partitions
from tallyglass.operators.tally import empty_value_counts, unpivot_labels
from tallyglass.rules import DEFAULT_RULES, LIKELY_UNIQUE, NUMBER, ChartRules
from tallyglass.settings import applied
from tallyglass.sources.parquet import store_table

# HyperLogLog with 2^14 registers: at most 16 KB, 0.8% standard error, exact at low cardinality.
_SKETCH_BITS = 14
_LIKELY_UNIQUE_PERCENT = 95
_TASK_SKETCH_BYTES = 128 << 20
_SORT_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)

# A frequent-items sketch of this size has a count error below 0.05% of its input rows.
_TRACKED_VALUES = 6000
_VALUE_BUCKETS = 8

# The relative rank error of a quantile is at most the inverse of this value.
_QUANTILE_ACCURACY = 1000


def sketch_columns(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and a bounded-size distinct-count `sketch` per group and column.

    Sketches can be stored, and later combined over any set of groups with `combine_sketches`.
    """
    sketches = (
        struct(
            lit(field.ordinal).alias("ordinal"),
            distinct_sketch(
                xxhash64(to_grouping_key(field.value, field.data_type))
            ).alias("sketch"),
        )
        for field in resolve_fields(df, columns, by)
    )
    # Without grouping keys, a single task merges the partial sketches from every partition.
    groups = df.groupBy(*pack_group_columns(by)) if by else coalesce_partitions(df)
    summaries = groups.agg(
        count("*").alias("row_count"), array(*sketches).alias("sketches")
    )
    column_sketches = summaries.filter("row_count > 0").select("*", inline("sketches"))
    return column_sketches.select(
        *unpack_group_columns(by), "ordinal", column_name(df), "row_count", "sketch"
    )


def write_sketches(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write the output of `sketch_columns` as a table and return it.

    By default, Spark falls back to sort-based aggregation at 128 groups per task. Sketch size is
    known, so the threshold is set to the number of groups that fit a fixed memory budget.
    """
    bytes_per_group = len(resolve_fields(df, columns, by)) << _SKETCH_BITS
    with applied(
        df.sparkSession,
        {_SORT_FALLBACK_THRESHOLD_CONF: str(_TASK_SKETCH_BYTES // bytes_per_group + 1)},
    ):
        return store_table(sketch_columns(df, columns, by), path)


def distinct_sketch(hashed: Column, bits: int = _SKETCH_BITS) -> Column:
    """Aggregate 64-bit hashes into a HyperLogLog sketch. Null has a hash, so it counts as a value."""
    return hll_sketch_agg(hashed, bits)


def combine_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into `row_count` and `distinct_estimate` per key. Shared values count once."""
    row_count = F.sum("row_count")
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), row_count)
    return sketches.groupBy(*keys).agg(
        row_count.alias("row_count"), estimate.alias("distinct_estimate")
    )


def approx_profile_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Approximate `profile_columns` with a `distinct_estimate`, in one scan shuffling only sketches.

    An estimate cannot prove uniqueness, so one close to the row count yields LIKELY_UNIQUE.
    """
    column_metadata = empty_value_counts(
        df.sparkSession, resolve_fields(df, columns), rules
    )
    estimates = combine_sketches(sketch_columns(df, columns), ["ordinal"])
    profile = (
        column_metadata.join(estimates, "ordinal", "left")
        .fillna(0, ["row_count", "distinct_estimate"])
        .withColumn("distinct_count", col("distinct_estimate"))
    )
    is_likely_unique = (
        col("distinct_estimate") * 100 >= col("row_count") * _LIKELY_UNIQUE_PERCENT
    )
    graph_type_col = (
        when(is_likely_unique, LIKELY_UNIQUE)
        .otherwise(graph_type(rules))
        .alias("graph_type")
    )
    return profile.select(
        "ordinal",
        column_name(df),
        "data_type",
        "row_count",
        "distinct_estimate",
        graph_type_col,
    )


def approx_top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = DEFAULT_RULES.top
) -> DataFrame:
    """Estimate each column's `k` most frequent values, with count error within 0.1% of the rows.

    Values are hashed into a few buckets, each with a frequent-items sketch. For a nearly unique
    column the sketch returns nothing, since no count exceeds its error bound. Any value is then
    equally valid, so each bucket also emits its minimum value as a fallback, with a count of 1.
    """
    unpivoted = unpivot_labels(
        coalesce_partitions(df), resolve_fields(df, columns)
    ).filter(is_non_blank(col("label")))
    bucket = pmod(xxhash64("label"), lit(max(_VALUE_BUCKETS, k))).alias("bucket")
    sketches = unpivoted.groupBy("ordinal", bucket).agg(
        expr(f"approx_top_k(label, {k}, {max(_TRACKED_VALUES, k)}) AS frequent"),
        expr("named_struct('item', min(label), 'count', 1L) AS lowest"),
    )
    candidates = (
        sketches.select("ordinal", inline(concat("frequent", array("lowest"))))
        .groupBy("ordinal", col("item").alias("label"))
        .agg(F.max("count").alias("cnt_estimate"))
    )
    ranked = top_n_per_group(
        candidates, ["ordinal"], [desc("cnt_estimate"), "label"], k, "position"
    )
    return ranked.select(column_name(df), "position", "label", "cnt_estimate")


def approx_equal_depth_bins(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_RULES.bins
) -> DataFrame:
    """Compute approximate equal-depth bin edges, for columns too skewed for equal-width bins.

    Every edge is a value from the column; the first and last are its exact minimum and maximum.
    """
    if bins < 2:
        raise ValueError("at least two bins are needed")
    probabilities = [position / bins for position in range(1, bins)]

    def compute_edges(field: Field) -> Column:
        finite_value = finite_or_null(as_number(field.value, field.data_type)) + 0.0
        quantiles = percentile_approx(finite_value, probabilities, _QUANTILE_ACCURACY)
        return struct(
            lit(field.ordinal).alias("ordinal"),
            count(finite_value).alias("finite_count"),
            concat(
                array(F.min(finite_value)), quantiles, array(F.max(finite_value))
            ).alias("edges"),
        )

    return (
        coalesce_partitions(df)
        .agg(
            array(
                *map(compute_edges, resolve_binnable_fields(df, columns, NUMBER))
            ).alias("columns")
        )
        .select(inline("columns"))
        .select("*", posexplode("edges").alias("position", "edge"))
        .select(column_name(df), "position", "finite_count", "edge")
    )


def sampled_histogram(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    downsample_factor: int = 10,
    seed: int = 0,
    rules: ChartRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate numeric histograms from a sample of 1 / `downsample_factor` of the rows.

    Counts are scaled back up, and axes come from the full table. Rows are sampled by the hash of
    their unique `key`, so the sample is deterministic across reruns and task retries.
    """
    if downsample_factor < 1:
        raise ValueError("one_in must be at least 1")
    fields = resolve_binnable_fields(df, columns, NUMBER)
    axes = compute_column_axes(df, fields, rules).select("ordinal", "axis")
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(2**53)
    sampled = df.filter(uniform_hash < 1 / downsample_factor)
    counts = count_bins(
        unpivot_with_axes(sampled, fields, axes, lit(downsample_factor).alias("cnt")),
        ["ordinal"],
    )
    # Union in the axes without counts so that a column keeps its bins even if no row is sampled.
    bins = fill_empty_bins(
        counts.unionByName(axes, allowMissingColumns=True), ["ordinal"]
    )
    edge = bin_edge(col("position")).alias("edge")
    return bins.select(
        column_name(df), "position", edge, col("cnt").alias("cnt_estimate")
    )
