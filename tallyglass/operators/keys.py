"""Candidate key discovery: find minimal column sets that are unique or nearly unique."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    explode,
    getbit,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    when,
    xxhash64,
)

from tallyglass.functions.basics import array_literal
from tallyglass.functions.values import to_grouping_key
from tallyglass.operators.approximate import distinct_sketch
from tallyglass.operators.columns import resolve_fields, union_all
from tallyglass.workspace import materialize

# Keys and non-keys can differ in cardinality by under 1%, so the HLL sketch needs high precision.
_SKETCH_BITS = 16
# Above this many groups per task, Spark falls back to sort-based aggregation for the sketches.
_SETS_PER_SKETCH_PASS = 127
# Number of hash buckets (slices) that a column set's value combinations are split into.
_NUM_SLICES = 256


def near_key_search(
    df: DataFrame, columns: Sequence[str], min_percent: int = 99
) -> DataFrame:
    """Find all minimal subsets of `columns` whose distinct count reaches `min_percent` of the rows.

    An exact distinct count shuffles the table, and there are 2^n subsets. Supersets of a key are
    keys and subsets of a non-key are non-keys, so only sets on the boundary between the two need
    counting. HLL sketches estimate that boundary without shuffling rows. Exact counts then verify
    it, iterating over any sets left undecided by a wrong estimate. The result is exact.

    Duplicates in a subset of hash buckets give a guaranteed upper bound on the distinct count, so
    a likely non-key is checked on only as many buckets as are expected to rule it out.

    Sets are bitmasks over `columns`; only one number per set is collected to the driver. The
    sketching cost doubles with each column, so the search is practical for up to about a dozen.
    """
    fields = resolve_fields(df, columns)
    normalized_df = df.select(
        *(
            to_grouping_key(field.value, field.data_type).alias(f"c{field.ordinal}")
            for field in fields
        )
    )
    row_count = normalized_df.count()
    min_distinct = max(1, -(-row_count * min_percent // 100))

    undecided = set(range(1, 2 ** len(fields)))
    estimates = _estimates(normalized_df, undecided)
    likely_keys = {
        mask for mask, estimate in estimates.items() if estimate >= min_distinct
    }
    initial_buckets = {
        mask: min(
            2 * _NUM_SLICES * (row_count - min_distinct + 1) // (row_count - estimate)
            + 1,
            _NUM_SLICES,
        )
        for mask, estimate in estimates.items()
        if estimate < min(min_distinct, row_count)
    }
    keys, key_count_dfs = set(), []
    while undecided:
        boundary = _minimal_sets(undecided & likely_keys) | _maximal_sets(
            undecided - likely_keys
        )
        buckets_by_mask = {
            mask: initial_buckets.pop(mask, _NUM_SLICES) for mask in boundary
        }
        bounds_df = materialize(
            _distinct_count_upper_bounds(normalized_df, buckets_by_mask, row_count),
            "key-counts",
        )
        candidates = {
            row["members"]
            for row in bounds_df.collect()
            if row["distinct_count"] >= min_distinct
        }
        confirmed_keys = {
            mask for mask in candidates if buckets_by_mask[mask] == _NUM_SLICES
        }
        key_count_dfs.append(
            bounds_df.filter(col("members").isin(sorted(confirmed_keys)))
        )
        keys |= confirmed_keys
        undecided = {
            mask
            for mask in undecided
            if not any(_is_subset(key, mask) for key in confirmed_keys)
            and not any(_is_subset(mask, non_key) for non_key in boundary - candidates)
        }

    mask_col = col("members")
    names = [
        when(getbit(mask_col, lit(index)) == 1, field.name)
        for index, field in enumerate(fields)
    ]
    return (
        union_all(key_count_dfs)
        .filter(mask_col.isin(sorted(_minimal_sets(keys))))
        .select(
            concat_ws(",", *names).alias("column_names"),
            bit_count(mask_col).alias("column_count"),
            lit(row_count).cast("bigint").alias("row_count"),
            "distinct_count",
            (col("distinct_count") == row_count).alias("is_unique"),
        )
    )


def _estimates(df: DataFrame, masks: Collection[int]) -> dict[int, int]:
    """Estimate distinct counts per column set, hashing each value once and combining with XOR."""
    names = df.columns
    hashes_df = df.selectExpr(
        *(f"xxhash64({index}, {name}) AS {name}" for index, name in enumerate(names))
    )
    combined_hash_sql = " ^ ".join(f"coalesce({name}, 0)" for name in names)
    estimate = hll_sketch_estimate(distinct_sketch(col("hashed"), _SKETCH_BITS))
    sorted_masks = sorted(masks)
    estimates_df = union_all(
        _project_column_sets(
            hashes_df, sorted_masks[start : start + _SETS_PER_SKETCH_PASS]
        )
        .selectExpr("members", f"{combined_hash_sql} AS hashed")
        .groupBy("members")
        .agg(estimate.alias("estimate"))
        for start in range(0, len(sorted_masks), _SETS_PER_SKETCH_PASS)
    )
    return dict(estimates_df.collect())


def _distinct_count_upper_bounds(
    df: DataFrame, buckets_by_mask: Mapping[int, int], row_count: int
) -> DataFrame:
    """Return `row_count` minus the duplicates in the given number of hash buckets, per column set.

    This is an upper bound on the distinct count, and is exact when all buckets are checked.
    """
    masks = sorted(buckets_by_mask)
    bucket_counts = array_literal(
        [buckets_by_mask[mask] for mask in masks], "array<int>"
    )
    bucket_limits = map_from_arrays(array_literal(masks, "array<int>"), bucket_counts)
    is_sampled = (
        pmod(xxhash64(*df.columns), lit(_NUM_SLICES)) < bucket_limits[col("members")]
    )
    counts_df = (
        _project_column_sets(df, masks)
        .filter(is_sampled)
        .groupBy("members", *df.columns)
        .count()
    )
    # Add a placeholder row per set so that sets with empty buckets report zero duplicates.
    placeholders_df = df.sparkSession.range(1).select(
        explode(map_keys(bucket_limits)), lit(1)
    )
    grouped_counts = (
        counts_df.select("members", "count").union(placeholders_df).groupBy("members")
    )
    return grouped_counts.agg(
        (row_count - F.sum(col("count") - 1)).alias("distinct_count")
    )


def _project_column_sets(df: DataFrame, masks: Collection[int]) -> DataFrame:
    """Replicate each row per column set, nulling the columns outside its `members` bitmask."""
    exploded_df = df.withColumn(
        "members", explode(array_literal(sorted(masks), "array<int>"))
    )
    masked_exprs = (
        f"if(getbit(members, {index}) = 1, {name}, NULL) AS {name}"
        for index, name in enumerate(df.columns)
    )
    return exploded_df.selectExpr("members", *masked_exprs)


def _is_subset(subset: int, superset: int) -> bool:
    return subset & superset == subset


def _minimal_sets(masks: Collection[int]) -> set[int]:
    """Return the sets that have no proper subset in `masks`."""
    minimal_masks = set()
    for mask in sorted(masks):
        if not any(_is_subset(smaller, mask) for smaller in minimal_masks):
            minimal_masks.add(mask)
    return minimal_masks


def _maximal_sets(masks: Collection[int]) -> set[int]:
    """Return the sets with no proper superset in `masks`, i.e. those with minimal complements."""
    return {~complement for complement in _minimal_sets([~mask for mask in masks])}
