"""Partition a table into contiguous shards, minimizing the size of the largest shard.

Each group of rows gets an offset from a prefix sum of the group sizes. A shard is the range
between two group boundaries. A capacity is feasible if greedily filling the shards in order covers
every group, and the minimum feasible capacity is found by binary search.

The full set of groups is never collected to the driver. The search runs on a summary: a subset of
the boundaries, and which intervals between them are single groups. Where the summary is too coarse
to decide a split point, a Spark query refines that range, until a lower bound on the capacity is
achieved by splitting at actual boundaries.
"""

import bisect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from tallyglass.functions.basics import array_literal, named
from tallyglass.llm.tables import skew_aware_join, store
from tallyglass.operators.ordering import add_prefix_sums
from tallyglass.settings import shuffle_partitions

Interval = tuple[int, int]

_GROUP, _SIZE, _LEADER, _OFFSET, _ROW = (
    f"shard__{name}" for name in ("group", "size", "leader", "offset", "row")
)


class _BoundarySummary:
    """A driver-side summary of the known group boundaries, refined on demand."""

    def __init__(self, groups: DataFrame, total: int):
        self._groups = groups.select(
            col(_OFFSET).alias("start"), col(_SIZE).alias("size")
        )
        self._total = total
        self._boundaries = [0, total]
        self._group_starts: set[int] = set()

    def refine(self, intervals: list[Interval], step: int) -> None:
        """Collect the bounds of the last group in each `step`-byte bucket of the intervals."""
        start = col("start")
        in_range = _balanced_or([start.between(low, high) for low, high in intervals])
        buckets = (
            self._groups.filter(in_range)
            .filter("size > 0")
            .groupBy(expr(f"start div {step}"))
        )
        last_groups = buckets.agg(
            F.max(start).alias("low"), F.max(start + col("size")).alias("high")
        )
        bounds = last_groups.select("low", "high").collect()
        self._group_starts.update(low for low, _ in bounds)
        self._boundaries = sorted(
            {*self._boundaries, *(edge for pair in bounds for edge in pair)}
        )

    def sure_cut(self, limit: int) -> int:
        """Return the last known boundary at or before `limit`."""
        return self._boundaries[bisect.bisect_right(self._boundaries, limit) - 1]

    def hoped_cut(self, limit: int) -> int:
        """Return the last offset at or before `limit` that is not ruled out as a boundary."""
        boundary = self.sure_cut(limit)
        return (
            boundary
            if boundary in self._group_starts or boundary == self._total
            else limit
        )

    def next_boundary(self, offset: int) -> int:
        return self._boundaries[
            bisect.bisect_left(self._boundaries, min(offset, self._total))
        ]

    def fill(
        self, capacity: int, num_shards: int, find_split: Callable[[int], int]
    ) -> list[int]:
        """Fill the shards greedily up to `capacity` and return their end offsets."""
        ends = [0]
        for _ in range(num_shards):
            ends.append(find_split(ends[-1] + capacity))
        return ends[1:]

    def least_capacity(self, num_shards: int, find_split: Callable[[int], int]) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.fill(capacity, num_shards, find_split)[-1] == self._total

        return bisect.bisect_left(range(self._total + 1), True, key=is_feasible)

    def starts(self, capacity: int, num_shards: int) -> list[int]:
        """Return shard start offsets for a feasible capacity, using any slack to balance sizes."""
        min_starts = [self._total]
        for _ in range(num_shards - 1):
            min_starts.append(self.next_boundary(min_starts[-1] - capacity))
        starts = [0]
        for remaining in range(num_shards - 1, 0, -1):
            prev_start = starts[-1]
            target = prev_start + (self._total - prev_start) // (remaining + 1)
            nearest = min(
                self.sure_cut(target),
                self.next_boundary(target),
                key=lambda x: abs(x - target),
            )
            candidate = max(
                nearest, min_starts[remaining], self.next_boundary(prev_start + 1)
            )
            starts.append(min(candidate, self.sure_cut(prev_start + capacity)))
        return starts


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str = "size",
    order: str = "doc_id",
    group: str | None = None,
    detail: int = 4096,
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` within the shard, both zero-based.

    Rows with the same `group` stay together, sorted by the group's minimum `order` value. If
    `group` is not given, rows are grouped by `order`. Nulls form their own group and sort first.
    A null or negative size counts as 0. Duplicate rows each get a slot. A shard is empty only if
    too few groups remain for it. Existing `shard` and `slot` columns are replaced.

    The table is materialized twice, so drop large columns beforehand where possible. Each
    refinement pass collects about `detail` groups, or a small multiple of `num_shards` squared if
    that is larger, regardless of the table size.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    df = df.drop("shard", "slot")
    helper_columns = {
        _GROUP: struct(named(group or order).alias("value")),
        _SIZE: greatest(named(size).cast("long"), lit(0)),
    }
    rows = store(df.withColumns(helper_columns), "rows")
    group_sizes = rows.groupBy(_GROUP).agg(
        F.min(named(order)).alias(_LEADER), F.sum(_SIZE).alias(_SIZE)
    )
    groups = store(
        add_prefix_sums(group_sizes, [_LEADER, _GROUP], {_OFFSET: col(_SIZE)}), "groups"
    )
    starts = array_literal(
        _find_shard_starts(groups, num_shards, detail), "array<long>"
    )
    shard = F.size(F.filter(starts, lambda start: start <= col(_OFFSET))) - 1
    assigned = skew_aware_join(
        rows, groups.select(_GROUP, _LEADER, shard.alias("shard")), [_GROUP]
    )

    numbered = add_prefix_sums(
        assigned, [_LEADER, _GROUP, named(order)], {_ROW: lit(1).cast("long")}
    )
    first_rows = numbered.groupBy("shard").agg(F.min(_ROW).alias("slot"))
    with_first_row = skew_aware_join(
        numbered, store(first_rows, "first-rows"), ["shard"]
    )
    slot = col(_ROW) - col("slot")
    return with_first_row.select(*map(named, df.columns), "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a `shard=<n>` Parquet partition per shard, sorted by `slot` in file name order."""
    num_partitions = shuffle_partitions(assigned.sparkSession)
    partitioned = assigned.repartitionByRange(num_partitions, "shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_shard_starts(groups: DataFrame, num_shards: int, detail: int) -> list[int]:
    total = groups.agg(F.sum(_SIZE)).first()[0]
    if not total:
        return [0]
    summary = _BoundarySummary(groups, total)
    unresolved, step = [(0, total)], 2 * total
    while True:
        width = sum(high - low for low, high in unresolved)
        step = max(min(step // 2, width // detail), 1)
        summary.refine(unresolved, step)
        lower_bound = summary.least_capacity(num_shards, summary.hoped_cut)
        upper_bound = summary.least_capacity(num_shards, summary.sure_cut)
        if lower_bound == upper_bound:
            return summary.starts(upper_bound, num_shards)
        # At the optimal capacity, each greedily filled shard ends between these two offsets.
        min_ends = summary.fill(lower_bound, num_shards, summary.sure_cut)
        max_ends = summary.fill(upper_bound, num_shards, summary.hoped_cut)
        unresolved = _merged(list(zip(min_ends, max_ends, strict=True)))


def _merged(intervals: list[Interval]) -> list[Interval]:
    """Merge overlapping intervals. Both their starts and their ends must be non-decreasing."""
    merged = intervals[:1]
    for low, high in intervals[1:]:
        if low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], high)
        else:
            merged.append((low, high))
    return merged


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine the conditions with OR in a balanced tree to keep the expression shallow."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
