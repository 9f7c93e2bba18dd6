"""Skew-aware partitioning strategies for per-key aggregations, windows and joins.

Keys are split by row count, and the same operations then run under two strategies:

* `ColocatedPartitioning` handles small keys. One shuffle colocates each key's rows, so later
  aggregations, windows and joins on that key do not shuffle them again.
* `SaltedPartitioning` handles the few hot keys. Their rows stay distributed across the cluster,
  using partial aggregation and broadcast or salted joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence
from pyspark.sql.types import IntegralType

from tallyglass.functions.basics import quoted
from tallyglass.operators.columns import union_all
from tallyglass.operators.sizes import fits_broadcast
from tallyglass.settings import HOT_KEY_ROWS, target_parallelism, shuffle_partitions
from tallyglass.workspace import materialize

_NUM_SALT_BUCKETS = 64
_TASKS_PER_CORE = 4

# Colocated rows fan out after the shuffle, so tasks are sized by row count rather than bytes.
_MIN_ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class ColocatedPartitioning:
    """Hash partitioning for `keys` that match the SQL `condition` and each fit in one task."""

    keys: Sequence[str]
    partitions: int
    condition: str = "true"

    def place(self, rows: DataFrame) -> DataFrame:
        """Filter to the matching rows and repartition them by key."""
        return rows.filter(self.condition).repartition(self.partitions, *self.keys)

    def attach(
        self, rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to a lookup table that is unique on the join key `on`."""
        return rows.join(lookup.filter(self.condition), list(on), how)

    def annotate(
        self, rows: DataFrame, on: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add `aggregates` as columns, computed over a window partitioned by `on`."""
        window = Window.partitionBy(*on)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def merge_counts(self, rows: DataFrame, maybe_duplicate: Column) -> DataFrame:
        """Merge duplicate rows by summing `cnt`. All duplicates must match `maybe_duplicate`."""
        return sum_counts(rows)


@dataclass(frozen=True)
class SaltedPartitioning:
    """The counterpart of `ColocatedPartitioning` for hot keys matching the SQL `condition`.

    `lookup_rows` is an upper bound on the row count of any lookup table joined to these keys. The
    table is broadcast if it is within the broadcast limits; otherwise the join is salted.
    Variable-width rows are measured unless `row_bytes` gives an upper bound on their size.

    Disable `stages_rows` to skip materialization when the input comes directly from storage or
    from a single shuffle, which Spark can read twice without recomputing it.
    """

    lookup_rows: int
    condition: str = "true"
    stages_rows: bool = True
    row_bytes: int | None = None

    def place(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.condition)

    def attach(
        self, rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        lookup = lookup.filter(self.condition)
        if fits_broadcast(lookup, self.lookup_rows, self.row_bytes):
            return rows.join(broadcast(lookup), list(on), how)
        # Derive the salt from the row's content so that it is deterministic across task retries.
        hashable_cols = (
            quoted(name) for name, data_type in rows.dtypes if "map<" not in data_type
        )
        salted = rows.withColumn(
            "salt", pmod(F.hash(*hashable_cols), lit(_NUM_SALT_BUCKETS))
        )
        replicated = lookup.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated, [*on, "salt"], how).drop("salt")

    def annotate(
        self, rows: DataFrame, on: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Compute `aggregates` per key and join them back to `rows`, reading the input twice."""
        rows = materialize(rows, "annotated") if self.stages_rows else rows
        totals = rows.groupBy(*on).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.attach(rows, totals, on)

    def merge_counts(self, rows: DataFrame, maybe_duplicate: Column) -> DataFrame:
        return sum_counts(rows.filter(maybe_duplicate)).unionByName(
            rows.filter(~maybe_duplicate)
        )


PartitionStrategy = ColocatedPartitioning | SaltedPartitioning


def split_by_skew(
    rows: DataFrame, keys: Sequence[str], size: str = "count(*)", lookup_rows: str = "1"
) -> list[PartitionStrategy]:
    """Detect hot keys in one pass and return strategies that together cover every key in `rows`.

    The largest keys, up to two per shuffle partition, use `SaltedPartitioning`. Any other key
    therefore has at most half the rows of an average partition, or too few to cause skew.

    `size` and `lookup_rows` are SQL aggregates evaluated per key: the number of rows the key
    represents, and an upper bound on its row count in any joined lookup table.
    """
    spark = rows.sparkSession
    num_partitions = shuffle_partitions(spark)
    key_id_sql = _key_id_sql(rows, keys)
    key_stats = (
        rows.selectExpr("*", f"{key_id_sql} AS key__identity")
        .rollup("key__identity")
        .agg(
            F.expr(f"{size} AS size"),
            F.expr(f"{lookup_rows} AS lookup_rows"),
            F.expr("grouping(key__identity) = 1 AS is_total"),
        )
        .filter(f"is_total OR size > {HOT_KEY_ROWS.get(spark)}")
        .orderBy(["is_total", "size", "key__identity"], ascending=False)
        .limit(1 + 2 * num_partitions)
        .collect()
    )
    hot_keys = key_stats[1:]
    small_key_rows = sum(
        row["size"] if row["is_total"] else -row["size"] for row in key_stats
    )
    num_tasks = min(num_partitions, small_key_rows // _MIN_ROWS_PER_TASK + 1)
    if not hot_keys:
        return [ColocatedPartitioning(keys, num_tasks)]
    is_hot, is_small = _membership_predicates(
        key_id_sql, [row["key__identity"] for row in hot_keys]
    )
    hot_lookup_rows = sum(row["lookup_rows"] for row in hot_keys)
    return [
        ColocatedPartitioning(keys, num_tasks, is_small),
        SaltedPartitioning(hot_lookup_rows, is_hot),
    ]


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Perform a skew-aware join to a lookup table that is unique on the join key.

    If `lookup_rows` is given and the table is small enough to broadcast, `rows` is not shuffled.
    Otherwise only the lookup rows for hot keys are broadcast, and the rest use a shuffle join.
    """
    if lookup_rows is not None and fits_broadcast(lookup, lookup_rows):
        return rows.join(broadcast(lookup), list(on), how)
    return union_all(
        strategy.attach(rows.filter(strategy.condition), lookup, on, how)
        for strategy in split_by_skew(rows, on)
    )


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, without a shuffle.

    Use this when every task sends a sketch or a page to a single final task, so that the cost of
    the final merge scales with cluster size rather than table size.
    """
    return df.coalesce(_TASKS_PER_CORE * target_parallelism(df.sparkSession))


def sum_counts(rows: DataFrame) -> DataFrame:
    """Sum `cnt`, grouping by all other columns."""
    group_cols = [name for name in rows.columns if name != "cnt"]
    return rows.groupBy(*group_cols).agg(F.sum("cnt").alias("cnt"))


def _key_id_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for an integer key ID. A single integer key is not hashed, so scans can prune."""
    if len(keys) == 1 and isinstance(rows.schema[keys[0]].dataType, IntegralType):
        return quoted(keys[0])
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _membership_predicates(
    key_id_sql: str, key_ids: Sequence[int | None]
) -> tuple[str, str]:
    """Return null-safe IN and NOT IN predicates for `key_ids`. Null matches exactly one."""
    in_list = ", ".join(f"{key_id}L" for key_id in key_ids if key_id is not None)
    is_in = f"{key_id_sql} IN ({in_list})" if in_list else "false"
    if None in key_ids:
        return (
            f"{is_in} OR {key_id_sql} IS NULL",
            f"NOT ({is_in}) AND {key_id_sql} IS NOT NULL",
        )
    return is_in, f"NOT ({is_in}) OR {key_id_sql} IS NULL"
