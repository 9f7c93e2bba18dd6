"""Materialize intermediate tables and join them with minimal shuffling of the corpus."""

import functools
from collections.abc import Callable, Sequence
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyglass.functions.basics import named
from tallyglass.operators.placement import attach
from tallyglass.operators.sizes import fits_broadcast
from tallyglass.settings import BROADCAST_BYTES, BROADCAST_ROWS, applied
from tallyglass.workspace import materialize, scratch_path, scratch_scope

P = ParamSpec("P")
Operator = Callable[Concatenate[DataFrame, P], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_ROW_BYTES = 24


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and clean up its shuffle files immediately."""
    with applied(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df, label)


def keeps_only_its_result(operator: Operator[P]) -> Operator[P]:
    """Wrap an operator to materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(docs: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = docs.sparkSession
        path = scratch_path(docs.sparkSession, "result")
        with scratch_scope(spark):
            result = operator(docs, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join documents to materialized annotations, whose columns replace any of the same name.

    The annotations are broadcast if they fit, which avoids shuffling the documents. Otherwise a
    size-bounded Bloom filter is broadcast, and only the documents that may match are shuffled.
    `how` is "left", "inner", "left_semi" or "left_anti".
    """
    docs = docs.drop(*(name for name in annotations.columns if name not in on))
    if fits_broadcast(annotations):
        joined = docs.join(broadcast(annotations), list(on), how)
    else:
        candidates, unmatched = split_by_bloom_filter(docs, annotations.select(*on))
        joined = candidates.join(annotations, list(on), how)
        if how in ("left", "left_anti"):
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    added_columns = joined.columns[len(docs.columns) :]
    return joined.select(*map(named, [*docs.columns, *added_columns]))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` on its columns and rows that definitely do not.

    Uses a blocked Bloom filter with as many 64-bit blocks as the broadcast limits allow. Each key
    sets three bits in one block. At eight keys per block, the false positive rate is about 4%.
    """
    spark = df.sparkSession
    num_blocks = max(
        min(BROADCAST_ROWS.get(spark), BROADCAST_BYTES.get(spark) // _BLOCK_ROW_BYTES),
        1,
    )
    key_hash = xxhash64(
        *(named(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    block = shiftrightunsigned(key_hash, 18) % num_blocks
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = functools.reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(block.alias("key__block")).agg(
        bit_or(mask).alias("key__bits")
    )
    might_match = (block == col("key__block")) & (
        col("key__bits").bitwiseAND(mask) == mask
    )
    broadcast_filter = broadcast(bloom_filter)
    return df.join(broadcast_filter, might_match, "left_semi"), df.join(
        broadcast_filter, might_match, "left_anti"
    )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly heavily skewed `df` to a materialized lookup table with few rows per key."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return attach(df, lookup, on, how)
