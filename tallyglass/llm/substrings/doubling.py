"""Prefix doubling (Manber and Myers, 1993) over run-length encoded ranks.

If the n-grams at `p` and `p + offset` together cover a longer n-gram, their rank pair identifies
it. Its new rank is the first position with the same pair. Within a run both ranks increase by one
per position, so whole runs of pairs are sorted instead of individual pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bit_or, expr, inline_outer

from tallyglass.llm.arrays import run_start_mask, distinct
from tallyglass.llm.substrings.first_ranks import position_to_block
from tallyglass.llm.substrings.grams import doubling_steps
from tallyglass.llm.tables import store

# `first` and `second` are the shifts of the pair's two ranks; 0 marks a first occurrence.
_RANK_PAIR_SCHEMA = "start long, size long, first long, second long"


def extend_ranks_by_doubling(
    runs: DataFrame, length: int, target_length: int
) -> DataFrame:
    """Extend materialized rank runs from n-grams of `length` bytes to `target_length` bytes."""
    for offset in doubling_steps(length, target_length):
        if runs.isEmpty():
            break
        pairs = store(_build_rank_pairs(runs, offset), "rank-pairs")
        # If both halves have the same shift, the combined n-gram has that shift too.
        resolved = pairs.filter("first = second").selectExpr(
            "start", "size", "first AS shift"
        )
        runs = store(
            resolved.unionByName(_rerank(pairs.filter("first != second"))), "ranks"
        )
    return runs


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return the runs of rank pairs in which at least one half has an earlier occurrence."""

    def build_block_pairs(block_runs: pa.Table) -> pa.Table:
        block_runs = block_runs.sort_by("start")
        starts, sizes, shifts = (
            block_runs[name].to_numpy() for name in ("start", "size", "shift")
        )
        ends = starts + sizes

        def lookup_shifts(positions: np.ndarray) -> np.ndarray:
            run_idx = np.searchsorted(starts, positions, "right") - 1
            return np.where(
                (run_idx >= 0) & (positions < ends[run_idx]), shifts[run_idx], 0
            )

        bounds = distinct(
            np.concatenate([starts, ends, starts - offset, ends - offset])
        )
        bounds = bounds[
            run_start_mask(lookup_shifts(bounds))
            | run_start_mask(lookup_shifts(bounds + offset))
        ]
        first = lookup_shifts(bounds[:-1])
        second = lookup_shifts(bounds[:-1] + offset)
        pairs = {
            "start": bounds[:-1],
            "size": np.diff(bounds),
            "first": first,
            "second": second,
        }
        return pa.table(pairs).filter(first + second > 0)

    return (
        runs.select("*", position_to_block("start"))
        .groupBy("block")
        .applyInArrow(build_block_pairs, _RANK_PAIR_SCHEMA)
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Return rank runs for the positions whose rank pair also occurs at an earlier position.

    Two pairs are equal if they have the same first rank and the same `gap` to the second rank.
    First ranks are grouped 64 to a `cell`, and a run becomes a bit `mask` in each cell it overlaps.
    """
    rank_ranges = pairs.selectExpr(
        "*", "start - first AS low", "start - first + size - 1 AS high"
    )
    cells = rank_ranges.selectExpr(
        "*", "explode(sequence(low >> 6, high >> 6)) AS cell"
    ).selectExpr(
        "first - second AS gap",
        "cell",
        "(-1L << int(greatest(low - 64 * cell, 0))) "
        "& (-1L >>> int(greatest(64 * cell + 63 - high, 0))) AS mask",
        "first",
        "second",
    )
    # Only the earliest of identical runs matters, so even a hot pair leaves few rows to sort.
    deduplicated = cells.groupBy("gap", "cell", "mask").agg(
        F.min("first").alias("origin")
    )
    window = Window.partitionBy("gap", "cell").orderBy("origin", "mask")
    seen_mask = bit_or("mask").over(window.rowsBetween(Window.unboundedPreceding, -1))
    first_occurrences = deduplicated.withColumn("taken", seen_mask).selectExpr(
        "gap", "cell", "origin", "mask & ~coalesce(taken, 0) AS leads"
    )
    # A pair is a first occurrence if either half is. Both sides of the join are materialized, so
    # Spark is free to split partitions that are skewed by a frequent pair.
    repeats = (
        cells.filter("first > 0 AND second > 0")
        .join(store(first_occurrences.filter("leads != 0"), "leaders"), ["gap", "cell"])
        .withColumn("mask", expr("mask & leads"))
        .filter("origin < first AND mask != 0")
    )
    run_bounds = arrays_zip(
        _set_bit_positions("mask & ~shiftleft(mask, 1)").alias("low"),
        _set_bit_positions("mask & ~shiftrightunsigned(mask, 1)").alias("high"),
    )
    return repeats.select("*", inline_outer(run_bounds)).selectExpr(
        "64 * cell + low + first AS start",
        "high - low + 1L AS size",
        "first - origin AS shift",
    )


def _set_bit_positions(mask: str) -> Column:
    """Return the positions of a mask's set bits, with a fast path for the usual single-bit case."""
    scan_expr = f"filter(sequence(0, 63), bit -> bit_get({mask}, bit) = 1)"
    single_bit_expr = f"array(if(({mask}) < 0, 63, bit_count(({mask}) - 1)))"
    return expr(f"if(bit_count({mask}) = 1, {single_bit_expr}, {scan_expr})")
