"""Rank each position in a set of text slices by the n-gram that starts there.

Slices are laid out in order in a global position space, split into blocks that fit in a task. The
rank of a position is the first position at which its n-gram occurs. Ranks are run-length encoded
as `RANK_RUN_SCHEMA`: each of the `size` positions from `start` has rank `position - shift`. A
duplicated passage is one run regardless of length, and a position outside any run is its own rank.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, shiftright, struct

from tallyglass.llm.arrays import (
    sizes_to_offsets,
    concat_fields,
    flatten_bytes,
    group_indexes_by_key,
    mix64,
    concat_ranges,
)
from tallyglass.llm.substrings.grams import (
    run_length_encode,
    find_first_equal_ngrams,
    gram_hashes,
    sliding_minimum,
)
from tallyglass.llm.substrings.spans import explode_slices, span_to_slices
from tallyglass.llm.tables import annotate, store
from tallyglass.llm.tasks import (
    PAYLOAD_SCHEMA,
    compute_bucket_count,
    count_by_index,
    build_payload_batch,
    pack_records_by_bucket,
    unpack_arrays,
)
from tallyglass.operators.ordering import add_prefix_sums

RANK_RUN_SCHEMA = "start long, size long, shift long"

# Slices start in the first half of a block's positions, so the last one still ends in the block.
_BLOCK_BITS = 20
_BLOCK_FILL = 1 << (_BLOCK_BITS - 1)
_SLICE_STRIDE = 1 << 14
MAX_REPEAT_LENGTH = _BLOCK_FILL - _SLICE_STRIDE

_NUM_LOAD_BUCKETS = 1 << 18

# Blocks are bundled to emit about this many payloads per block, as far as task memory allows.
_PAYLOADS_PER_BLOCK = 64
_MAX_BUNDLE_SIZE = 16


def position_to_block(position_col: str) -> Column:
    return shiftright(position_col, _BLOCK_BITS).alias("block")


def build_positioned_slices(
    docs: DataFrame, spans: DataFrame, length: int
) -> DataFrame:
    """Split spans into `doc_id, start, size, position, text` slices, with a gap after each."""
    slice_array = span_to_slices(col("start"), col("end"), _SLICE_STRIDE, length)
    slices = store(spans.select("doc_id", inline(slice_array)), "suspects")
    with_offsets = add_prefix_sums(
        slices, ["doc_id", "start"], {"total": col("size") + 1}
    )
    position = expr(f"total + (total div {_BLOCK_FILL}) * {_BLOCK_FILL} AS position")
    slice_list = collect_list(struct("start", "size", position)).alias("slices")
    slices_by_doc = with_offsets.groupBy("doc_id").agg(slice_list)
    text_slices = explode_slices(
        annotate(docs, store(slices_by_doc, "slice-lists"), "inner"), col("slices")
    )
    # A slice can only be truncated if a second, shorter text has the same doc_id.
    return text_slices.filter("length(text) = size")


def compute_initial_ranks(slices: DataFrame, length: int) -> DataFrame:
    """Return `RANK_RUN_SCHEMA` rows for the `length`-byte n-grams in materialized slices.

    Each block deduplicates locally and shuffles only its distinct n-grams. These are bucketed by
    minimizer (the smallest hash of a half-length substring), so adjacent n-grams are shuffled as
    one text segment. To avoid skew, n-grams with a hot minimizer are bucketed by their own hash.
    """

    def compute_load_buckets(chunk: pa.RecordBatch) -> np.ndarray:
        return _keys_to_load_buckets(
            _compute_minimizers(flatten_bytes(chunk["text"])[0], length)
        )

    loads = count_by_index(
        slices.select("text"), compute_load_buckets, _NUM_LOAD_BUCKETS
    )
    is_hot = loads > np.median(loads) + _BLOCK_FILL // 8
    total = int(loads.sum())
    bundle_size = min(
        math.isqrt(total // _BLOCK_FILL // _PAYLOADS_PER_BLOCK) + 1, _MAX_BUNDLE_SIZE
    )
    routing = _ShuffleRouting(
        bundle_size,
        compute_bucket_count(slices, total, bundle_size * _BLOCK_FILL),
        _BLOCK_BITS,
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_rank_requests(rows, length, is_hot, routing)

    def build_responses(payloads: pa.Table) -> pa.Table:
        if (bucket := payloads["address"][0].as_py()) < 0:
            return pa.table({"address": [~bucket], "parcel": payloads["parcel"]})
        return pa.table(
            _build_rank_responses(payloads["parcel"].to_pylist(), length, routing)
        )

    def resolve_repeats(payloads: pa.Table) -> pa.Table:
        return _resolve_local_repeats(payloads["parcel"].to_pylist(), routing)

    bundles = slices.selectExpr(
        f"position div {routing.reach} AS bundle", "position", "text"
    )
    requests = bundles.groupBy("bundle").applyInArrow(build_requests, PAYLOAD_SCHEMA)
    responses = requests.groupBy("address").applyInArrow(
        build_responses, PAYLOAD_SCHEMA
    )
    return responses.groupBy("address").applyInArrow(resolve_repeats, RANK_RUN_SCHEMA)


class _ShuffleRouting(NamedTuple):
    """Parameters for routing payloads between blocks and the `addresses` shuffle buckets.

    Every block has n-grams for every bucket, and both counts grow with the input size. To avoid a
    quadratic number of payloads, `bundle` adjacent blocks share their payloads, and each bucket
    has `bundle` sub-buckets of about one block's worth of n-grams. A task ranks one block or one
    sub-bucket at a time.
    """

    bundle: int
    addresses: int
    block_bits: int

    @property
    def reach(self) -> int:
        """The number of positions that a bundle spans."""
        return self.bundle << self.block_bits


class _Block:
    """A block's text and the offset of each n-gram's first occurrence within the block."""

    def __init__(self, rows: pa.Table, length: int):
        positions = rows["position"].to_pylist()
        texts = rows["text"].to_pylist()
        slices = dict(sorted(zip(positions, texts, strict=True)))
        self._length = length
        self._base = min(slices)
        starts = np.array(list(slices)) - self._base
        sizes = np.array([len(text) for text in slices.values()])
        self._data = np.zeros(starts[-1] + sizes[-1] + length, dtype=np.uint8)
        for start, text in zip(starts, slices.values(), strict=True):
            self._data[start : start + len(text)] = np.frombuffer(text, np.uint8)
        self._places = concat_ranges(starts, np.maximum(sizes - length + 1, 0))
        self._firsts = self._places[
            find_first_equal_ngrams(self._data, self._places, length)
        ]

    def pieces(self, is_hot: np.ndarray, routing: _ShuffleRouting) -> list[np.ndarray]:
        """Group distinct n-grams into segments: position, n-gram count, sub-bucket and bucket."""
        distinct_offsets = self._places[self._places == self._firsts]
        keys = _compute_minimizers(self._data, self._length)[distinct_offsets]
        if (has_hot_key := is_hot[_keys_to_load_buckets(keys)]).any():
            keys[has_hot_key] = gram_hashes(self._data, self._length)[
                distinct_offsets[has_hot_key]
            ]
        starts, counts, keys = run_length_encode(distinct_offsets, keys)
        buckets, sub_buckets = np.divmod(
            mix64(keys) % (routing.addresses * routing.bundle), routing.bundle
        )
        downcast_fields = (
            counts.astype(np.int32),
            sub_buckets.astype(np.uint8),
            buckets.astype(np.int32),
        )
        return [starts + self._base, *downcast_fields]

    def own_repeats(self) -> list[np.ndarray]:
        return _encode_shift_runs(
            self._places + self._base, self._places - self._firsts
        )

    def copy_into(self, buffer: np.ndarray, base: int) -> None:
        """Copy the block's text into `buffer`, whose first element is at global position `base`."""
        text = self._data[: -self._length]
        buffer[self._base - base :][: len(text)] = text


def _build_rank_requests(
    rows: pa.Table, length: int, is_hot: np.ndarray, routing: _ShuffleRouting
) -> pa.Table:
    """Pack a bundle's text segments by bucket, and its local repeats under the key `~bundle`."""
    positions = rows["position"].to_numpy()
    base = positions.min()
    data = np.zeros(routing.reach, dtype=np.uint8)
    segments, repeats = [], []
    for indexes in group_indexes_by_key(positions >> routing.block_bits):
        block = _Block(rows.take(indexes), length)
        block.copy_into(data, base)
        segments.append(block.pieces(is_hot, routing))
        repeats.append(block.own_repeats())
    segments = concat_fields(segments)
    repeats = concat_fields(repeats)
    starts, counts, sub_buckets, buckets = segments

    def gather_segments(indexes: np.ndarray) -> list[np.ndarray]:
        text = data[concat_ranges(starts[indexes] - base, counts[indexes] + length - 1)]
        return [starts[indexes], counts[indexes], sub_buckets[indexes], text]

    local_repeats = pack_records_by_bucket(~(repeats[0] // routing.reach), repeats)
    return pa.Table.from_batches(
        [build_payload_batch(buckets, gather_segments), local_repeats]
    )


def _resolve_local_repeats(payloads: list[bytes], routing: _ShuffleRouting) -> pa.Table:
    """Return a bundle's rank runs, with each block-local repeat resolved to its global rank."""
    runs = unpack_arrays(payloads, [np.int64] * 3)

    def resolve_block(indexes: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, sizes, shifts = (field[indexes] for field in runs)
        base = starts[0] >> routing.block_bits << routing.block_bits
        shift_by_offset = np.zeros((starts + sizes).max() - base, dtype=np.int64)
        shift_by_offset[concat_ranges(starts - base, sizes)] = np.repeat(shifts, sizes)
        offsets = np.flatnonzero(shift_by_offset)
        shifts = shift_by_offset[offsets]
        in_block = shifts <= offsets
        shifts[in_block] += shift_by_offset[(offsets - shifts)[in_block]]
        return run_length_encode(offsets + base, shifts)

    resolved = concat_fields(
        map(resolve_block, group_indexes_by_key(runs[0] >> routing.block_bits))
    )
    return pa.table(resolved, ["start", "size", "shift"])


def _build_rank_responses(
    requests: list[bytes], length: int, routing: _ShuffleRouting
) -> pa.RecordBatch:
    """Return, per bundle, the rank runs of its n-grams that also occur in an earlier block."""
    starts, counts, sub_buckets, data = unpack_arrays(
        requests, [np.int64, np.int32, np.uint8, np.uint8]
    )
    bounds = sizes_to_offsets(counts + length - 1)

    def rank_sub_bucket(indexes: np.ndarray) -> list[np.ndarray]:
        order = indexes[np.argsort(starts[indexes])]
        positions = concat_ranges(starts[order], counts[order])
        data_offsets = concat_ranges(bounds[order], counts[order])
        return _encode_shift_runs(
            positions,
            positions - positions[find_first_equal_ngrams(data, data_offsets, length)],
        )

    runs = concat_fields(map(rank_sub_bucket, group_indexes_by_key(sub_buckets)))
    return pack_records_by_bucket(runs[0] // routing.reach, runs)


def _encode_shift_runs(positions: np.ndarray, shifts: np.ndarray) -> list[np.ndarray]:
    return list(run_length_encode(positions[shifts > 0], shifts[shifts > 0]))


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    half_length = max(length // 2, 1)
    return sliding_minimum(gram_hashes(data, half_length), length - half_length + 1)


def _keys_to_load_buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).view(np.int64) & (_NUM_LOAD_BUCKETS - 1)
