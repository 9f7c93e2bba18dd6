"""Hashing and matching of the fixed-length byte n-grams at every position of an array."""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyglass.llm.arrays import (
    GOLDEN,
    run_start_mask,
    first_occurrences,
    run_starts_and_sizes,
)

_SlidingWindowFunc = Callable[[np.ndarray, int], np.ndarray]
_CACHE_CHUNK_SIZE = 15_000


def _in_cache_sized_chunks(func: _SlidingWindowFunc) -> _SlidingWindowFunc:
    """Wrap a multi-pass sliding-window function to process one cache-sized chunk at a time."""

    @functools.wraps(func)
    def wrapper(values: np.ndarray, width: int) -> np.ndarray:
        starts = range(0, len(values) - width + 1, _CACHE_CHUNK_SIZE)
        chunks = (
            values[start : start + _CACHE_CHUNK_SIZE + width - 1] for start in starts
        )
        return np.concatenate([func(chunk, width) for chunk in chunks])

    return wrapper


def doubling_steps(length: int, target_length: int) -> list[int]:
    """Return the increments that grow `length` to `target_length`, at most doubling each time."""
    steps = []
    while length < target_length:
        steps.append(min(length, target_length - length))
        length += steps[-1]
    return steps


@_in_cache_sized_chunks
def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every `length`-byte n-gram in `data`."""
    prefix_length = min(length, 8)
    words = np.ndarray(
        len(data) - prefix_length + 1, "<u8", data.tobytes() + bytes(7), strides=1
    )
    hashes = (words & np.uint64((1 << 8 * prefix_length) - 1)) * GOLDEN
    for step in doubling_steps(prefix_length, length):
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= GOLDEN
        combined += hashes[step:]
        hashes = combined
    return hashes


@_in_cache_sized_chunks
def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def find_first_equal_ngrams(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """For each entry of `starts`, return the index of the first entry with the same n-gram.

    Candidates are found by sorting hashes, then verified by comparing bytes. The few n-grams that
    differ from their candidate (hash collisions) can only match each other.
    """
    ngrams = np.ascontiguousarray(sliding_window_view(data, length)[starts])
    word_size = 1 << min(length.bit_length() - 1, 3)
    offsets = [*range(0, length - word_size, word_size), length - word_size]
    words = [
        ngrams[:, offset : offset + word_size].view(f"u{word_size}")[:, 0]
        for offset in offsets
    ]
    first_indexes = _find_first_hash_matches(words)
    repeat_indexes = np.flatnonzero(first_indexes != np.arange(len(first_indexes)))
    is_mismatch = np.zeros(len(repeat_indexes), dtype=bool)
    candidates = first_indexes[repeat_indexes]
    for word in words:
        is_mismatch |= word[repeat_indexes] != word[candidates]
    if len(collisions := repeat_indexes[is_mismatch]):
        buffers = [None, pa.py_buffer(ngrams[collisions])]
        colliding_ngrams = pa.Array.from_buffers(
            pa.binary(length), len(collisions), buffers
        )
        first_indexes[collisions] = collisions[first_occurrences(colliding_ngrams)]
    return first_indexes


def _find_first_hash_matches(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), dtype=np.uint64)
    for word in words:
        hashes += word
        hashes ^= hashes >> 29
        hashes *= GOLDEN
    # Replace the low bits of each hash with its index, so a plain sort also acts as an argsort.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    indexed_hashes = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (indexed_hashes & index_mask).view(np.int64)
    run_starts, sizes = run_starts_and_sizes(
        run_start_mask(indexed_hashes | index_mask)
    )
    first_indexes = np.empty_like(order)
    first_indexes[order] = np.repeat(order[run_starts], sizes)
    return first_indexes


def run_length_encode(
    positions: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, size and value of each maximal run of consecutive, equal-valued positions."""
    run_starts, sizes = run_starts_and_sizes(
        run_start_mask(values) | run_start_mask(positions - np.arange(len(positions)))
    )
    return positions[run_starts], sizes, values[run_starts]
