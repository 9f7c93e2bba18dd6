"""NumPy helpers for the flat arrays that tasks work on."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment, and the factors of its finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The members of the ranges with these starts and sizes, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first element, and for each that differs from the one before it."""
    changed = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_starts_and_sizes(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the size of each stretch, given a mask of where stretches begin."""
    firsts = np.flatnonzero(begins)
    return firsts, np.diff(firsts, append=len(begins))


def group_indexes_by_key(keys: np.ndarray) -> list[np.ndarray]:
    """For each distinct integer key, from the lowest up, the indexes that have it, in order."""
    # Keys of up to 16 bits are sorted by counting, which is several times faster.
    places = keys - keys.min(initial=0)
    order = np.argsort(
        places.astype(np.min_scalar_type(places.max(initial=0))), kind="stable"
    )
    firsts, sizes = run_starts_and_sizes(run_start_mask(keys[order]))
    return [
        order[first : first + size] for first, size in zip(firsts, sizes, strict=True)
    ]


def concat_fields(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """The arrays of one or more parts, each joined with its like."""
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes, sorting is much faster than `numpy.unique`."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def first_occurrences(values: pa.Array) -> np.ndarray:
    """For every element, the index of the first element that equals it."""
    # Arrow numbers values as it meets them, so a value is new where the highest number rises.
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """True for every element that has an equal."""
    firsts = first_occurrences(pa.array(values))
    return np.bincount(firsts, minlength=len(values))[firsts] > 1


def find_in_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or blobs, null being empty, and the bounds between them."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(parts: list[np.ndarray], dtype: type) -> pa.ListArray:
    """An Arrow array with a list for each part."""
    bounds = sizes_to_offsets(np.array([len(part) for part in parts], dtype=np.int64))
    values = np.concatenate([np.empty(0, dtype), *parts], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
