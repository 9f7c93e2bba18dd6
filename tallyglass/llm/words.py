"""Word tokenization and shingling, as vectorized hashes and as exact Spark expressions."""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
)

from tallyglass.functions.basics import bind
from tallyglass.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    distinct,
    flatten_bytes,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation

# The mask at index n keeps the first n bytes of a little-endian 64-bit value.
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(9)], dtype=np.uint64
)


def ascii_char_mask(data: bytes, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the ASCII `characters`."""
    lookup_table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.translate(lookup_table), bool)


class TokenizedTexts:
    """A batch of texts split into words on runs of the ASCII `separators`.

    Attributes:
        data: The concatenated UTF-8 bytes of all texts, with A-Z lowercased if `lower` is set.
        byte_bounds: Text i is `data[byte_bounds[i]:byte_bounds[i + 1]]`.
        starts, ends: The byte offsets of each word in `data`.
        bounds: The words of text i are those from `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: str = WHITE_SPACE
    ):
        data, self.byte_bounds = flatten_bytes(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        in_word = ~ascii_char_mask(self.data, separators)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        sizes = self.ends - self.starts
        hashes = mix64(self.leading_bytes(8))
        if len(long_word_idx := np.flatnonzero(sizes > 8)):
            extra_chunks = (sizes[long_word_idx] - 1) // 8
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunk_sizes = np.minimum(
                np.repeat(sizes[long_word_idx], extra_chunks) - offsets, 8
            )
            chunks = self._read(
                np.repeat(self.starts[long_word_idx], extra_chunks) + offsets,
                chunk_sizes,
            )
            chunk_hashes = mix64(chunks + offsets.view(np.uint64) * GOLDEN)
            hashes[long_word_idx] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
            )
        return mix64(hashes + sizes.view(np.uint64))

    def leading_bytes(self, num_bytes: int) -> np.ndarray:
        """Return the first `num_bytes` bytes (at most 8) of each word as a little-endian integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, num_bytes))

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        return uint64_view[offsets] & _LEADING_BYTE_MASKS[sizes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = mix64(combined) + hashes[offset : offset + num_windows]
    return mix64(combined)


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each `width`-word n-gram that lies within one text."""
    windows = window_hashes(hashes, width)
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[: len(windows)] == text_ids[width - 1 :])
    return windows[starts], starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's `shingles`."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start >= width:
            yield distinct(windows[start : end - width + 1])
        else:
            yield window_hashes(hashes[start:end], max(end - start, 1))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: Column, width: int) -> Column:
    """Return the distinct lowercased `width`-word shingles. A shorter text's words form one."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
        all_shingles = transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )
        return array_remove(array_distinct(all_shingles), "")

    lowercased = lower_ascii(coalesce(text, lit("")))
    return bind(
        regexp_extract_all(lowercased, lit(r"[^\x20\x09-\x0D]+"), 0), build_shingles
    )
