"""Find candidate spans for repeated substrings by winnowing (Schleimer et al., 2003).

An n-gram's fingerprint is the minimum hash of its half-length substrings. Equal n-grams have equal
fingerprints, so an n-gram whose fingerprint occurs at only one position is unique. Adjacent n-grams
usually share a fingerprint, so only one record is shuffled per few tens of bytes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from tallyglass.llm.arrays import (
    concat_fields,
    first_occurrences,
    flatten_bytes,
    duplicate_mask,
    mix64,
    concat_ranges,
)
from tallyglass.llm.substrings.grams import (
    run_length_encode,
    gram_hashes,
    sliding_minimum,
)
from tallyglass.llm.substrings.spans import (
    SPAN_SCHEMA,
    explode_slices,
    merge_spans,
    span_to_slices,
)
from tallyglass.llm.tasks import (
    PAYLOAD_SCHEMA,
    compute_bucket_count,
    iter_chunks,
    pack_records_by_bucket,
    unpack_arrays,
)

_SLICE_STRIDE = 1 << 16
_FINGERPRINTS_PER_BUCKET = 500_000

# A task buffers fingerprints until it can fill a payload for every bucket, up to a memory cap.
_FINGERPRINTS_PER_PAYLOAD = 1_000
_MOST_HELD_BACK = 1_500_000

# The low bits of each hash are replaced with its chunk offset, so a minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Payload fields: fingerprint, doc_id, start, size, and whether it is duplicated within its chunk.
_FINGERPRINT_DTYPES = (np.uint64, np.int64, np.int32, np.int32, np.bool_)


def find_candidate_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return disjoint spans covering every occurrence of every repeated `length`-byte n-gram."""
    text_size = octet_length("text")
    docs = docs.filter(text_size >= length)
    estimated_fingerprints = 4 * (docs.agg(F.sum(text_size)).first()[0] or 0) // length
    num_buckets = compute_bucket_count(
        docs, estimated_fingerprints, _FINGERPRINTS_PER_BUCKET
    )
    build_payloads = functools.partial(
        _build_fingerprint_payloads, length=length, addresses=num_buckets
    )
    slices = explode_slices(
        docs, span_to_slices(lit(0), text_size, _SLICE_STRIDE, length)
    )
    # Sort so that a retried task forms the same chunks and emits the same payloads.
    payloads = slices.sortWithinPartitions("doc_id", "start").mapInArrow(
        build_payloads, PAYLOAD_SCHEMA
    )
    return merge_spans(
        payloads.groupBy("address").applyInArrow(_find_repeated_spans, SPAN_SCHEMA)
    )


def _build_fingerprint_payloads(
    batches: Iterator[pa.RecordBatch], length: int, addresses: int
) -> Iterator[pa.RecordBatch]:
    flush_threshold = min(addresses * _FINGERPRINTS_PER_PAYLOAD, _MOST_HELD_BACK)
    chunks = iter_chunks(batches)

    def fill_buffer() -> Iterator[list[np.ndarray]]:
        num_buffered = 0
        while (
            num_buffered < flush_threshold and (chunk := next(chunks, None)) is not None
        ):
            chunk_fields = _compute_fingerprints(chunk, length)
            num_buffered += len(chunk_fields[0])
            yield chunk_fields

    while fields := concat_fields(fill_buffer()):
        yield pack_records_by_bucket(mix64(fields[0]) % addresses, fields)


def _compute_fingerprints(chunk: pa.RecordBatch, length: int) -> list[np.ndarray]:
    data, bounds = flatten_bytes(chunk["text"])
    half_length = (length + 1) // 2
    hashes = gram_hashes(data, half_length)
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    ngram_starts = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    starts, counts, minimizers = run_length_encode(
        ngram_starts,
        sliding_minimum(indexed_hashes, length - half_length + 1)[ngram_starts],
    )
    fingerprints = hashes[minimizers & _POSITION_MASK]

    # Duplicates within the chunk are already known candidates. The first occurrence keeps its
    # fingerprint to match other chunks; the rest are salted so frequent passages do not cause skew.
    is_local_duplicate = duplicate_mask(fingerprints)
    needs_salt = first_occurrences(pa.array(fingerprints)) < np.arange(len(starts))
    fingerprints[needs_salt] += mix64(starts[needs_salt].view(np.uint64))

    row_indexes = np.searchsorted(bounds, starts, "right") - 1
    offsets = chunk["start"].to_numpy()[row_indexes] + starts - bounds[row_indexes]
    fields = (
        fingerprints,
        chunk["doc_id"].to_numpy()[row_indexes],
        offsets,
        counts + length - 1,
        is_local_duplicate,
    )
    return [
        field.astype(dtype)
        for field, dtype in zip(fields, _FINGERPRINT_DTYPES, strict=True)
    ]


def _find_repeated_spans(payloads: pa.Table) -> pa.Table:
    fingerprints, doc_ids, starts, sizes, is_local_duplicate = unpack_arrays(
        payloads["parcel"].to_pylist(), _FINGERPRINT_DTYPES
    )
    is_candidate = is_local_duplicate | duplicate_mask(fingerprints)
    starts = starts[is_candidate].astype(np.int64)
    return pa.table(
        {
            "doc_id": doc_ids[is_candidate],
            "start": starts,
            "end": starts + sizes[is_candidate],
        }
    )
