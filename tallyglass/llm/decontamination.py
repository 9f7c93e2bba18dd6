"""Find benchmark items in documents using MinHash containment search over size partitions.

A document contains an item if it has most of the item's word shingles. However, the MinHash
collision probability follows Jaccard similarity, which for a fixed containment drops as the
document grows. Documents and items are therefore both partitioned by shingle count, and each pair
of partitions uses a signature long enough for its least similar contained pair (Zhu et al., 2016).

Signatures use one-permutation hashing (Li et al., 2012): the hash range is split into equal bins,
and a signature holds the minimum hash of each bin. This makes signatures of any length cheap.
Candidates are verified against the actual shingles, so there are no false positives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, broadcast, col, explode, octet_length

from tallyglass.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    find_in_sorted,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts_and_sizes,
)
from tallyglass.llm.similarity import Threshold
from tallyglass.llm.tables import annotate, select_docs_with_id, store
from tallyglass.llm.tasks import Columns, apply_text_udf, with_struct_fields
from tallyglass.llm.words import shingle_sets, shingles
from tallyglass.operators.columns import union_all
from tallyglass.operators.ordering import add_prefix_sums

# Partition p holds the sets with a shingle count in [2^(p - 1), 2^p).
_NUM_PARTITIONS = 32
_MAX_COLLISIONS = 16


class _ShingleSets:
    """Sorted shingle hashes for a batch of texts, used to derive signatures of any length."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        sets = list(shingle_sets(texts, shingle_words))
        sizes = np.array([len(hashes) for hashes in sets], dtype=np.int64)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        self.owners = offsets_to_segment_ids(sizes_to_offsets(sizes))
        self.partitions = np.frexp(sizes)[1][self.owners]
        # A hash is the minimum of its bin if its bin index bits differ from the previous hash's,
        # i.e. if their XOR is at least the bin width.
        self.leads = self.hashes ^ np.roll(self.hashes, 1)
        self.leads[run_start_mask(self.owners)] = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class _ItemPartition:
    """Sorted hashes of similarly sized items, with the parameters for matching documents."""

    hashes: np.ndarray
    leads: np.ndarray
    items: np.ndarray
    min_collisions: int
    bin_widths: np.ndarray

    def candidates(self, docs: _ShingleSets) -> dict[int, np.ndarray]:
        """Return the items with at least `min_collisions` MinHash collisions, keyed by document."""
        widths = self.bin_widths[docs.partitions]
        signature = np.flatnonzero(docs.leads >= widths)
        hits = signature[find_in_sorted(self.hashes, docs.hashes[signature]) >= 0]
        items_by_doc = {}
        for first, count in zip(
            *run_starts_and_sizes(run_start_mask(docs.owners[hits])), strict=True
        ):
            if count >= self.min_collisions:
                values = docs.hashes[hits[first : first + count]]
                starts = np.searchsorted(self.hashes, values)
                entries = concat_ranges(
                    starts, np.searchsorted(self.hashes, values, "right") - starts
                )
                colliding = entries[self.leads[entries] >= widths[hits[first]]]
                items, collisions = np.unique(self.items[colliding], return_counts=True)
                items_by_doc[docs.owners[hits[first]]] = items[
                    collisions >= self.min_collisions
                ]
        return items_by_doc


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the pairs in which a document has at least `min_containment` of an item's shingles.

    `items` must have `item_id` and `text` columns. Returns `doc_id, item_id, shared_shingles,
    item_shingles, containment`, with one row per pair even if the input has duplicate rows. The
    false negative rate is at most `miss_rate` for pairs at the threshold, and lower above it.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle, so it only matches a text with exactly those words.
    Null or blank texts and documents without an id match nothing.

    Items are broadcast in blocks of `block_bytes` of text. Each block requires one scan of the
    corpus, which is never shuffled.
    """
    threshold = Threshold.of(min_containment)
    texts = items.select("item_id", "text").filter("text != ''").distinct()
    item_bytes = octet_length("text").cast("long") + 16
    with_offsets = store(
        add_prefix_sums(texts, ["item_id", "text"], {"item": item_bytes}), "items"
    )
    max_offset = with_offsets.agg(F.max("item")).first()[0] or 0
    matches = []
    for start in range(0, max_offset + 1, block_bytes):
        block = with_offsets.filter(col("item").between(start, start + block_bytes - 1))
        index = _build_index(
            block.select("item", "text").toArrow(), threshold, shingle_words, miss_rate
        )
        candidates = _find_candidates(select_docs_with_id(docs), index, shingle_words)
        matches.append(
            store(
                _verify_candidates(candidates, block, threshold, shingle_words),
                "matches",
            )
        )
    return union_all(matches).distinct()


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents that contain any item. `options` are passed to `find_contamination`."""
    contaminated_ids = (
        find_contamination(docs, items, **options).select("doc_id").distinct()
    )
    return annotate(docs, store(contaminated_ids, "contaminated"), "left_anti")


def signature_bits(
    shared: int, union: int, min_collisions: int, miss_rate: float
) -> int:
    """Return the smallest b for which 2^b bins meet `miss_rate` for sets with this overlap."""

    def miss_probability(bits: int) -> float:
        load_factor = union / 2**bits
        hit_prob = -math.expm1(-load_factor) / load_factor
        return sum(
            math.comb(shared, hits) * hit_prob**hits * (1 - hit_prob) ** (shared - hits)
            for hits in range(min_collisions)
        )

    return next(
        (bits for bits in range(1, 64) if miss_probability(bits) <= miss_rate), 64
    )


def _build_index(
    block: pa.Table, threshold: Threshold, shingle_words: int, miss_rate: float
) -> list[_ItemPartition]:
    if not block.num_rows:
        return []
    sets = _ShingleSets(block["text"].combine_chunks(), shingle_words)
    items = block["item"].to_numpy()[sets.owners]
    index = []
    for partition in np.unique(sets.partitions).tolist():
        min_shared = threshold.least_of(2 ** (partition - 1))
        min_collisions = min(min_shared // 4 + 1, _MAX_COLLISIONS)
        union_sizes = (
            2**doc_partition + 2**partition for doc_partition in range(_NUM_PARTITIONS)
        )
        bits = [
            signature_bits(min_shared, size, min_collisions, miss_rate)
            for size in union_sizes
        ]
        bin_widths = np.array([2 ** (64 - n_bits) for n_bits in bits], dtype=np.uint64)
        positions = np.flatnonzero(sets.partitions == partition)
        positions = positions[np.argsort(sets.hashes[positions])]
        entries = sets.hashes[positions], sets.leads[positions], items[positions]
        index.append(_ItemPartition(*entries, min_collisions, bin_widths))
    return index


def _find_candidates(
    docs: DataFrame, index: list[_ItemPartition], shingle_words: int
) -> DataFrame:
    def search_index(texts: pa.Array) -> Columns:
        sets = _ShingleSets(texts, shingle_words)
        items_by_doc = [np.empty(0, np.int64)] * len(texts)
        for partition in index:
            for row, items in partition.candidates(sets).items():
                items_by_doc[row] = np.concatenate([items_by_doc[row], items])
        return {"items": to_list_array(items_by_doc, np.int64)}

    return with_struct_fields(
        docs, apply_text_udf(search_index, "items array<long>")
    ).filter("size(items) > 0")


def _verify_candidates(
    candidates: DataFrame, block: DataFrame, threshold: Threshold, shingle_words: int
) -> DataFrame:
    text_shingles = shingles(col("text"), shingle_words)
    doc_shingles = candidates.select("doc_id", "items", text_shingles.alias("held"))
    # A block's size in bytes is bounded, so it is safe to broadcast.
    joined = doc_shingles.withColumn("item", explode("items")).join(
        broadcast(block), "item"
    )
    pairs = joined.withColumn("wanted", text_shingles)
    shared = col("shared_shingles")
    size = col("item_shingles")
    overlaps = pairs.select(
        "doc_id",
        "item_id",
        F.size(array_intersect("held", "wanted")).cast("long").alias("shared_shingles"),
        F.size("wanted").cast("long").alias("item_shingles"),
    )
    return overlaps.filter(threshold.is_met(shared, size)).withColumn(
        "containment", shared / size
    )
