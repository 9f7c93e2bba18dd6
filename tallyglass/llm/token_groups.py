"""One step of the Jaccard join: compare the documents of one group with those of another."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyglass.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find_in_sorted,
    offsets_to_segment_ids,
)
from tallyglass.llm.similarity import Threshold

# Field names for the rows of the array returned by `link_groups`.
LINK_COLUMNS = ["doc_id", "root", "n_links"]

_TOKENS_PER_MATMUL = 4096


@dataclass(frozen=True)
class Group:
    """Concatenated token sets and their sorted union. Each set represents `copies` documents."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    union: np.ndarray

    @classmethod
    def from_arrow(cls, struct: pa.StructScalar) -> "Group":
        ids, copies, tokens = struct["members"].values.flatten()
        sizes = tokens.value_lengths().cast(pa.int64())
        arrays = ids, copies, sizes, tokens.flatten(), struct["union"].values
        return cls(*(array.to_numpy() for array in arrays))

    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(sizes_to_offsets(self.sizes))


def link_groups(queries: Group, targets: Group, threshold: Threshold) -> np.ndarray:
    """Return a column of `LINK_COLUMNS` values per member of either group with a match in the other.

    `root` is the smallest id reachable through these links. The two groups may be the same object.
    """
    query_indexes = queries.owners()
    in_union = find_in_sorted(targets.union, queries.tokens) >= 0
    max_overlap = np.bincount(query_indexes[in_union], minlength=len(queries.ids))
    is_candidate = threshold.is_met(
        max_overlap, np.maximum(queries.sizes, targets.sizes.min())
    )
    if not is_candidate.any():
        return np.empty((len(LINK_COLUMNS), 0), dtype=np.int64)

    overlaps = _count_overlaps(
        queries,
        targets,
        distinct(queries.tokens[in_union & is_candidate[query_indexes]]),
    )
    union_sizes = queries.sizes[:, None] + targets.sizes - overlaps
    adjacency = threshold.is_met(overlaps, union_sizes) & is_candidate[:, None]
    query_roots, target_roots = _find_component_roots(
        adjacency, queries.ids, targets.ids
    )
    adjacency &= queries.ids[:, None] != targets.ids
    links = np.stack([queries.ids, query_roots, adjacency @ targets.copies])
    if targets is not queries:
        links = np.hstack(
            [links, np.stack([targets.ids, target_roots, queries.copies @ adjacency])]
        )
    return links[:, links[-1] > 0]


def _count_overlaps(queries: Group, targets: Group, tokens: np.ndarray) -> np.ndarray:
    """Count the sorted `tokens` shared by each query-target pair, using matrix multiplication."""
    overlaps = np.zeros((len(queries.ids), len(targets.ids)), dtype=np.int64)
    sparse_matrices = [
        (len(group.ids), group.owners(), find_in_sorted(tokens, group.tokens))
        for group in (queries, targets)
    ]
    for start in range(0, len(tokens), _TOKENS_PER_MATMUL):
        end = min(start + _TOKENS_PER_MATMUL, len(tokens))
        matrices = []
        for num_rows, rows, columns in sparse_matrices:
            in_range = (start <= columns) & (columns < end)
            matrices.append(np.zeros((num_rows, end - start), dtype=np.float32))
            matrices[-1][rows[in_range], columns[in_range] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Label each row and column of `adjacency` with the smallest id in its connected component."""
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], col_labels).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, row_labels[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels
