"""Subword tokenization that vectorises the streaming search in `viterbi` across many words.

The search state is determined by the pending characters, so each state transition is computed once
and cached. All words advance together, one character at a time, using array operations.
"""

from array import array
from collections.abc import Callable

import numpy as np

from tallyglass.llm.arrays import GOLDEN, sizes_to_offsets, concat_ranges
from tallyglass.llm.viterbi import Lattice, UnigramScorer

# A transition is keyed by its source state and either a code point or the end-of-word sentinel.
_CODE_POINT_BITS = 21
_END_SENTINEL = (1 << _CODE_POINT_BITS) - 1

_SHORT_WORD_LENGTH = 48
_WORD_BATCH_SIZE = 1 << 14
_SLOT_BITS = 21

# The cache is cleared once the combined number of transitions and token ids exceeds this limit.
_MAX_CACHE_SIZE = 1_200_000


class SubwordTokenizer:
    """Splits words into subword pieces and maps them to token ids with `pieces_to_ids`."""

    def __init__(
        self, scorer: UnigramScorer, pieces_to_ids: Callable[[list[str]], list[int]]
    ):
        self._scorer = scorer
        self._ids_of = pieces_to_ids
        self._forget()

    def cut(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words given as code points and offsets. Return token ids and word offsets."""
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for batch_start in range(0, len(offsets) - 1, _WORD_BATCH_SIZE):
            if len(self._targets) + len(self._ids) > _MAX_CACHE_SIZE:
                self._forget()
            batch = offsets[batch_start : batch_start + _WORD_BATCH_SIZE + 1]
            terminated = np.insert(
                codes[batch[0] : batch[-1]], batch[1:] - batch[0], _END_SENTINEL
            )
            starts = batch[:-1] - batch[0] + np.arange(len(batch) - 1)
            transitions = self._walk(terminated, starts, np.diff(batch))
            sizes = _take(self._id_counts, transitions)
            indexes = concat_ranges(
                _take(self._id_starts, transitions[sizes > 0]), sizes[sizes > 0]
            )
            ids.append(_take(self._ids, indexes))
            counts.append(np.add.reduceat(sizes, starts))
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

    def _walk(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the transition taken at each code point.

        Each long word is streamed separately and recorded as a single transition.
        """
        transitions = np.zeros(len(codes), dtype=np.int32)
        is_long = sizes > _SHORT_WORD_LENGTH
        for start, size in zip(starts[is_long], sizes[is_long], strict=True):
            word = codes[start : start + size].tobytes().decode("utf-32-le")
            transitions[start] = self._add_step(self._stream(word), 0)
        indexes = starts[~is_long]
        states = np.zeros(len(indexes), dtype=np.int64)
        while len(indexes):
            transitions[indexes] = taken = self._look_up(
                states << _CODE_POINT_BITS | codes[indexes]
            )
            is_active = codes[indexes] != _END_SENTINEL
            indexes = indexes[is_active] + 1
            states = _take(self._targets, taken[is_active])
        return transitions

    def _stream(self, text: str) -> list[str]:
        lattice = Lattice(self._scorer)
        pieces = []
        start = 0
        while start < len(text):
            # Compare paths less and less often until they converge, to keep the running time linear.
            end = start + max(self._scorer.longest, len(lattice.pending))
            pieces += lattice.feed(text[start:end])
            start = end
        return pieces + lattice.finish()

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by key, checking a direct-mapped cache of recent ones first."""
        slots = (keys.view(np.uint64) * GOLDEN >> (64 - _SLOT_BITS)).view(np.int64)
        transitions = self._slots[slots]
        misses = np.flatnonzero(_take(self._keys, transitions) != keys)
        transitions[misses] = [
            self._steps.get(key) or self._step(key) for key in keys[misses].tolist()
        ]
        self._slots[slots[misses]] = transitions[misses]
        return transitions

    def _step(self, key: int) -> int:
        lattice = self._lattices[key >> _CODE_POINT_BITS].copy()
        code = key & _END_SENTINEL
        pieces = lattice.finish() if code == _END_SENTINEL else lattice.feed(chr(code))
        if lattice.pending not in self._states:
            self._states[lattice.pending] = len(self._lattices)
            self._lattices.append(lattice)
        self._steps[key] = self._add_step(pieces, self._states[lattice.pending], key)
        return self._steps[key]

    def _add_step(self, pieces: list[str], target_state: int, key: int = -1) -> int:
        ids = self._ids_of(pieces)
        self._keys.append(key)
        self._targets.append(target_state)
        self._id_starts.append(len(self._ids))
        self._id_counts.append(len(ids))
        self._ids.extend(ids)
        return len(self._targets) - 1

    def _forget(self) -> None:
        """Reset the cache to state 0 (nothing pending) and transition 0 (emits no tokens)."""
        self._lattices, self._states = [Lattice(self._scorer)], {"": 0}
        self._steps: dict[int, int] = {}
        self._slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self._keys, self._targets = array("q"), array("q")
        self._id_starts, self._id_counts, self._ids = array("i"), array("i"), array("i")
        self._add_step([], 0)


def _take(values: array, indexes: np.ndarray) -> np.ndarray:
    return np.asarray(values)[indexes]
