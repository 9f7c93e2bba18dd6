"""Segment a character stream into subword pieces with an online Viterbi search.

Each character boundary gets a backpointer: the last piece of the best segmentation ending there.
A boundary can only be extended if the characters after it are a prefix of some piece, so active
boundaries lie within the maximum piece length of the end. Once their backpointer paths converge,
everything before that point is final, and is emitted and dropped from the buffer.
"""

import functools
import itertools
from collections.abc import Mapping

_PAIR_CACHE_SIZE = 1 << 17

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0


class UnigramScorer:
    """Score a segmentation as the sum of its pieces' log-probabilities."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.beginnings = {
            piece[:size] for piece in scores for size in range(len(piece))
        }
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def step(self, previous: str, piece: str) -> float | None:
        """Return the score of `piece` after `previous`, or None if the transition is invalid."""
        return self.scores.get(piece, self._unknown)


class MergeScorer(UnigramScorer):
    """Scorer for byte-pair encoding (BPE) models, whose scores only define the merge order.

    BPE yields the unique segmentation in which every adjacent pair is unchanged when re-encoded in
    isolation (Berglund and van der Merwe, 2023), so a transition either scores 0 or is invalid.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._merged = functools.lru_cache(_PAIR_CACHE_SIZE)(self._merge)

    def step(self, previous: str, piece: str) -> float | None:
        sizes = (len(previous), len(piece)) if previous else (len(piece),)
        return 0.0 if self._merged(previous + piece) == sizes else None

    def _merge(self, text: str) -> tuple[int, ...]:
        parts, scores = list(text), self.scores
        while True:
            candidates = enumerate(
                left + right for left, right in itertools.pairwise(parts)
            )
            merges = [
                (-scores[piece], idx, piece)
                for idx, piece in candidates
                if piece in scores
            ]
            if not merges:
                return tuple(map(len, parts))
            _, idx, piece = min(merges)
            parts[idx : idx + 2] = [piece]


class Lattice:
    """Viterbi lattice over the uncommitted characters buffered in `pending`."""

    __slots__ = ("_scorer", "pending", "_last_pieces", "_totals")

    def __init__(self, scorer: UnigramScorer):
        self._scorer = scorer
        self.pending = ""
        self._last_pieces = [""]
        self._totals = [0.0]

    def copy(self) -> "Lattice":
        clone = Lattice(self._scorer)
        clone.pending = self.pending
        clone._last_pieces, clone._totals = self._last_pieces[:], self._totals[:]
        return clone

    def feed(self, text: str) -> list[str]:
        """Append `text` and return the pieces that further input can no longer change."""
        self.pending += text
        end = len(self.pending)
        for boundary in range(len(self._totals), end + 1):
            self._extend(boundary)
        window = range(max(end - self._scorer.longest, 0), end + 1)
        frontier = {
            start for start in window if self.pending[start:] in self._scorer.beginnings
        }
        while len(frontier) > 1:
            frontier.remove(rightmost := max(frontier))
            frontier.add(rightmost - len(self._last_pieces[rightmost]))
        return self._commit(frontier.pop())

    def finish(self) -> list[str]:
        """Flush the remaining pieces at the end of the input."""
        return self._commit(len(self.pending))

    def _extend(self, end: int) -> None:
        """Extend the lattice to `end`. Any single character may be a piece; ties go to the longest."""
        best_score, best_piece = float("-inf"), ""
        for start in range(max(end - self._scorer.longest, 0), end):
            piece = self.pending[start:end]
            if piece in self._scorer.scores or start == end - 1:
                step_score = self._scorer.step(self._last_pieces[start], piece)
                if (
                    step_score is not None
                    and self._totals[start] + step_score > best_score
                ):
                    best_score = self._totals[start] + step_score
                    best_piece = piece
        self._totals.append(best_score)
        self._last_pieces.append(best_piece)

    def _commit(self, boundary: int) -> list[str]:
        pieces, position = [], boundary
        while position:
            pieces.append(self._last_pieces[position])
            position -= len(pieces[-1])
        self.pending = self.pending[boundary:]
        del self._last_pieces[:boundary], self._totals[:boundary]
        return pieces[::-1]
