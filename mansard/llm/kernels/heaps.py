"""Vectorised top-k selection using many small heaps that are updated together."""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class TopKHeaps:
    """``count`` binary min-heaps of ``size`` entries, each with its lowest-ranked entry at the root.

    An entry is a score and a candidate id. Higher scores rank higher, and ties go to the smaller id.
    """

    def __init__(self, count: int, size: int):
        self._scores = np.full((count, size), NO_SCORE)
        self._ids = np.zeros((count, size), np.int64)

    def offer(self, heap_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Push candidates onto the given heaps. ``scores`` has one row per heap and should not be reused afterwards.

        ``ids`` must be in ascending order. ``NO_SCORE`` excludes a candidate from a heap. Each heap accepts
        candidates best first until one fails to outrank its root; once the heap is full of high scores, that is
        usually the first one.
        """
        while len(heap_ids):
            best_cols = scores.argmax(axis=1)
            best_scores = scores[np.arange(len(heap_ids)), best_cols]
            accepted = (best_scores != NO_SCORE) & _ranks_higher(
                best_scores, ids[best_cols], *self._at(heap_ids, 0)
            )
            heap_ids = heap_ids[accepted]
            scores = scores[accepted]
            best_cols = best_cols[accepted]
            self._replace_roots(heap_ids, best_scores[accepted], ids[best_cols])
            scores[np.arange(len(heap_ids)), best_cols] = NO_SCORE

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, candidate id and score of every entry."""
        heap_ids, slots = np.nonzero(self._scores != NO_SCORE)
        return heap_ids, self._ids[heap_ids, slots], self._scores[heap_ids, slots]

    def _at(
        self, heap_ids: np.ndarray, slots: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._scores[heap_ids, slots], self._ids[heap_ids, slots]

    def _replace_roots(
        self, heap_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Replace each root with a new entry and sift it down to restore the heap invariant."""
        slots, last_slot = np.zeros(len(heap_ids), np.int64), self._scores.shape[1] - 1
        while len(heap_ids):
            self._scores[heap_ids, slots], self._ids[heap_ids, slots] = scores, ids
            left = np.minimum(2 * slots + 1, last_slot)
            right = np.minimum(2 * slots + 2, last_slot)
            min_child = np.where(
                _ranks_higher(*self._at(heap_ids, left), *self._at(heap_ids, right)),
                right,
                left,
            )
            needs_swap = (2 * slots < last_slot) & _ranks_higher(
                scores, ids, *self._at(heap_ids, min_child)
            )
            heap_ids, scores, ids, slots, min_child = (
                arr[needs_swap] for arr in (heap_ids, scores, ids, slots, min_child)
            )
            self._scores[heap_ids, slots], self._ids[heap_ids, slots] = self._at(
                heap_ids, min_child
            )
            slots = min_child


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
