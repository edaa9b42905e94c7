"""Split a block of documents into segments so that identical byte windows can be shuffled to the same task.

A window's anchor is its minimiser: the n-gram with the smallest hash. Identical windows have identical anchors,
and adjacent windows usually share one. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mansard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from mansard.llm.kernels.bucket_refinement import GRAM_BYTES, byte_gram_view

_WINDOW_BATCH_SIZE = 2**15
_NO_ANCHOR = np.uint64(2**64 - 1)


class Segments(NamedTuple):
    """The start offset, window count and shuffle key of each segment."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray) -> Segments:
        """Select segments by index array or boolean mask."""
        return Segments(*(field[indexer] for field in self))

    def windows(self) -> np.ndarray:
        """Return the start offset of every window, in segment order."""
        return concat_ranges(self.starts, self.counts)


class DuplicateSegments(NamedTuple):
    """Segments that skip the shuffle because an identical segment at ``sources`` is sent instead."""

    segments: Segments
    sources: np.ndarray


class DocumentBlock:
    """Whole documents in one byte array, with sliding windows of ``width`` bytes that never span two documents."""

    def __init__(
        self, data: np.ndarray, doc_lengths: np.ndarray, orders: np.ndarray, width: int
    ):
        self.data = data
        self.bounds = lengths_to_offsets(doc_lengths)
        self.orders = orders
        self.width = width
        self._grams = byte_gram_view(data)
        self._anchor_bytes = max(width // (2 * GRAM_BYTES), 1) * GRAM_BYTES

    def order_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of the document that contains each position."""
        return self.orders[np.searchsorted(self.bounds, positions, side="right") - 1]

    def segments(self) -> Segments:
        """Group all windows into segments, keyed by the hash of their anchor."""
        crosses_boundary = np.zeros(len(self.data), bool)
        tail_lengths = np.minimum(np.diff(self.bounds), self.width - 1)
        crosses_boundary[
            concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)
        ] = True

        n_windows = len(self.data) - self.width + 1
        parts = [
            Segments(
                np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
            )
        ]
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
            anchors = self._anchor_offsets(batch_start, batch_end)
            anchors[crosses_boundary[batch_start:batch_end]] = _NO_ANCHOR
            starts, counts = find_runs(anchors)
            is_valid = anchors[starts] != _NO_ANCHOR
            keys = self._hashes(
                batch_start + anchors[starts[is_valid]].astype(np.int64),
                self._anchor_bytes,
            )
            parts.append(
                Segments(batch_start + starts[is_valid], counts[is_valid], keys)
            )
        return concat_segments(*parts)

    def single_windows(self, segments: Segments) -> Segments:
        """Explode segments into one segment per window, keyed by the hash of the whole window."""
        starts = segments.windows()
        return Segments(
            starts, np.ones(len(starts), np.int64), self._hashes(starts, self.width)
        )

    def fold(self, segments: Segments) -> tuple[Segments, DuplicateSegments]:
        """Deduplicate segments, keeping the one in the earliest document.

        Hashes are only used for sorting; duplicates are confirmed by comparing bytes.
        """
        last_starts = segments.starts + segments.counts - 1
        hashes = self._hashes(
            segments.starts, self.width
        ) * GOLDEN_RATIO_64 + self._hashes(last_starts, self.width)
        segments = segments.take(np.lexsort((self.order_at(segments.starts), hashes)))

        is_duplicate = np.zeros(len(hashes), bool)
        is_duplicate[1:] = segments.counts[1:] == segments.counts[:-1]
        for window_starts in (segments.starts, segments.starts + segments.counts - 1):
            for offset in _gram_offsets(self.width):
                grams = self._grams[window_starts + offset]
                is_duplicate[1:] &= grams[1:] == grams[:-1]
        unique = segments.take(~is_duplicate)
        return unique, DuplicateSegments(
            segments.take(is_duplicate),
            unique.starts[np.cumsum(~is_duplicate)[is_duplicate] - 1],
        )

    def unfold(self, is_repeated: np.ndarray, duplicates: DuplicateSegments) -> None:
        """Propagate the ``is_repeated`` flags to duplicate segments, in place.

        A duplicate's window is repeated if its source window is repeated or belongs to an earlier document.
        """
        segments, sources = duplicates
        is_after_source = np.repeat(
            self.order_at(segments.starts) > self.order_at(sources), segments.counts
        )
        is_repeated[segments.windows()] = (
            is_after_source | is_repeated[concat_ranges(sources, segments.counts)]
        )

    def _anchor_offsets(self, start: int, end: int) -> np.ndarray:
        """Return the anchor offset of each window in ``[start, end)``, relative to ``start``.

        Ties are broken in favour of the leftmost n-gram.
        """
        n_candidates = self.width - self._anchor_bytes + 1
        n_grams = end - start + n_candidates - 1
        hashes = np.zeros(n_grams, np.uint64)
        for step in _gram_offsets(self._anchor_bytes):
            hashes += self._grams[start + step : start + step + n_grams]
            hashes *= GOLDEN_RATIO_64
        offset_mask = np.uint64(
            2 ** (_WINDOW_BATCH_SIZE + n_candidates).bit_length() - 1
        )
        hashes = hashes & ~offset_mask | np.arange(n_grams, dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes & offset_mask

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _gram_offsets(length):
            hashes = mix(hashes + self._grams[starts + offset])
        return hashes


def concat_segments(*parts: Segments) -> Segments:
    """Concatenate several ``Segments`` field by field."""
    return Segments(*map(np.concatenate, zip(*parts, strict=True)))


def _gram_offsets(length: int) -> list[int]:
    """Return the offsets of the n-grams that together cover ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]
