"""Score a block of anchors against a block of candidates in tiles, keeping the top-k results in heaps."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.arrays import flattened, lengths_to_offsets, concat_ranges
from mansard.llm.kernels.heaps import NO_SCORE, TopKHeaps
from mansard.llm.kernels.strassen import multiply

POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
NEGATIVES_SCHEMA = f"{POSITIVES_SCHEMA}, negative_id long, negative_score long"

# Sized so that a tile's scores and intermediate products fit in the CPU cache.
_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024


class VectorBlock:
    """Rows sorted by id, with their vectors stacked into a matrix zero-padded to ``width`` columns."""

    def __init__(self, rows: pa.Table, width: int):
        self.rows = rows.sort_by("vec_id")
        self.ids, self.labels = (
            self.rows[name].to_numpy() for name in ("vec_id", "label")
        )
        values, offsets = flattened(self.rows["vector"])
        self.matrix = np.zeros((len(rows), width), np.int64)
        self.matrix[np.arange(width) < np.diff(offsets)[:, None]] = values


def best_positives(
    anchors: VectorBlock, candidates: VectorBlock, size: int
) -> pa.Table:
    """Return each anchor's top ``size`` same-label candidates, excluding itself. Only same-label pairs are scored."""
    heaps = TopKHeaps(len(anchors.ids), size)
    for label in np.intersect1d(anchors.labels, candidates.labels):
        label_indices = np.flatnonzero(anchors.labels == label), np.flatnonzero(
            candidates.labels == label
        )
        for rows, columns, scores in _tiles(anchors, candidates, *label_indices):
            candidate_ids = candidates.ids[columns]
            heaps.offer(
                rows,
                np.where(anchors.ids[rows, None] != candidate_ids, scores, NO_SCORE),
                candidate_ids,
            )
    heap_ids, candidate_ids, scores = heaps.entries()
    return pa.table(
        {
            "anchor_id": anchors.ids[heap_ids],
            "positive_id": candidate_ids,
            "positive_score": scores,
        }
    )


def best_negatives(
    anchors: VectorBlock, candidates: VectorBlock, size: int
) -> pa.Table:
    """Return the top ``size`` candidates with a different label for each score range in an anchor's ``windows``."""
    windows = pa.Table.from_struct_array(
        pc.list_flatten(anchors.rows["windows"].combine_chunks())
    )
    min_scores, max_scores = (
        windows[name].to_numpy()[:, None] for name in ("lowest", "highest")
    )
    n_windows = pc.list_value_length(anchors.rows["windows"]).to_numpy()
    window_offsets = lengths_to_offsets(n_windows)
    heaps = TopKHeaps(len(windows), size)

    for rows, columns, scores in _tiles(
        anchors, candidates, np.arange(len(n_windows)), np.arange(len(candidates.ids))
    ):
        negative_scores = np.where(
            anchors.labels[rows, None] != candidates.labels[columns], scores, NO_SCORE
        )
        window_ids = concat_ranges(window_offsets[rows], n_windows[rows])
        window_scores = np.repeat(negative_scores, n_windows[rows], axis=0)
        np.putmask(
            window_scores,
            (window_scores < min_scores[window_ids])
            | (window_scores > max_scores[window_ids]),
            NO_SCORE,
        )
        heaps.offer(window_ids, window_scores, candidates.ids[columns])

    heap_ids, candidate_ids, scores = heaps.entries()
    positives = {
        name: windows[name].take(heap_ids) for name in ("positive_id", "positive_score")
    }
    anchor_ids = np.repeat(anchors.ids, n_windows)[heap_ids]
    return pa.table(
        {
            "anchor_id": anchor_ids,
            **positives,
            "negative_id": candidate_ids,
            "negative_score": scores,
        }
    )


def _tiles(
    anchors: VectorBlock, candidates: VectorBlock, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor indices, candidate indices and inner products of each tile of ``rows`` by ``columns``."""
    for row_start, col_start in product(
        range(0, len(rows), _TILE_ANCHORS), range(0, len(columns), _TILE_CANDIDATES)
    ):
        tile_rows = rows[row_start : row_start + _TILE_ANCHORS]
        tile_columns = columns[col_start : col_start + _TILE_CANDIDATES]
        yield tile_rows, tile_columns, multiply(
            anchors.matrix[tile_rows], candidates.matrix[tile_columns].T
        )
