"""Per-partition partial sums of the Gram matrices used for least-squares fitting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_QUANTIZATION_SCALE = 2**10


def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``total`` of each ``cell`` in the flattened per-fold Gram matrices.

    Each input row is a fold number followed by the terms. Terms are quantised to multiples of 2^-10 so that their
    products sum without rounding error.
    """
    gram_by_fold = defaultdict(float)
    for batch in batches:
        folds, *terms = (column.to_numpy() for column in batch.columns)
        quantised = (
            np.rint(np.column_stack(terms) * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
        )
        for fold in np.unique(folds):
            fold_rows = quantised[folds == fold]
            gram_by_fold[fold] += np.einsum("ri,rj->ij", fold_rows, fold_rows)
    for fold, gram in gram_by_fold.items():
        yield pa.record_batch(
            {"cell": fold * gram.size + np.arange(gram.size), "total": gram.ravel()}
        )
