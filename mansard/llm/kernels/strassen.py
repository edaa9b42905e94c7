"""Exact integer matrix multiplication using Strassen's algorithm."""

from __future__ import annotations

import numpy as np

# At or below this dimension, the 18 additions cost more than the one multiplication they save.
LEAF_SIZE = 32


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, using seven quadrant products instead of eight.

    Odd dimensions are zero-padded. Integer overflow wraps around, so the result is exact whenever it fits in
    64 bits, even if intermediate sums overflow.
    """
    (n_rows, inner_dim), n_columns = left.shape, right.shape[1]
    if min(n_rows, inner_dim, n_columns) <= leaf_side:
        return left @ np.asfortranarray(right)

    a11, a12, a21, a22 = _split_quadrants(_pad_to_even(left))
    b11, b12, b21, b22 = _split_quadrants(_pad_to_even(right))
    m1 = multiply(a11 + a22, b11 + b22, leaf_side)
    m2 = multiply(a21 + a22, b11, leaf_side)
    m3 = multiply(a11, b12 - b22, leaf_side)
    m4 = multiply(a22, b21 - b11, leaf_side)
    m5 = multiply(a11 + a12, b22, leaf_side)
    m6 = multiply(a21 - a11, b11 + b12, leaf_side)
    m7 = multiply(a12 - a22, b21 + b22, leaf_side)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :n_rows, :n_columns
    ]


def _pad_to_even(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
