"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from mansard.llm.kernels.arrays import lengths_to_offsets, find_runs

GRAM_BYTES = 8


def byte_gram_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of concatenated strings by their first ``depth`` bytes, dropping shorter suffixes.

    Returns the suffix array and each suffix's bucket pointer. Two suffixes have the same pointer if and only if
    their first ``depth`` bytes are equal. No hashing is involved.
    """
    suffix_lengths = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(data)
    )
    pointers = np.zeros(len(data), np.int64)

    def split_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sort_kind: str
    ) -> np.ndarray:
        """Sort suffixes by key and set each pointer to the start of the suffix's new bucket."""
        order = np.argsort(keys, kind=sort_kind)
        suffixes = suffixes[order]
        pointers[suffixes] = np.repeat(*find_runs(keys[order]))
        return suffixes

    def refine_buckets(suffixes: np.ndarray, sorted_depth: int) -> np.ndarray:
        """Sort each bucket by the pointers at a later offset. The updated pointers are the next call's sort keys."""
        if sorted_depth == depth:
            return suffixes
        offset = min(sorted_depth, depth - sorted_depth)
        suffixes = suffixes[suffix_lengths[suffixes] >= sorted_depth + offset]
        # The buckets are already in order, which a merge sort exploits.
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        return refine_buckets(
            split_buckets(suffixes, keys, "stable"), sorted_depth + offset
        )

    starts = np.flatnonzero(suffix_lengths >= GRAM_BYTES)
    suffixes = refine_buckets(
        split_buckets(starts, byte_gram_view(data)[starts].byteswap(), "quicksort"),
        GRAM_BYTES,
    )
    return suffixes, pointers[suffixes]
