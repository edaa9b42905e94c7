"""Represent a batch of texts as one array of code points, for feature extraction in the classifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets

LINE_BREAK = ord("\n")
SENTENCE_TERMINATORS = ".!?…。！？"


class CodePointBatch:
    """The code points of non-null texts. A newline is appended to each, so no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        decoded = [
            raw.decode(errors="replace") + "\n"
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.n_texts = len(decoded)
        self.bounds = lengths_to_offsets([len(text) for text in decoded])
        self.codes = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int | bool], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table.take(self.codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.bounds))
        )


def folded_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64, copy=False) * self._powers[:-1], out=self._sums[1:]
        )
        self._rescale = np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span. Identical spans get the same hash regardless of their position or sequence."""
        return mix(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._rescale
        )
