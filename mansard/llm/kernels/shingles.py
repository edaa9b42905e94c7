"""Word shingling, MinHash sketches, and near-duplicate verification within a bounded group of documents."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mansard.llm.kernels.arrays import (
    CHUNK_BYTES,
    to_list_array,
    to_struct_array,
    distinct,
    mix,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_chunk_slices,
)

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, buckets array<long>, signature binary"
)
EDGES_SCHEMA = "left long, right long"


@dataclass(frozen=True)
class MinHasher:
    """MinHash LSH with ``bands * rows`` hashes, of which ``least_agreement`` must match before sets are compared."""

    shingle_words: int
    threshold: Fraction
    bands: int
    rows: int
    least_agreement: int
    seed: int

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        shingle_sets = self._sets(texts)
        return to_list_array(
            lengths_to_offsets([len(s) for s in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, 128-bit digest, LSH bucket per band and signature (one byte per MinHash)."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(s) for s in shingle_sets])
        minhashes = np.zeros((len(shingle_sets), self.bands * self.rows), np.uint64)
        minhashes[sizes > 0] = self._minima(
            np.concatenate(shingle_sets) >> 32,
            lengths_to_offsets(sizes[sizes > 0])[:-1],
        )

        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix(buckets + minhashes[:, row :: self.rows])
        return to_struct_array(
            n_shingles=sizes,
            set_digest=pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets]
            ),
            buckets=to_list_array(
                np.arange(len(shingle_sets) + 1) * self.bands,
                buckets.ravel().view(np.int64),
            ),
            signature=pa.array(
                [signature.tobytes() for signature in mix(minhashes).astype(np.uint8)]
            ),
        )

    def link(self, group: pa.Table) -> pa.Table:
        """Return verified edges that form a spanning forest of a group's near-duplicates; at most ``len(group) - 1``.

        Documents that already share a ``component``, or are merged into one along the way, are not compared.
        """
        components = group["component"].to_numpy().copy()
        signatures = np.frombuffer(
            b"".join(group["signature"].to_pylist()), np.uint8
        ).reshape(len(group), -1)
        shingle_sets: list[np.ndarray] = []
        edges: list[tuple[int, int]] = []
        for i in range(1, len(group)):
            candidates = np.flatnonzero(components[:i] != components[i])
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self.least_agreement
            ]
            if not len(candidates):
                continue
            shingle_sets = shingle_sets or self._numbered_sets(
                group["text"].combine_chunks()
            )
            for matched_component in sorted(
                set(
                    components[
                        candidates[
                            self._confirm(
                                shingle_sets[i], [shingle_sets[j] for j in candidates]
                            )
                        ]
                    ]
                )
            ):
                edges.append((components[i], matched_component))
                components[components == components[i]] = matched_component
        if group.nbytes > CHUNK_BYTES:
            shingle_sets.clear()
            release_memory()
        left, right = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"left": left, "right": right})

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words has one shingle; a text with no words has none.
        """
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = pc.list_flatten(token_lists).cast(pa.large_binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        word_hashes = word_hashes[encoded.indices.to_numpy()[is_word]]

        n_words = np.bincount(
            pc.list_parent_indices(token_lists).to_numpy()[is_word],
            minlength=len(texts),
        )
        lengths = np.minimum(n_words, self.shingle_words)
        n_shingles = np.where(n_words > 0, n_words - lengths + 1, 0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        lengths = np.repeat(lengths, n_shingles)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = np.where(
                offset < lengths,
                mix(shingles + word_hashes.take(starts + offset, mode="clip")),
                shingles,
            )
        return [
            distinct(shingles[start:end])[0]
            for start, end in pairwise(lengths_to_offsets(n_shingles))
        ]

    def _minima(self, keys: np.ndarray, set_starts: np.ndarray) -> np.ndarray:
        """Compute each set's MinHashes with ``a * key + b`` mod 2**64, a strongly universal family on 32-bit keys."""
        coefficients = np.random.PCG64(self.seed).random_raw(
            (self.bands * self.rows, 2)
        )
        minhashes = np.empty((len(set_starts), len(coefficients)), np.uint64)
        hashes = np.empty_like(keys)
        for column, (a, b) in enumerate(coefficients):
            np.add(np.multiply(keys, a, out=hashes), b, out=hashes)
            minhashes[:, column] = np.minimum.reduceat(hashes, set_starts)
        return minhashes

    def _numbered_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Dictionary-encode the shingle sets as ids starting at 0, so that membership tests are table lookups."""
        shingle_sets = [
            s for chunk in iter_chunk_slices(texts) for s in self._sets(texts[chunk])
        ]
        shingle_ids = pc.dictionary_encode(
            np.concatenate(shingle_sets)
        ).indices.to_numpy()
        return np.split(
            shingle_ids, lengths_to_offsets([len(s) for s in shingle_sets])[1:-1]
        )

    def _confirm(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidate sets that meet the Jaccard similarity threshold, using integer arithmetic."""
        sizes = np.array([len(s) for s in candidate_sets])
        is_shared = np.isin(np.concatenate(candidate_sets), query_set, kind="table")
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            n_shared * self.threshold.denominator
            >= (len(query_set) + sizes - n_shared) * self.threshold.numerator
        )
