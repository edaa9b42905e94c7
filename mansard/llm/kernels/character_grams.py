"""TF-IDF vectors of hashed character n-grams, and a linear language identification model built on them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    iter_chunk_slices,
)
from mansard.llm.kernels.characters import CodePointBatch, folded_letter

VECTOR_SCHEMA = "features array<int>, values array<float>"
DOC_FREQUENCY_SCHEMA = "feature long, n_documents long"
PREDICTION_SCHEMA = "lang string, score double"
UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 3
# A feature id and a text's index in its chunk pack into a 32-bit key, which sorts three times as fast as a 64-bit one.
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(
    code_points: CodePointBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning the distinct feature ids, their counts and the per-text offsets.

    Letters are lowercased, and each run of other characters collapses to a single word boundary.
    """
    letters = code_points.map(folded_letter, np.uint32)
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    key_prefixes = np.arange(code_points.n_texts + 1, dtype=np.uint32) << FEATURE_BITS
    letters = letters[keep_mask] + 1
    text_keys = np.repeat(key_prefixes[:-1], np.diff(code_points.bounds))[keep_mask]

    keys = []
    hashes = np.zeros(len(letters), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        n_grams = max(len(letters) - offset, 0)
        hashes = (
            hashes[:n_grams] ^ hashes[:n_grams] >> 15 ^ letters[offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[offset:] | hashes >> 32 - FEATURE_BITS)[
                text_keys[offset:] == text_keys[:n_grams]
            ]
        )
    keys, counts = distinct(np.concatenate(keys))
    return (
        (keys & N_FEATURES - 1).astype(np.int64),
        counts,
        np.searchsorted(keys, key_prefixes),
    )


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in a partition. Sentinel feature ``N_FEATURES`` counts all texts."""
    doc_counts = np.zeros(N_FEATURES + 1, np.int64)
    for batch in batches:
        doc_counts[N_FEATURES] += batch.num_rows
        for chunk in iter_chunk_slices(batch["text"]):
            np.add.at(
                doc_counts, count_ngrams(CodePointBatch(batch["text"][chunk]))[0], 1
            )
    seen_features = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"feature": seen_features, "n_documents": doc_counts[seen_features]}
    )


def tf_idf(
    idf: np.ndarray, code_points: CodePointBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sublinear TF-IDF weights, L2-normalised per text, in the same layout as :func:`count_ngrams`."""
    features, counts, offsets = count_ngrams(code_points)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    for start, end in pairwise(offsets):
        values[start:end] /= np.linalg.norm(values[start:end])
    return features, values, offsets


def vectors(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the sparse TF-IDF vector of each text."""
    features, values, offsets = tf_idf(idf, CodePointBatch(texts))
    return to_struct_array(
        features=to_list_array(offsets, features.astype(np.int32)),
        values=to_list_array(offsets, values),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sparse multinomial logistic regression. ``rows`` maps each feature to a ``weights`` row; row 0 is all zeros."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit of each language for one sparse vector."""
        return values @ self.weights.take(self.rows[features], axis=0) + self.bias

    def guess(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language and calibrated probability. Texts without letters get ``und`` and 0."""
        code_points = CodePointBatch(texts)
        features, values, offsets = tf_idf(self.idf, code_points)
        logits = np.array(
            [
                self.logits(features[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
        )
        probabilities = softmax(logits / self.temperature)
        has_letter = np.logical_or.reduceat(
            code_points.map(str.isalpha, bool), code_points.bounds[:-1]
        )
        langs = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED_LANGUAGE,
        )
        scores = np.where(
            langs == UNDETERMINED_LANGUAGE, 0.0, probabilities.max(axis=1)
        )
        return to_struct_array(lang=pa.array(langs, pa.string()), score=scores)
