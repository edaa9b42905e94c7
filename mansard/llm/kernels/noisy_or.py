"""Multiple-instance toxicity model: linear sentence scores are combined into a document score by noisy-OR."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    flattened,
    lengths_to_offsets,
    find_runs,
    find_true_spans,
)
from mansard.llm.kernels.characters import (
    LINE_BREAK,
    SENTENCE_TERMINATORS,
    CodePointBatch,
    SpanHasher,
    folded_letter,
)

FEATURE_BAG_SCHEMA = "n_sentences long, sentences array<int>, features array<int>"
TOXICITY_RESULT_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)
TOXICITY_THRESHOLD = 0.5

# Word prefixes of these lengths are also features, so that inflections and compounds are recognised.
_STEM_LENGTHS = (4, 5, 6, 7)
# Evidence level that many features reach by chance. A feature at this level has an L1 penalty of 1.
_EVIDENCE_NOISE_FLOOR = 3.0
# Keeps the bias finite when the classes are separable.
_BIAS_PENALTY = 0.1


class SentenceBatch:
    """The sentences in a batch of texts, with their hashed words and stems. Every sentence has at least one word."""

    def __init__(self, texts: pa.Array):
        code_points = CodePointBatch(texts)
        letters = code_points.map(folded_letter, np.uint64)
        word_starts, word_ends = find_true_spans(letters > 0)
        breaks = np.flatnonzero(
            code_points.map(SENTENCE_TERMINATORS.__contains__, bool)
            | (code_points.codes == LINE_BREAK)
        )
        next_breaks = np.searchsorted(breaks, word_starts)
        first_words, n_words = find_runs(next_breaks)

        self.starts = word_starts[first_words]
        terminators = breaks[next_breaks[first_words]]
        self.ends = terminators + (code_points.codes[terminators] != LINE_BREAK)
        self.owners = code_points.owners(self.starts)
        self.text_bounds = code_points.bounds
        self.bounds = np.searchsorted(self.starts, code_points.bounds)

        hasher = SpanHasher(letters)
        sentence_ids = np.repeat(np.arange(len(first_words)), n_words)
        self._features = [(sentence_ids, ~hasher(word_starts, word_ends))]
        for length in _STEM_LENGTHS:
            long_words = np.flatnonzero(word_ends - word_starts >= length)
            self._features.append(
                (
                    sentence_ids[long_words],
                    hasher(word_starts[long_words], word_starts[long_words] + length),
                )
            )

    def vocabularies(self) -> list[np.ndarray]:
        """Return the distinct feature hashes of each text."""
        hashes_by_type = [
            np.split(hashes, np.searchsorted(sentence_ids, self.bounds[1:-1]))
            for sentence_ids, hashes in self._features
        ]
        return [
            distinct(np.concatenate(text_hashes))[0].view(np.int64)
            for text_hashes in zip(*hashes_by_type, strict=True)
        ]

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs where ``features`` occur, sorted by sentence."""
        sentence_ids, hashes = map(np.concatenate, zip(*self._features, strict=True))
        feature_ids = (
            pc.index_in(hashes.view(np.int64), pa.array(features, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        pairs, _ = distinct(
            sentence_ids[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def vocabularies(texts: pa.Array) -> pa.Array:
    """Return the distinct feature hashes of each text as an Arrow list array."""
    feature_sets = SentenceBatch(texts).vocabularies()
    return to_list_array(
        lengths_to_offsets([len(hashes) for hashes in feature_sets]),
        np.concatenate(feature_sets),
    )


def bags(features: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode each text as its sentence count and the occurrences of ``features`` in each sentence."""
    sentences = SentenceBatch(texts)
    sentence_ids, feature_ids = sentences.occurrences(features)
    offsets = np.searchsorted(sentence_ids, sentences.bounds)
    return to_struct_array(
        n_sentences=np.diff(sentences.bounds),
        sentences=to_list_array(
            offsets,
            (sentence_ids - sentences.bounds[sentences.owners[sentence_ids]]).astype(
                np.int32
            ),
        ),
        features=to_list_array(offsets, feature_ids.astype(np.int32)),
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Noisy-OR classifier in which a document is toxic if any of its sentences is.

    A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and toxic sentences. A toxic text always reports its highest-scoring sentence."""
        sentences = SentenceBatch(texts)
        sentence_ids, feature_ids = sentences.occurrences(self.features)
        hazards = np.logaddexp(
            0,
            self.bias
            + np.bincount(
                sentence_ids, self.weights[feature_ids], len(sentences.starts)
            ),
        )
        text_scores = -np.expm1(
            -np.bincount(sentences.owners, hazards, len(texts)).astype(float)
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.owners, sentence_scores)
        thresholds = np.where(
            text_scores >= TOXICITY_THRESHOLD,
            np.minimum(max_scores, TOXICITY_THRESHOLD),
            np.inf,
        )
        flagged = np.flatnonzero(sentence_scores >= thresholds[sentences.owners])
        text_starts = sentences.text_bounds[sentences.owners[flagged]]
        starts = sentences.starts[flagged] - text_starts
        ends = sentences.ends[flagged] - text_starts
        spans = to_struct_array(start=starts, end=ends, score=sentence_scores[flagged])
        return to_struct_array(
            score=text_scores,
            sentences=to_list_array(np.searchsorted(flagged, sentences.bounds), spans),
        )


def fit_noisy_or(
    examples: pa.Table, features: np.ndarray, evidence: np.ndarray, n_steps: int
) -> ToxicityModel:
    """Fit the model to document labels by maximum likelihood with an adaptive L1 penalty, using projected Adam.

    ``evidence`` is the information each feature alone carries about the labels, in nats. More evidence means a
    smaller penalty and a larger initial weight, away from the plateau around 0. Weights are non-negative, so benign
    words never lower a sentence's score. Sentences with no features all have the same score and are only counted.
    """
    labels, sample_weights, n_sentences = (
        examples[name].to_numpy() for name in ("label", "weight", "n_sentences")
    )
    (sentence_ids, offsets), (feature_ids, _) = flattened(
        examples["sentences"]
    ), flattened(examples["features"])
    doc_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
    run_starts, run_lengths = find_runs(doc_ids << 32 | sentence_ids)
    instance_ids = np.repeat(np.arange(len(run_starts)), run_lengths)
    instance_doc_ids = doc_ids[run_starts]
    n_featureless = n_sentences - np.bincount(instance_doc_ids, minlength=len(labels))
    l1_penalties = (_EVIDENCE_NOISE_FLOOR / np.maximum(evidence, 1)) ** 2

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = np.logaddexp(
            0, bias + np.bincount(instance_ids, weights[feature_ids])
        )
        base_hazard = np.logaddexp(0, bias)
        doc_probs = -np.expm1(
            -np.bincount(instance_doc_ids, hazards, len(labels))
            - n_featureless * base_hazard
        )
        doc_grads = sample_weights * (1 - labels / np.maximum(doc_probs, 1e-12))
        logit_grads = doc_grads[instance_doc_ids] * -np.expm1(-hazards)
        bias_grad = (
            logit_grads.sum()
            + (doc_grads * n_featureless).sum() * -np.expm1(-base_hazard)
            + _BIAS_PENALTY * np.sign(bias)
        )
        return np.append(
            np.bincount(feature_ids, logit_grads[instance_ids], len(features))
            + l1_penalties,
            bias_grad,
        )

    base_rate = ((sample_weights * labels).sum() + 1e-6) / (
        (sample_weights * n_sentences).sum() + 1
    )
    parameters = np.append(np.minimum(evidence / 2, 6), np.log(base_rate))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1) if n_sentences.any() else ():
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= 0.5 * (1 - step / (n_steps + 1)) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )
