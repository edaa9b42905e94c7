"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained with FTRL and elastic-net
regularization on a bounded sample. A held-out split is used for temperature scaling, so scores are calibrated
probabilities.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mansard.llm.documents import (
    wrap_with_result,
    apply_text_udf,
    unwrap_rows,
    text_or_empty,
)
from mansard.llm.ftrl import TrainingExample, FtrlOptimizer, fit_temperature
from mansard.llm.kernels import character_grams as grams
from mansard.llm.kernels.arrays import flattened
from mansard.llm.kernels.character_grams import (
    N_FEATURES,
    UNDETERMINED_LANGUAGE,
    LanguageModel,
)
from mansard.llm.training import SampleLimits, labelled_sample
from mansard.workspace import ScratchSpace

LANGUAGE_SAMPLE_BOUND = SampleLimits(max_rows=8_000, max_bytes=16 * 2**20)

_CALIBRATION_STRIDE = 5
# Value of the constant bias feature, chosen to roughly match the value of an n-gram in a short text.
_BIAS_FEATURE_VALUE = np.float32(0.1)


def fit_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = LANGUAGE_SAMPLE_BOUND,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang``. If there are none, it always predicts ``und``."""
    labelled_docs = docs.filter(col("lang").isNotNull())
    idf = _compute_idf(labelled_docs)
    with ScratchSpace(docs.sparkSession, "language") as scratch:
        sample = labelled_sample(
            labelled_docs,
            labelled_docs.select("doc_id", col("lang").alias("label")),
            sample_limits,
            scratch,
        )
        vector = apply_text_udf(partial(grams.vectors, idf), grams.VECTOR_SCHEMA).alias(
            "vector"
        )
        table = (
            sample.select("label", "weight", "draw", vector)
            .select("label", "weight", "draw", "vector.*")
            .toArrow()
        )

    languages = sorted(set(table["label"].to_pylist())) or [UNDETERMINED_LANGUAGE]
    train_set, calibration_set = _split_train_calibration(table, languages)
    weights = optimizer.fit(train_set, N_FEATURES + 1, len(languages))
    is_nonzero = weights[:N_FEATURES].any(axis=1)
    model = LanguageModel(
        tuple(languages),
        idf,
        rows=(np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        weights=np.insert(weights[:N_FEATURES][is_nonzero], 0, 0, axis=0),
        bias=(weights[N_FEATURES] * _BIAS_FEATURE_VALUE).astype(float),
    )
    logits = np.array(
        [model.logits(example.features, example.values) for example in calibration_set]
    )
    labels = np.array([example.label for example in calibration_set])
    sample_weights = np.array([example.weight for example in calibration_set])
    return replace(model, temperature=fit_temperature(logits, labels, sample_weights))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first. Rows are
    scored independently without a shuffle, so duplicates get the same prediction and empty input gives empty output.
    Other columns are preserved.
    """
    predictions = wrap_with_result(
        docs, apply_text_udf(model.guess, grams.PREDICTION_SCHEMA)
    )
    return unwrap_rows(
        predictions, {"lang_pred": col("result.lang"), "score": col("result.score")}
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task pre-aggregates into a fixed-size array, bounding rows shuffled and collected."""
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        grams.document_frequencies, grams.DOC_FREQUENCY_SCHEMA
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_documents").alias("n_documents"))
        .toArrow()
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n_documents"].to_numpy()
    return (1 + np.log((1 + counts[N_FEATURES]) / (1 + counts[:N_FEATURES]))).astype(
        np.float32
    )


def _split_train_calibration(
    table: pa.Table, languages: list[str]
) -> tuple[list[TrainingExample], list[TrainingExample]]:
    """Shuffle examples and hold out every fifth per language for calibration. The rest get the bias feature."""
    (features, offsets), (values, _) = flattened(table["features"]), flattened(
        table["values"]
    )
    spans = list(pairwise(offsets))
    row_languages = table["label"].to_pylist()
    weights = table["weight"].to_pylist()
    train_set = []
    calibration_set = []
    language_counts = dict.fromkeys(languages, 0)
    for row in np.argsort(table["draw"].to_numpy()):
        feature_slice = slice(*spans[row])
        label = languages.index(row_languages[row])
        language_counts[row_languages[row]] += 1
        if language_counts[row_languages[row]] % _CALIBRATION_STRIDE:
            vector_with_bias = np.append(
                features[feature_slice], np.int32(N_FEATURES)
            ), np.append(values[feature_slice], _BIAS_FEATURE_VALUE)
            train_set.append(TrainingExample(*vector_with_bias, label, weights[row]))
        else:
            calibration_set.append(
                TrainingExample(
                    features[feature_slice], values[feature_slice], label, weights[row]
                )
            )
    return train_set, calibration_set
