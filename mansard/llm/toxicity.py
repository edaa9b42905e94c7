"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores. This keeps a single
insult from being diluted in a long text and lets the model identify the offending sentences.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, log

from mansard.llm.documents import wrap_with_result, apply_text_udf, unwrap_rows
from mansard.llm.kernels.noisy_or import (
    FEATURE_BAG_SCHEMA,
    TOXICITY_THRESHOLD,
    TOXICITY_RESULT_SCHEMA,
    ToxicityModel,
    bags,
    fit_noisy_or,
    vocabularies,
)
from mansard.llm.training import SampleLimits, labelled_sample
from mansard.workspace import ScratchSpace


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    *,
    n_steps: int = 400,
) -> ToxicityModel:
    """Fit a sentence scorer on a bounded sample. ``labels`` has ``doc_id`` and ``label``, where 1 means toxic.

    Spark finds all words and stems that are overrepresented in toxic documents and encodes the sample as occurrences of
    those features. The model is fitted on the driver, where regularization is the only further feature selection. If
    there are no toxic labels, every text scores near 0.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = labelled_sample(
            docs, labels.withColumn("label", col("label").cast("int")), limits, scratch
        )
        features, information_gain = _select_informative_features(sample)
        featurized = sample.select(
            "label",
            "weight",
            "draw",
            apply_text_udf(partial(bags, features), FEATURE_BAG_SCHEMA).alias("bag"),
        )
        examples = (
            featurized.select("label", "weight", "draw", "bag.*")
            .toArrow()
            .sort_by("draw")
        )
    return fit_noisy_or(examples, features, information_gain, n_steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the document-level ``score``, ``predicted`` (1 if the score is at least 0.5) and ``offending_sentences``.

    Each offending sentence has zero-based ``start`` and ``end`` code point offsets and its own ``score``. Null texts
    and texts without words have no sentences and score 0. Rows are scored independently, so there is no shuffle,
    duplicate rows get the same result, and empty input gives empty output. Other columns pass through.
    """
    score = col("result.score")
    output_columns = {
        "score": score,
        "predicted": (score >= TOXICITY_THRESHOLD).cast("int"),
        "offending_sentences": col("result.sentences"),
    }
    return unwrap_rows(
        wrap_with_result(docs, apply_text_udf(model.judge, TOXICITY_RESULT_SCHEMA)),
        output_columns,
    )


def _select_informative_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic documents and their information gain.

    A feature must occur in at least two toxic documents, and at least twice as frequently as in clean documents.
    """
    n_toxic, n_clean = sample.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    doc_features = sample.select(
        "label", explode(apply_text_udf(vocabularies, "array<long>")).alias("feature")
    )
    counts = doc_features.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    candidates = counts.filter(
        (toxic_count >= 2) & (toxic_count * n_clean >= 2 * clean_count * n_toxic)
    )
    conditional_entropy = _entropy(toxic_count, clean_count) + _entropy(
        n_toxic - toxic_count, n_clean - clean_count
    )
    feature_gains = candidates.select(
        "feature",
        (_entropy(lit(n_toxic), lit(n_clean)) - conditional_entropy).alias("evidence"),
    )
    sorted_features = feature_gains.toArrow().sort_by("feature")
    return sorted_features["feature"].to_numpy(), sorted_features["evidence"].to_numpy()


def _entropy(positive_count: Column, negative_count: Column) -> Column:
    """Return the label entropy of a group with the given class counts, multiplied by the group size."""

    def n_log_n(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return (
        n_log_n(positive_count + negative_count)
        - n_log_n(positive_count)
        - n_log_n(negative_count)
    )
