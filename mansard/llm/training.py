"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    when,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    deterministic_uniform,
    text_or_empty,
)
from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total text bytes of a training sample. Documents are never truncated.

    Documents larger than an eighth of ``max_bytes`` are excluded from the sample. Scoring has no size limit.
    """

    max_rows: int = 20_000
    max_bytes: int = 64 * 2**20


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% evaluation split. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, scratch: ScratchSpace
) -> DataFrame:
    """Return a deterministic sample with ``text``, ``label``, ``weight`` and ``draw``, a random sort key in [0, 1).

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels, null ids and ids with conflicting labels are ignored,
    and duplicate rows count once. Sampling is class-balanced so that rare classes are represented. The weights have a
    mean of 1 and restore the original class proportions. Only keys are joined and ranked; text is shuffled only for
    the sampled documents.
    """
    resolved_labels = labels.groupBy("doc_id").agg(
        when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )
    doc_sizes = docs.select(
        "doc_id", *doc_key_columns(), octet_length(text_or_empty()).alias("n_bytes")
    ).distinct()
    candidates = scratch.table(
        doc_sizes.filter(col("n_bytes") <= limits.max_bytes // 8).join(
            resolved_labels.dropna(), "doc_id"
        )
    )
    candidates = join_lookup(
        candidates,
        candidates.groupBy("label").agg(count("*").alias("class_size")),
        ["label"],
    )

    sampled = (
        candidates.orderBy(
            deterministic_uniform(1, *DOC_KEY_COLUMNS) * col("class_size"),
            *DOC_KEY_COLUMNS,
        )
        .limit(limits.max_rows)
        .toArrow()
    )
    sampled = sampled.filter(
        pa.array(
            np.cumsum(sampled["n_bytes"].to_numpy(), dtype=np.int64) <= limits.max_bytes
        )
    )
    _, class_indices, sampled_counts = np.unique(
        sampled["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sampled["class_size"].to_numpy() / sampled_counts[class_indices]
    weighted_keys = sampled.select([*DOC_KEY_COLUMNS, "label"]).append_column(
        "weight", [weights * len(weights) / max(weights.sum(), 1)]
    )

    texts = docs.select(*doc_key_columns(), text_or_empty().alias("text"))
    sample_df = texts.join(
        broadcast(docs.sparkSession.createDataFrame(weighted_keys)),
        list(DOC_KEY_COLUMNS),
    ).dropDuplicates(list(DOC_KEY_COLUMNS))
    return scratch.table(
        sample_df.select(
            "text",
            "label",
            "weight",
            deterministic_uniform(2, *DOC_KEY_COLUMNS).alias("draw"),
        )
    )
