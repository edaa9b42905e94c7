"""Reports that run each corpus operator with its production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from mansard.llm.decontamination import find_contamination
from mansard.llm.exact_dedup import find_exact_duplicate_groups
from mansard.llm.language import fit_language_model, identify_language
from mansard.llm.line_dedup import remove_repeated_lines
from mansard.llm.mixing import BALANCED_TARGETS, DEFAULT_BUDGET_FRACTION, plan_mix
from mansard.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from mansard.llm.quality import fit_quality, score_quality
from mansard.llm.substring_dedup import remove_repeated_substrings
from mansard.llm.topics import with_tokens_and_topic
from mansard.llm.toxicity import fit_toxicity, score_toxicity
from mansard.llm.training import is_held_out
from mansard.workspace import materialize_to_parquet

EXACT_COPIES_SQL = r"""
    SELECT doc_id,
           min(doc_id) OVER equal AS keep_id,
           count(*) OVER equal AS group_size,
           doc_id = min(doc_id) OVER equal AS kept,
           sha256(content) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
    WINDOW equal AS (PARTITION BY content)
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a corpus folder: documents, labels, benchmark, conversations or embeddings."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased to ``label``, for the documents that are not held out."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a balanced mix using ``DEFAULT_BUDGET_FRACTION`` of the tokens, oversampling rare document categories.

    Each document gets its calibrated inclusion ``probability``, a ``sampled`` flag, its expected number of copies
    (``rate``), the ``n_copies`` actually sampled, and the deviation from its targets (``misfit``).
    """
    enriched_docs = with_tokens_and_topic(read_table(spark, folder, "documents"))
    profiles = materialize_to_parquet(
        enriched_docs.select("doc_id", *BALANCED_TARGETS, "n_tokens"), "profiles"
    )
    sampling_exprs = [
        "least(rate, 1D) AS probability",
        "n_copies > 0 AS sampled",
        "rate",
        "n_copies",
        "misfit",
    ]
    return plan_mix(profiles, budget_share=DEFAULT_BUDGET_FRACTION).selectExpr(
        *profiles.columns, *sampling_exprs
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and locate offending sentences. Training excludes held-out documents."""
    docs = _read_texts(spark, folder).withColumn("held_out", is_held_out())
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    ).drop("text")


def language_guesses(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. Training excludes held-out documents."""
    model = fit_language_model(
        read_table(spark, folder, "documents").filter(~is_held_out())
    )
    return identify_language(
        _read_texts(spark, folder).withColumn("held_out", is_held_out()), model
    ).drop("text")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return remove_repeated_substrings(
        _read_texts(spark, folder), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by three-word shingle similarity (threshold 0.85) and flag the earliest in each group."""
    groups = near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality. Training excludes held-out documents."""
    docs = _read_texts(spark, folder).withColumn("held_out", is_held_out())
    return score_quality(
        docs, fit_quality(docs, training_labels(spark, folder, "quality"))
    ).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items it matches exactly or approximately."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, slop=1).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization and flag the earliest in each group."""
    return find_exact_duplicate_groups(_read_texts(spark, folder))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
