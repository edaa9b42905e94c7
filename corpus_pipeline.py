"""Build a training mix from raw documents using five ``mansard.llm`` stages.

Each stage takes the session, the previous stage's output and the corpus table directory. All stages treat null text as
empty, process long texts without truncation, pass extra columns through regardless of name, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mansard.llm.decontamination import drop_contaminated
from mansard.llm.line_dedup import get_original_texts, without_repeated_lines
from mansard.llm.mixing import DEFAULT_BUDGET_FRACTION, sample_mix
from mansard.llm.near_dedup import drop_near_duplicates
from mansard.llm.quality import drop_low_quality, fit_quality
from mansard.llm.queries import read_table, training_labels
from mansard.llm.topics import with_tokens_and_topic
from mansard.session import build_session
from mansard.workspace import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the training labels and drop documents that fail them. Without labels, nothing is dropped.

    Filtering depends only on the text, so identical texts get the same result regardless of id. Empty text is
    evaluated with all statistics set to 0.
    """
    return drop_low_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows, drop documents left empty as a result, and recompute ``n_chars``.

    Null ids sort last. Exact duplicate rows are not deduplicated against each other. Documents with null, empty or
    blank input text are kept.
    """
    return without_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (80% similarity on five-word shingles).

    Documents shortened by line deduplication are also compared on their original text, so the remainder of a near
    duplicate is still removed. Texts with no words are never clustered and are kept. Exact duplicate rows are reduced
    to one, and null ids sort last.
    """
    return drop_near_duplicates(
        docs, uncut=get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Matching depends only on the text, so null or duplicate ids have no effect. Texts with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``DEFAULT_BUDGET_FRACTION`` of the tokens, balanced by source, language and topic.

    Rare documents are oversampled. ``topic`` and ``n_tokens`` are used if provided and derived from the text otherwise.
    A null source, language or topic is treated as ``unknown``. Exact duplicate rows get the same sampling result.
    Texts with no words are sampled at their stratum's rate, provided the stratum has tokens.
    """
    return sample_mix(with_tokens_and_topic(docs), budget_share=DEFAULT_BUDGET_FRACTION)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet for the next stage.

    See each operator for its handling of nulls, duplicate rows and extra columns. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
