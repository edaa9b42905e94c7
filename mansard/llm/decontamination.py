"""Benchmark decontamination: search a positional index of the corpus for documents that overlap a benchmark.

A benchmark has ``item_id`` and ``text`` columns. Each item is split into word n-grams of length ``window``.
A shorter item yields a single n-gram, and an item with null text or no words yields none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_and_join_results,
    doc_order,
    unwrap_rows,
    text_or_empty,
)
from mansard.llm.positional_index import PositionalIndex, as_term, split_words
from mansard.llm.side_tables import SideTable
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_salted
from mansard.workspace import ScratchSpace, checkpoint, materialize_to_parquet

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return every n-gram match as ``entry``, ``item_id``, word positions ``start`` and ``end``, and ``n_skipped``.

    ``slop`` is the maximum number of extra words allowed within a match. Exact matches have an ``n_skipped`` of 0.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"),
        words=transform(split_words(text_or_empty()), as_term),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    terms = explode(transform(starts, lambda start: F.slice("words", start, window)))
    ngrams = SideTable.of(
        items.filter("size(words) > 0")
        .select("item_id", terms.alias("terms"))
        .distinct()
    )
    phrases = checkpoint(
        ngrams.distinct("terms").withColumn("phrase", monotonically_increasing_id())
    )

    phrase_items = (
        join_salted(ngrams.rows, phrases, ["terms"])
        .select("phrase", "item_id")
        .coalesce(ngrams.n_tasks)
    )
    matches = join_salted(
        SideTable.of(index.search(phrases, slop)).rows, phrase_items, ["phrase"]
    )
    return matches.select("entry", "item_id", "start", "end", "n_skipped")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Index the documents and report each row's overlap with the benchmark.

    The result has ``doc_id``, the document key, ``n_words``, ``n_hit`` (words covered by exact matches),
    ``contaminated`` (whether there is an exact match), ``item_ids`` (items with an exact match), ``near_item_ids``
    (items that match only with ``slop``) and the ``matches`` as word spans.

    A null or empty text has no words and is never contaminated, and an empty benchmark matches nothing. Duplicate
    rows are each reported, while duplicate items count once. An item with a null id counts towards ``n_hit`` but is
    not listed. Long texts and items are not truncated. Other columns are ignored. Empty input gives an empty result.
    """
    with ScratchSpace(docs.sparkSession, "postings") as scratch:
        index = PositionalIndex.build(docs, scratch.new_path())
        doc_matches = (
            find_benchmark_matches(index, benchmark, window, slop)
            .groupBy("entry")
            .agg(
                sort_array(collect_set(struct("start", "end", "n_skipped"))).alias(
                    "matches"
                ),
                sort_array(
                    collect_set(when(col("n_skipped") == 0, col("item_id")))
                ).alias("item_ids"),
                sort_array(collect_set("item_id")).alias("all_item_ids"),
            )
        )
        non_null_arrays = {
            name: coalesce(name, array()) for name in doc_matches.columns[1:]
        }
        joined = index.documents.join(doc_matches, "entry", "left").withColumns(
            non_null_arrays
        )

        exact_matches = F.filter("matches", lambda match: match["n_skipped"] == 0)
        covered_positions = flatten(
            transform(
                exact_matches, lambda match: sequence(match["start"], match["end"] - 1)
            )
        )
        report = joined.select(
            "doc_id",
            doc_order().alias("doc_order"),
            "doc_digest",
            "n_words",
            size(array_distinct(covered_positions)).cast("long").alias("n_hit"),
            (size(exact_matches) > 0).alias("contaminated"),
            "item_ids",
            array_except("all_item_ids", "item_ids").alias("near_item_ids"),
            "matches",
        )
        return materialize_to_parquet(report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds an exact or proximity match, preserving all columns."""
    report = find_contamination(docs, benchmark, window, slop)
    matched_keys = (
        report.filter("size(matches) > 0")
        .select(*DOC_KEY_COLUMNS, lit(True).alias("quotes"))
        .distinct()
    )
    return unwrap_rows(
        wrap_and_join_results(docs, matched_keys).filter("quotes IS NULL")
    )
