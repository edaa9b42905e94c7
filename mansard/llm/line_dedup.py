"""Line-level deduplication: remove runs of lines that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_and_join_results,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
)
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace, materialize_to_parquet

_WHITESPACE_CHARS = " \t\r\f\v"
_WINDOW_HASH_COLUMNS = ("high", "low")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Keep only the first occurrence of every ``window`` consecutive lines, ordered by ID and then by position.

    Sliding windows are matched against the original input, skipping blank lines and trimming whitespace from each
    line. Every row is returned with the deduplicated ``text``, its original ``n_lines``, ``n_removed_lines`` and
    ``removed_spans``: the maximal runs of removed lines, as zero-based, half-open ranges.

    Texts that are null, empty or shorter than the window are unchanged; null and empty texts have zero lines. A text
    with every line removed becomes empty. Different texts with the same ID are ordered by hash. Exact duplicate rows
    count as one occurrence and do not remove lines from each other. Long texts are processed in full.
    Other columns are preserved. Empty input gives empty output.
    """
    spans = coalesce("spans", array())
    columns = {
        "text": col("remaining"),
        "n_lines": when(col("row.text") != "", size("lines")).otherwise(0).cast("long"),
        "n_removed_lines": aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed_spans": spans,
    }
    return unwrap_rows(_remove_duplicate_spans(docs, window), columns)


def without_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but keep the input schema and drop rows that deduplication leaves blank."""
    deduplicated = _remove_duplicate_spans(docs, window).filter(
        isnull("spans") | col("remaining").rlike(r"\S")
    )
    return unwrap_rows(deduplicated, {"text": col("remaining")})


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id``, original ``text`` and current digest (``cut_digest``) for documents with lines removed.

    The original text is looked up by ID in ``originals`` and must contain all remaining lines. Null IDs and IDs with
    multiple distinct texts are excluded. Matching shuffles only line hashes.
    """

    def hash_lines_by_id(df: DataFrame) -> DataFrame:
        line_hashes = transform(
            split(text_or_empty(), "\n"), lambda line: xxhash64(line)
        ).alias("lines")
        by_id = (
            df.filter("doc_id IS NOT NULL")
            .select(*doc_key_columns(), line_hashes)
            .groupBy("doc_order")
        )
        return by_id.agg(
            expr("if(min(doc_digest) = max(doc_digest), min(doc_digest), NULL)"),
            F.first("lines"),
        )

    current_hashes = hash_lines_by_id(docs).toDF("doc_order", "cut_digest", "remaining")
    pairs = (
        hash_lines_by_id(originals)
        .toDF(*DOC_KEY_COLUMNS, "lines")
        .join(current_hashes.hint("merge"), "doc_order")
    )
    changed = pairs.filter(
        "doc_digest != cut_digest AND size(array_except(remaining, lines)) = 0"
    )
    matched_originals = wrap_and_join_results(
        originals, changed.select(*DOC_KEY_COLUMNS, "cut_digest")
    ).filter("cut_digest IS NOT NULL")
    return materialize_to_parquet(
        matched_originals.select("row.doc_id", "row.text", "cut_digest"), "uncut"
    )


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each wrapped row with its ``lines``, the ``spans`` to remove (null if none) and the ``remaining`` text."""
    if window < 1:
        raise ValueError("A window needs at least one line.")
    with ScratchSpace(docs.sparkSession, "line-windows") as scratch:
        duplicates = _find_duplicate_windows(
            scratch.table(_hash_line_windows(docs, window))
        )
        duplicates_by_doc = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_set(struct("start", "end"))).alias("windows")
        )
        wrapped = wrap_and_join_results(
            docs,
            duplicates_by_doc.select(
                *DOC_KEY_COLUMNS, _merge_spans(col("windows")).alias("spans")
            ),
        )
    remaining_text = array_join(_lines_outside_spans(col("lines"), col("spans")), "\n")
    return with_columns_evaluated_once(
        wrapped, lines=split("row.text", "\n")
    ).withColumn("remaining", coalesce(remaining_text, "row.text"))


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with a 128-bit hash of its lines and the line range it covers."""
    lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    numbered_lines = transform(
        lines, lambda line, index: struct(line.alias("line"), index.alias("number"))
    )
    with_non_blank_lines = with_columns_evaluated_once(
        docs.select("text", *doc_key_columns()),
        filled=F.filter(numbered_lines, lambda entry: entry["line"] != ""),
    )

    def hash_window(start: Column) -> Column:
        entries = [get("filled", start + offset) for offset in range(window)]
        texts = [entry["line"] for entry in entries]
        return struct(
            *(
                xxhash64(lit(hash_col), *texts).alias(hash_col)
                for hash_col in _WINDOW_HASH_COLUMNS
            ),
            entries[0]["number"].alias("start"),
            (entries[-1]["number"] + 1).alias("end"),
        )

    window_starts = when(
        size("filled") >= window, sequence(lit(0), size("filled") - window)
    )
    return with_non_blank_lines.select(
        *DOC_KEY_COLUMNS, inline(transform(window_starts, hash_window))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Hot keys are partially aggregated before the shuffle."""
    position = struct(*DOC_KEY_COLUMNS, "start")
    window_stats = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    repeated_hashes = window_stats.filter("occurrences > 1").drop("occurrences")
    return join_lookup(windows, repeated_hashes, _WINDOW_HASH_COLUMNS).filter(
        position != col("first")
    )


def _merge_spans(windows: Column) -> Column:
    """Merge sorted windows that overlap or touch. Ends increase with starts, so comparing neighbours is enough."""
    first_windows = F.filter(
        windows,
        lambda window, i: (i == 0) | (window["start"] > get(windows, i - 1)["end"]),
    )
    last_windows = F.filter(
        windows,
        lambda window, i: coalesce(
            get(windows, i + 1)["start"] > window["end"], lit(True)
        ),
    )
    return zip_with(
        first_windows,
        last_windows,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(lines))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
