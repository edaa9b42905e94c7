"""Pre-read validation of CSV files: headers, line endings, encoding and quoting.

Spark's reader silently replaces invalid UTF-8 bytes, reads the rest of a file as the field value after an unclosed
quote, and supports only one line ending per file. None of this can be detected from its output, so every line of
every file is validated first, in a single distributed pass.

Most lines do not change the quote state, and each task aggregates those into one row per file. The state transitions
of the remaining lines must be composed in order, and a task buffers at most one chunk of them. Files with more get a
second pass that distributes the chunks across tasks. Only distinct headers and paths are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from mansard.sources import filesystem
from mansard.sources.csv_lines import (
    BROKEN,
    INSIDE,
    OUTSIDE,
    STATES,
    assemble_records,
    read_lines,
)
from mansard.sources.csv_text import has_unquoted_cr, is_valid_record, split_record
from mansard.sources.documents import decode_path

NO_HEADER = "no header"
ANY_LINE_END = "every"
# Spark reads a multiline file in a single task. Above two default-sized splits, it is read in parallel instead.
MAX_SINGLE_TASK_BYTES = 2**28

_LINES_PER_CHUNK = 100_000
_MAX_HEADER_LENGTH = 2**20
_FILE_FLAGS = (
    "not_utf8",
    "ends_in_lf",
    "ends_in_crlf",
    "holds_cr",
    "holds_unquoted_cr",
    "needs_multiline",
)


class MalformedCsvError(ValueError):
    """Raised when a file cannot be read without losing or altering records."""


class CsvFile(NamedTuple):
    """Inspection result for one file of a ``dataset``. ``problem`` is set if the file is malformed.

    ``line_end`` is the line separator for Spark's reader: LF, CRLF or ``ANY_LINE_END``. It is ``None`` if none of these
    works or the file is too large. ``multiline`` indicates whether that reader must read the whole file in one task.
    """

    dataset: str
    path: str
    header: tuple[str, ...]
    line_end: str | None
    problem: str | None
    multiline: bool = True


def inspect_datasets(
    spark: SparkSession, paths: Sequence[str], sep: str = ",", multiline: bool = True
) -> list[CsvFile]:
    """Inspect the non-empty files of each dataset, in order. An empty dataset yields one ``NO_HEADER`` entry."""
    datasets = {filesystem.normalize_path(spark, path): path for path in paths}
    files_by_dataset: dict[str, list[CsvFile]] = {path: [] for path in paths}
    for path, *metadata in (
        _inspect_files(spark, paths, sep, multiline) if paths else ()
    ):
        file_path = PurePosixPath(filesystem.normalize_path(spark, path))
        dataset = next(
            datasets[str(candidate)]
            for candidate in (file_path, *file_path.parents)
            if str(candidate) in datasets
        )
        files_by_dataset[dataset].append(CsvFile(dataset, path, *metadata))
    return [
        file
        for path, files in files_by_dataset.items()
        for file in sorted(files) or [CsvFile(path, path, (), None, NO_HEADER)]
    ]


def require_valid_files(files: Sequence[CsvFile]) -> None:
    """Raise :class:`MalformedCsvError` naming the first malformed file, if any."""
    if malformed := [file for file in files if file.problem]:
        count_suffix = (
            f" ({len(malformed)} files are broken in all)" if len(malformed) > 1 else ""
        )
        raise MalformedCsvError(
            f"{malformed[0].path} is broken: {malformed[0].problem}{count_suffix}"
        )


def _inspect_files(
    spark: SparkSession, paths: Sequence[str], sep: str, multiline: bool
) -> Iterator[tuple]:
    """Yield each file's path and remaining :class:`CsvFile` fields. A multiline header requires an extra pass."""
    first_line = col("first.text")
    # An oversized first line, or one with an unquoted CR, means the file uses another line ending or is not CSV.
    is_unterminated = (octet_length(first_line) > _MAX_HEADER_LENGTH) | regexp_replace(
        first_line, '"[^"]*+"?', ""
    ).contains("\r")
    problem = coalesce(
        when(col("not_utf8"), "not_utf8, it holds bytes that are not UTF-8"),
        _quoting_problem(),
        when(is_unterminated, NO_HEADER),
    )
    use_multiline = lit(multiline) & ((col("last_block") == 0) | col("needs_multiline"))
    # With CRLF as the line separator, Spark's reader also ends a record at a lone CR.
    line_end = (
        when(use_multiline & (col("last_block") >= MAX_SINGLE_TASK_BYTES), None)
        .when(~col("ends_in_crlf"), "\n")
        .when(~col("ends_in_lf") & ~col("holds_unquoted_cr"), "\r\n")
        .when(~col("holds_cr") & ~use_multiline, ANY_LINE_END)
    )
    header = when(
        ~is_unterminated & is_valid_utf8(first_line) & is_valid_record(first_line, sep),
        split_record(first_line, lit(sep)),
    )

    multiline_header_paths = []
    file_stats = _aggregate_by_file(
        read_lines(spark, paths, sep, multiline), sep, multiline
    ).filter("first IS NOT NULL")
    n_pending_chunks = when(isnull("outcome") & ~col("not_utf8"), col("n_stretches"))
    groups = _grouped_paths(
        file_stats, header, line_end, problem, use_multiline, n_pending_chunks
    )
    pending_chunk_counts = {
        path: n_chunks
        for *_, n_chunks, group_paths in groups
        if n_chunks
        for path in group_paths
    }
    bad_quotes = (
        _find_bad_quotes(spark, pending_chunk_counts, sep, multiline)
        if pending_chunk_counts
        else {}
    )
    for names, group_line_end, group_problem, group_multiline, _, group_paths in groups:
        for path in group_paths:
            file_problem = bad_quotes.get(path, group_problem)
            if names is None and file_problem is None:
                multiline_header_paths.append(path)
            else:
                yield path, tuple(
                    names or ()
                ), group_line_end, file_problem, group_multiline
    if multiline_header_paths:
        header_records = assemble_records(
            read_lines(spark, multiline_header_paths, sep)
        ).filter("record_no = 0")
        for names, group_paths in _grouped_paths(
            header_records, split_record(col("record"), lit(sep))
        ):
            yield from ((path, tuple(names), None, None) for path in group_paths)


def _aggregate_by_file(lines: DataFrame, sep: str, multiline: bool) -> DataFrame:
    """Return one row per file with its ``first`` non-empty line, composed state transition (``outcome``) and flags.

    ``n_stretches`` is the number of chunks needed for the lines that change the quote state. ``outcome`` is null if a
    task could not buffer all of those lines.
    """
    text = col("text")
    has_cr = col("has_cr")
    may_end_record = array_contains("outcome", OUTSIDE)
    contains_cr = text.contains("\r")
    may_continue = lit(multiline) & (col("outcome")[INSIDE] != BROKEN)
    unquoted_cr = has_unquoted_cr(text, sep) | (
        may_continue & has_unquoted_cr(concat(lit('"'), text), sep)
    )
    # In single-line mode, Spark skips whitespace-only records and looks for the header in the first block only.
    is_blank = (text < "!") & text.rlike(r"\A[\x00-\x20]*\z")
    flags = (
        ~is_valid_utf8(text),
        may_end_record & ~has_cr,
        may_end_record & has_cr,
        contains_cr,
        contains_cr & unquoted_cr,
        (col("outcome")[OUTSIDE] == INSIDE) | is_blank,
    )
    non_empty_line_id = when(text != "", col("line"))
    chunked_lines = _with_chunk_ids(lines)
    # Grouping by chunk as well would make each task sort all the lines of its file to aggregate them.
    blocks = chunked_lines.groupBy("file", "block").agg(
        F.min(non_empty_line_id).alias("line"),
        min_by(text, non_empty_line_id).alias("text"),
        _compose_transitions(when(col("stretch") == 0, struct("line", "outcome"))),
        count("stretch").alias("n_changes"),
        count_if(col("stretch") > 0).alias("n_left"),
        *(
            bool_or(flag).alias(name)
            for name, flag in zip(_FILE_FLAGS, flags, strict=True)
        ),
    )
    return blocks.groupBy("file").agg(
        F.min(when(text.isNotNull(), struct("block", "line", "text"))).alias("first"),
        F.max("block").alias("last_block"),
        when(
            F.sum("n_left") == 0, _compose_transitions(struct("block", "outcome"))
        ).alias("outcome"),
        ceil(F.sum("n_changes") / _LINES_PER_CHUNK).alias("n_stretches"),
        *(bool_or(name).alias(name) for name in _FILE_FLAGS),
    )


def _find_bad_quotes(
    spark: SparkSession, chunk_counts: Mapping[str, int], sep: str, multiline: bool
) -> dict[str, str]:
    """Return the quoting errors of the files in ``chunk_counts``, keyed by path. Uses one task per chunk."""
    keys = ("file", "block", "stretch")
    lines = read_lines(spark, list(chunk_counts), sep, multiline)
    state_changes = (
        _with_chunk_ids(lines)
        .filter("stretch IS NOT NULL")
        .repartition(sum(chunk_counts.values()), *keys)
    )
    chunks = state_changes.groupBy(*keys).agg(
        _compose_transitions(struct("line", "outcome"))
    )
    files = chunks.groupBy("file").agg(
        _compose_transitions(struct("block", "stretch", "outcome"))
    )
    return {
        path: problem
        for problem, paths in _grouped_paths(files, _quoting_problem())
        if problem
        for path in paths
    }


def _with_chunk_ids(lines: DataFrame) -> DataFrame:
    """Add a zero-based, per-task chunk ID (``stretch``) to lines that change the quote state; null for the rest."""
    # A complete record that starts inside quotes has text after a closing quote, which the readers already reject.
    changes_quote_state = expr(
        f"outcome[{OUTSIDE}] != {OUTSIDE} OR outcome[{INSIDE}] = {OUTSIDE}"
    )
    # The lower 33 bits of the ID are the row number within the partition.
    chunk_id = expr(f"(monotonically_increasing_id() % {2**33}) DIV {_LINES_PER_CHUNK}")
    return lines.withColumn("stretch", when(changes_quote_state, chunk_id))


def _quoting_problem() -> Column:
    """Return the error message for a file's final quote state, or null if its quoting is valid."""
    final_state = col("outcome")[OUTSIDE]
    broken_message = "bad_quote, text follows a closing quote or multiline=False forbids a line break"
    return when(final_state == INSIDE, "bad_quote, it is cut off inside quotes").when(
        final_state == BROKEN, broken_message
    )


def _compose_transitions(transition: Column) -> Column:
    """Aggregate state transitions into a single ``outcome``, composing them in order of the struct's leading fields."""
    ordered = sort_array(collect_list(transition))["outcome"]
    composed = aggregate(
        ordered,
        lit(list(STATES)),
        lambda acc, next_states: transform(acc, lambda state: next_states[state]),
    )
    return composed.alias("outcome")


def _grouped_paths(files: DataFrame, *group_cols: Column) -> list[tuple]:
    keys = [column.alias(f"shared_{i}") for i, column in enumerate(group_cols)]
    return files.groupBy(*keys).agg(collect_list(decode_path(col("file")))).collect()
