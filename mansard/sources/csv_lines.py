"""Read CSV files as lines and assemble the lines into records with a quote state machine.

A record ends at an LF outside quotes; a CR immediately before it is part of the line ending. Each line therefore starts
in state ``OUTSIDE`` or ``INSIDE`` quotes and ends in ``OUTSIDE``, ``INSIDE`` or ``BROKEN``. The transitions for both
start states can be computed independently of all other lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_lookup, size_in_bytes
from mansard.sources import filesystem
from mansard.sources.csv_text import ends_inside_quotes, is_valid_record
from mansard.workspace import checkpoint

OUTSIDE, INSIDE, BROKEN = STATES = (0, 1, 2)
# Target sort size per record assembly task, so larger inputs produce more tasks rather than larger ones.
BYTES_PER_TASK = 2**26

_CHUNKS_PER_TASK = 16
_VALID_STATES = (OUTSIDE, INSIDE)
_CHUNK_KEY = ("file", "block", "piece")
_RECORD_KEY = ("file", "record_no")


def read_lines(
    spark: SparkSession, paths: Sequence[str], sep: str, multiline: bool = True
) -> DataFrame:
    """Return each line's ``file``, position (``block``, ``line``), ``text`` and trailing CR flag (``has_cr``).

    ``outcome`` is the line's state transition: its end state for each start state in ``STATES``. Without ``multiline``,
    a line with an unclosed quote ends in ``BROKEN``. Large uncompressed files are read in parallel.
    """
    lines = spark.read.text(
        [filesystem.escape_glob(path) for path in paths], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        _strip_trailing_cr(col("value")).alias("text"),
        col("value").endswith("\r").alias("has_cr"),
    )

    def get_end_state(text: Column) -> Column:
        continues_on_next_line = ends_inside_quotes(text, sep) & lit(multiline)
        return (
            when(is_valid_record(text, sep), OUTSIDE)
            .when(continues_on_next_line, INSIDE)
            .otherwise(BROKEN)
        )

    text = col("text")
    transition = array(
        get_end_state(text), get_end_state(concat(lit('"'), text)), lit(BROKEN)
    )
    return with_columns_evaluated_once(
        lines, outcome=when(text.contains('"'), transition).otherwise(lit(list(STATES)))
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into one row per ``record``, keyed by ``file`` and ``record_no`` (0 is the header).

    Empty lines are skipped. No task holds a whole file, even a gzip file, which is a single block. Lines are split into
    chunks based on their total size. Each chunk is evaluated for both possible entry states, and a one-row summary per
    chunk then determines the actual one. Finally, lines are range-partitioned by record, which preserves file order.
    """
    n_lines, total_bytes = lines.select(
        count("*"), size_in_bytes(lines.drop("outcome"))
    ).first()
    n_tasks = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    lines_per_chunk = n_lines // (n_tasks * _CHUNKS_PER_TASK) + 1
    chunked_lines = lines.withColumn(
        "piece", expr(f"line DIV {lines_per_chunk}")
    ).repartition(n_tasks, *_CHUNK_KEY)

    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line")
    record_end_flags = [
        (col("after")[state] == OUTSIDE) & (col("text") != "")
        for state in _VALID_STATES
    ]
    n_ended = array(
        *(
            count_if(is_end).over(_cumulative_window(chunk_window, 0))
            for is_end in record_end_flags
        )
    )
    # Checkpoint because a second scan might split the files into different blocks.
    line_states = checkpoint(
        _with_end_states(chunked_lines, chunk_window)
        .withColumn("n_ended", n_ended)
        .drop("outcome")
    )

    resolved = join_lookup(
        line_states, _compute_chunk_entry_states(line_states), _CHUNK_KEY
    ).selectExpr(
        "file",
        "block",
        "line",
        f"n_earlier + n_ended[entry] - int(after[entry] = {OUTSIDE}) AS record_no",
        rf"if(after[entry] = {OUTSIDE}, text, concat(text, if(has_cr, '\r\n', '\n'))) AS text",
    )
    record_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    by_record = (
        resolved.filter("text != ''")
        .repartitionByRange(n_tasks, *_RECORD_KEY)
        .groupBy(*_RECORD_KEY)
    )
    return by_record.agg(
        array_join(record_lines, "").alias("record")
    ).sortWithinPartitions(*_RECORD_KEY)


def _compute_chunk_entry_states(line_states: DataFrame) -> DataFrame:
    """Return each chunk's ``entry`` state and the number of records completed before it (``n_earlier``)."""
    chunks = line_states.groupBy(*_CHUNK_KEY).agg(
        array(*(max_by(col("after")[state], "line") for state in _VALID_STATES)).alias(
            "outcome"
        ),
        array(*(F.max(col("n_ended")[state]) for state in _VALID_STATES)).alias(
            "n_ended"
        ),
    )
    file_window = Window.partitionBy("file").orderBy("block", "piece")
    entry_state = lag(col("after")[OUTSIDE], default=OUTSIDE).over(file_window)
    record_offset = zeroifnull(
        F.sum(get("n_ended", "entry")).over(_cumulative_window(file_window, -1))
    )
    chunk_states = _with_end_states(chunks, file_window).withColumn(
        "entry", entry_state
    )
    return chunk_states.select(*_CHUNK_KEY, "entry", record_offset.alias("n_earlier"))


def _with_end_states(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the end state (``after``) of each line or chunk, for both valid start states of its window partition.

    Each transition (``outcome``) preserves the state, flips it, or resets it to a fixed value. A transition that is
    valid from only one start state counts as a reset.
    """
    from_outside = col("outcome")[OUTSIDE]
    from_inside = col("outcome")[INSIDE]
    flip_count = count_if((from_outside == INSIDE) & (from_inside == OUTSIDE)).over(
        _cumulative_window(order, 0)
    )
    is_reset = (from_outside == from_inside) | (
        greatest(from_outside, from_inside) == BROKEN
    )
    reset_offset = when(is_reset, least(from_outside, from_inside) - col("flips"))
    last_reset_offset = F.last(reset_offset, ignorenulls=True).over(
        _cumulative_window(order, 0)
    )
    end_states = array(
        *(
            pmod(coalesce("origin", lit(state)) + col("flips"), 2).cast("int")
            for state in _VALID_STATES
        )
    )
    with_offsets = transitions.withColumn("flips", flip_count).withColumn(
        "origin", last_reset_offset
    )
    return with_offsets.withColumn("after", end_states).drop("flips", "origin")


def _cumulative_window(order: WindowSpec, last: int) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, last)


def _strip_trailing_cr(line: Column) -> Column:
    """Remove a trailing CR by byte offset, because character offsets are unreliable in invalid UTF-8."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)
