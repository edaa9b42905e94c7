"""Exact deduplication by sorting the contents. Built-in functions only.

1. Sampled splitters range-partition the normalised bytes. Texts that begin alike are told apart by a hash, and the
   copies of one text by their ids, so a splitter is short and a huge group of copies spans many ranges.
2. An external sort puts the equal texts of a range next to each other, the smallest id first.
3. Each text is compared in full with the one before it. No hash ever decides that two texts are equal.
4. A range has at most two runs that a splitter cuts through. Only their first rows meet again, to be compared in full.

The texts are read twice, for the sample and for the sort, and are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_order,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
)
from mansard.llm.splitters import RangeSplitters
from mansard.operators.columns import with_columns_evaluated_once, evaluate_once
from mansard.operators.joins import join_lookup
from mansard.workspace import materialize_to_parquet

# Every run of ASCII white space but a single space, which would only be replaced by itself.
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}+|[\t-\r]"
_PREFIX_BYTES = 24
_MAX_ROUTING_KEY_BYTES = 2 * _PREFIX_BYTES + 34
_RUN_KEY = ["range", "run"]


def normalise_whitespace(text: Column) -> Column:
    """The UTF-8 bytes of a text in which each run of ASCII white space is one space. Nothing is trimmed."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")


def find_exact_duplicate_groups(
    docs: DataFrame, *, n_ranges: int | None = None
) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, whether it is ``kept``, and ``text_sha256``.

    A group is the rows whose texts are equal once :func:`normalised`, and the digest is that of those bytes. Exactly
    one row of a group is kept, one with the smallest id, even if ids or whole rows are repeated. A row without an id
    comes last, so ``keep_id`` is null only if no row of the group has one. A null text is the empty text, and a long
    one is compared whole. Other columns are ignored. An empty table stays empty. ``n_ranges``, by default the number
    of shuffle partitions, changes only how the work is divided.
    """
    return _assign_duplicate_groups(docs, lit(True), n_ranges).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, *, n_ranges: int | None = None) -> DataFrame:
    """The rows that :func:`exact_duplicate_groups` keeps, with all their columns and their texts as they were."""
    return unwrap_rows(
        _assign_duplicate_groups(docs, struct("*"), n_ranges).filter("kept")
    )


def _assign_duplicate_groups(
    docs: DataFrame, carried: Column, n_ranges: int | None
) -> DataFrame:
    """Every row with its whole group's ``keep_id`` and ``group_size``. A ``kept`` one has ``carried`` as ``row``."""
    runs = materialize_to_parquet(
        _assign_duplicate_runs(docs, carried, n_ranges), "sorted-runs"
    )
    equal = Window.partitionBy("cut_content")
    stitched = runs.filter("cut_content IS NOT NULL").select(
        *_RUN_KEY,
        F.min(struct(*DOC_KEY_COLUMNS, "range", "doc_id")).over(equal).alias("winner"),
        F.sum("run_size").over(equal).alias("whole_size"),
    )
    return join_lookup(
        runs.drop("cut_content"), stitched, _RUN_KEY, "left"
    ).withColumns(
        {
            "keep_id": coalesce("winner.doc_id", "first_id"),
            "group_size": coalesce("whole_size", "run_size"),
            "kept": expr("opens AND range = coalesce(winner.range, range)"),
        }
    )


def _assign_duplicate_runs(
    docs: DataFrame, carried: Column, n_ranges: int | None
) -> DataFrame:
    """Every row with its ``run`` of equal neighbours. The one that ``opens`` a run that may be cut keeps its bytes."""
    content = normalise_whitespace(text_or_empty())
    weight = octet_length(text_or_empty()) + _MAX_ROUTING_KEY_BYTES
    splitters = RangeSplitters.sample(
        docs, _route(content, doc_order()), weight, _MAX_ROUTING_KEY_BYTES, n_ranges
    )

    rows = docs.select(
        carried.alias("row"), "doc_id", *doc_key_columns(), content.alias("content")
    )
    content = col("content")
    routed = with_columns_evaluated_once(
        evaluate_once(rows, "content"), route=_route(content, col("doc_order"))
    )
    by_content = Window.partitionBy("range").orderBy("content", *DOC_KEY_COLUMNS)
    compared = splitters.partition(routed, col("route")).withColumns(
        {
            "place": row_number().over(by_content),
            "opens": ~lag(content).over(by_content).eqNullSafe(content),
        }
    )
    narrow = compared.withColumns(
        {
            "row": when(col("opens"), col("row")),
            "text_sha256": sha2(content, 256),
            "cut_content": when(
                col("opens") & splitters.cut_through(_route_of_group(content)), content
            ),
        }
    ).drop("content", "route")

    numbered = narrow.withColumn(
        "run", count_if("opens").over(Window.partitionBy("range").orderBy("place"))
    )
    run = Window.partitionBy(*_RUN_KEY)
    return numbered.withColumns(
        {"first_id": F.min("doc_id").over(run), "run_size": count("*").over(run)}
    )


def _route_of_group(content: Column) -> Column:
    return concat_ws(
        " ",
        F.hex(substring(content, 1, _PREFIX_BYTES)),
        F.hex(xxhash64(content)),
        lit(""),
    )


def _route(content: Column, order: Column) -> Column:
    return concat(_route_of_group(content), F.hex(order))
