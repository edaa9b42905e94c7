"""The document schema shared by all operators, and helpers for joining their results back to the documents.

A document is a row with an integer ``doc_id`` and a ``text``.

* A null text is treated as an empty string.
* Documents are ordered by ascending id, nulls last. Rows with the same id tie.
* Ids need not be unique. Results are keyed by id and text, so each row is evaluated on its own text and exact
  duplicate rows get the same result.
* Other columns may have any name. They pass through unless an operator returns a column with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mansard.llm.kernels.arrays import chunked_kernel
from mansard.operators.columns import evaluate_once
from mansard.operators.joins import join_wide

DOC_KEY_COLUMNS = ("doc_order", "doc_digest")
LAST_DOC_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_order() -> Column:
    """Return the non-null document sort key: ``doc_id``, with null ids sorting last."""
    return coalesce(col("doc_id").cast("long"), lit(LAST_DOC_ORDER))


def doc_key_columns() -> list[Column]:
    """Return the two ``DOC_KEY_COLUMNS`` expressions that form the join key for per-document results."""
    return [
        doc_order().alias("doc_order"),
        xxhash64(text_or_empty()).alias("doc_digest"),
    ]


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the arguments, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def apply_text_udf(kernel: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``kernel`` to the full text as a vectorised Arrow UDF with the SQL type ``return_type``."""
    return arrow_udf(chunked_kernel(kernel), return_type)(text_or_empty())


def wrap_with_result(docs: DataFrame, result: Column) -> DataFrame:
    """Wrap each document in a ``row`` struct and add an expensive ``result`` that later filters will not recompute."""
    return evaluate_once(
        docs.select(struct("*").alias("row"), result.alias("result")), "result"
    )


def wrap_and_join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and join ``results``, which must be unique on ``DOC_KEY_COLUMNS``.

    Wrapping avoids column name collisions with the results. Texts are read once and are shuffled only when the results
    are too large to broadcast. A join key can be hot only if its id is, so skew is detected from the ids alone.
    """
    return join_wide(
        docs.select(struct("*").alias("row"), *doc_key_columns()),
        results,
        DOC_KEY_COLUMNS,
        counted=["doc_order"],
    )


def unwrap_rows(
    wrapped: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct. Each of ``columns`` replaces the column of the same name in place, or is appended."""
    # Compute the new columns first: inside a nested lambda, Spark would resolve a name to the row's column of that name.
    wrapped = wrapped.select(
        "row", *(column.alias(name) for name, column in (columns or {}).items())
    )
    new_columns = {name: col(name) for name in columns or ()}
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in wrapped.schema["row"].dataType.names
    ]
    return wrapped.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )
