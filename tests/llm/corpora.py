"""Builders for small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ra", "tu", "sen", "vé", "do", "ni", "pa", "or", "ül")
# Names that the operators use for their own intermediate columns.
CLASHING_NAMES = (
    "row",
    "result",
    "doc_order",
    "doc_digest",
    "lines",
    "spans",
    "remaining",
    "words",
    "entry",
    "term",
    "node",
    "cell",
    "tokens",
    "label",
    "weight",
    "col",
    "pos",
    "count",
    "n_tied",
    "quotes",
    "_once",
    "a.b",
    "content",
    "route",
    "range",
    "run",
    "opens",
    "key",
    "vector",
    "is_anchor",
    "windows",
    "parent",
)


def generate_text(
    rng: random.Random, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sentences(
    rng: random.Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    """Generate capitalised sentences of five to fifteen words each."""
    return [
        generate_text(rng, rng.randint(5, 15), syllables).capitalize() + "."
        for _ in range(count)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_intact(rows: list) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def make_edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Build edge cases from ``text``: null, empty, blank and very long texts, null and duplicate IDs, duplicate rows."""
    long_text = "\n".join(sentences(random.Random(99), 6_000))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\n \n\n"),
        (9003, text),
        (9003, text),
        (9003, text[::-1]),
        (None, text),
        (None, None),
        (9004, long_text),
        (-9005, "😀 İß \x00 x"),
    ]


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders documents by ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id
