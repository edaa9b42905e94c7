"""Token counts and learnt topics, for corpora that bring neither. Built-in functions only.

Documents and words are clustered together so as to maximise modularity (Ailem, Role and Nadif, 2015). A document goes
to the topic whose words it has most in excess of chance, and a word to the topic whose documents have it most in excess
of chance, in turn. The texts are split into words once. Every pass then counts over all documents, as lists of numbers.

Each language has topics of its own. Clustering across languages would only find the languages again.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    pmod,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_and_join_results,
    doc_key_columns,
    unwrap_rows,
    text_or_empty,
)
from mansard.llm.mixing import UNKNOWN_CATEGORY
from mansard.llm.positional_index import split_words
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace, materialize_to_parquet

GENERAL_TOPIC = "general"

# A word in more of its language's documents says nothing about their topic.
_MAX_DOC_FREQUENCY = 0.5


def learn_topics(
    docs: DataFrame,
    *,
    n_topics: int = 8,
    vocabulary_size: int = 2048,
    max_passes: int = 6,
) -> DataFrame:
    """For every row: its key, ``n_tokens``, which counts its words, and its ``topic``, such as ``en/3``.

    Each ``lang`` has up to ``n_topics``; a null or absent one is ``unknown``. Words are hashed to ``vocabulary_size``
    slots. Each slot takes its word that is in most documents, but in at least two and in at most half of its
    language's. Only that vocabulary and its counts by topic reach the driver.

    The first topic wins a tie. A text without a word of the vocabulary, such as a null or empty one, is ``general``. A
    long text is read whole, and repeated rows agree. Other columns are ignored. An empty table stays empty.
    """
    given = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        *doc_key_columns(), coalesce(given, lit(UNKNOWN_CATEGORY)).alias("lang"), "text"
    )
    hashed = texts.withColumn(
        "terms", transform(_tokenize_text(), lambda word: F.hash("lang", word))
    )
    with ScratchSpace(docs.sparkSession, "topics") as scratch:
        counted = ("bigint(size(terms)) AS n_tokens", "array_distinct(terms) AS terms")
        texts = scratch.table(hashed.selectExpr(*DOC_KEY_COLUMNS, "lang", *counted))
        words = _build_vocabulary(texts, vocabulary_size).collect()
        terms = _slot_lookup_array({word.slot: word.term for word in words})
        known = F.filter(
            "terms", lambda term: get(terms, pmod(term, vocabulary_size)) == term
        )
        slots = transform(known, lambda term: pmod(term, vocabulary_size))
        bags = scratch.table(
            texts.select(*DOC_KEY_COLUMNS, "lang", "n_tokens", slots.alias("slots"))
        )

        topics = {word.slot: word.slot % n_topics for word in words}
        for _ in range(max_passes if words else 0):
            topics, before = (
                _assign_word_topics(_with_topic(bags, words, topics, n_topics), words),
                topics,
            )
            if topics == before:
                break
        name = coalesce(concat("lang", lit("/"), "topic"), lit(GENERAL_TOPIC)).alias(
            "topic"
        )
        return materialize_to_parquet(
            _with_topic(bags, words, topics, n_topics).select(
                *DOC_KEY_COLUMNS, "n_tokens", name
            ),
            "topics",
        )


def with_tokens_and_topic(docs: DataFrame) -> DataFrame:
    """Every row with ``n_tokens`` and ``topic``. Either is kept if it is there, and else is from :func:`learn_topics`.

    Rows that agree in id and text but not in language all get the first of their topics.
    """
    missing = [
        name
        for name in ("n_tokens", "topic")
        if name not in map(str.lower, docs.columns)
    ]
    if "topic" not in missing:
        return docs.withColumns(
            {name: F.size(_tokenize_text()).cast("long") for name in missing}
        )
    learnt = (
        learn_topics(docs)
        .groupBy(*DOC_KEY_COLUMNS, "n_tokens")
        .agg(F.min("topic").alias("topic"))
    )
    return unwrap_rows(
        wrap_and_join_results(docs, learnt), {name: col(name) for name in missing}
    )


def _tokenize_text() -> Column:
    return split_words(lower(text_or_empty()))


def _build_vocabulary(texts: DataFrame, size: int) -> DataFrame:
    """The word of each ``slot``: its ``n_docs``, its ``term`` and its ``lang``."""
    code = xxhash64("lang").alias("code")
    uses = with_columns_evaluated_once(texts, code=code).select(
        "code", explode("terms").alias("term")
    )
    counts = uses.groupBy("code", "term").count().filter("count > 1")
    languages = texts.groupBy(code, "lang").agg(F.count("*").alias("n_all"))
    telling = join_lookup(counts, languages, ["code"]).filter(
        col("count") <= _MAX_DOC_FREQUENCY * col("n_all")
    )
    best = F.max(struct(col("count").alias("n_docs"), "term", "lang")).alias("best")
    return (
        telling.groupBy(pmod("term", size).alias("slot"))
        .agg(best)
        .select("slot", "best.*")
    )


def _with_topic(
    bags: DataFrame, words: Sequence[Row], topics: Mapping[int, int], n_topics: int
) -> DataFrame:
    """Add the ``topic`` that has the most of a document's ``slots`` beyond its share of all the language's, if any."""
    uses = defaultdict(Counter)
    for word in words:
        uses[word.lang][topics[word.slot]] += word.n_docs
    shares = {
        lang: [own[topic] / own.total() for topic in range(n_topics)]
        for lang, own in uses.items()
    }
    own_shares = try_element_at(
        _json_literal(shares, "map<string, array<double>>"), col("lang")
    )
    by_slot = _slot_lookup_array(topics)
    rows = with_columns_evaluated_once(
        bags, shares=own_shares, held=transform("slots", lambda slot: by_slot[slot])
    )
    excess = ", ".join(
        f"size(held) * (1 - shares[{i}]) - size(array_remove(held, {i}))"
        for i in range(n_topics)
    )
    best = expr(
        "if(size(held) > 0, array_position(excess, array_max(excess)) - 1, NULL)"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(rows, excess=expr(f"array({excess})")), topic=best
    )


def _assign_word_topics(bags: DataFrame, words: Sequence[Row]) -> dict[int, int]:
    """For each slot, the topic whose documents use its word most often beyond their share of the language's uses."""
    uses = bags.filter("topic IS NOT NULL").select(
        "topic", explode("slots").alias("slot")
    )
    by_word = defaultdict(Counter)
    by_language = defaultdict(Counter)
    for topic, slot, count in uses.groupBy("topic", "slot").count().collect():
        by_word[slot][topic] = count
    for word in words:
        by_language[word.lang] += by_word[word.slot]

    def best(own: Counter, totals: Counter) -> int:
        return max(
            sorted(own),
            key=lambda topic: own[topic] * totals.total() - own.total() * totals[topic],
        )

    return {
        word.slot: best(by_word[word.slot], by_language[word.lang]) for word in words
    }


def _slot_lookup_array(values: Mapping[int, int]) -> Column:
    return _json_literal(
        [values.get(slot) for slot in range(max(values, default=0) + 1)], "array<int>"
    )


def _json_literal(value: list | dict, kind: str) -> Column:
    """A literal that the optimiser parses from one text, because a long list would cost a call to the JVM per item."""
    return from_json(lit(json.dumps(value)), kind)
