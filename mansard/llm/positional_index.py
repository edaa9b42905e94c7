"""A positional inverted index with exact phrase and proximity search, using only built-in Spark functions.

The index consists of three Parquet tables: documents, terms with their frequencies, and postings. Postings are
partitioned by document, so writing them needs no shuffle and a frequent term's posting list is spread over all files.

Within each file, postings are clustered by ``shelf``, a term partition id derived from the frequency tier and hash
bucket. A lookup filters on its terms' partitions, and Parquet's page index skips the rest. Looking up rare terms
therefore reads none of the long posting lists, and a single phrase query reads only a few percent of the index.

Text is split into words on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.
A term is a word's 64-bit hash, which is much cheaper to store and look up than the string.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from mansard.llm.documents import doc_key_columns, text_or_empty
from mansard.llm.side_tables import SideTable
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import fits_broadcast, join_lookup, join_salted
from mansard.workspace import ScratchSpace

# List characters individually: Java regexes check single characters with a lookup table but ranges sequentially.
_SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Terms are dictionary-encoded, with a dictionary large enough for a row group's vocabulary. Entries and positions
# are delta-encoded. Only the statistics on the shelf column are useful for page skipping.
_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
    "parquet.enable.dictionary#term": True,
    "parquet.dictionary.page.size": 16 * 2**20,
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.column.statistics.enabled#{name}": False
        for name in ("term", "entry", "position")
    },
}
# A term in tier t has a relative frequency above 1 / 2^(t+1), so fewer than 2^18 terms fall outside the last tier,
# regardless of corpus size.
_MAX_TIER = 18
_SHELVES_PER_TIER, _SHELVES_OF_LAST_TIER = 8, 64
_POSTING_COLUMNS = ("entry", "position", "term")
_CANDIDATE_KEY = ("entry", "phrase", "origin")


def split_words(text: Column) -> Column:
    """Split text into words, preserving case."""
    return array_remove(split(text, _SEPARATORS), "")


def as_term(word: Column) -> Column:
    """Return the 64-bit hash of a word after lowercasing only the ASCII letters A-Z."""
    is_ascii = octet_length(word) == length(word)
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowercased))


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index that is built once and can be searched repeatedly.

    ``documents`` has each input row's ``entry`` number, ``doc_id``, ``doc_digest`` and ``n_words``. ``terms`` has each
    ``term``'s ``frequency`` and partition id ``shelf``. ``postings`` has the ``shelf``, ``entry``, ``position`` and
    ``term`` of each word occurrence.
    """

    documents: DataFrame
    terms: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Build the index in a new directory, scanning the texts once. Null or empty texts have no postings."""
        spark = docs.sparkSession
        terms = transform(split_words(text_or_empty()), as_term).alias("terms")
        tokenized = docs.select(
            monotonically_increasing_id().alias("entry"),
            "doc_id",
            *doc_key_columns(),
            terms,
        )
        with ScratchSpace(spark, "terms") as scratch:
            with_word_counts = tokenized.withColumn(
                "n_words", size("terms").cast("long")
            )
            entries, metrics = scratch.measured(
                with_word_counts, words=F.sum("n_words")
            )
            entries.select("entry", "doc_id", "doc_digest", "n_words").write.parquet(
                f"{path}/documents"
            )

            words = entries.select(
                "entry", posexplode("terms").alias("position", "term")
            )
            frequencies = words.groupBy("term").agg(count("*").alias("frequency"))
            tier = least(
                floor(log2((metrics["words"] or 0) / col("frequency"))), lit(_MAX_TIER)
            )
            frequencies.withColumn("shelf", _partition_id(tier)).write.parquet(
                f"{path}/terms"
            )

            frequent_terms = spark.read.parquet(f"{path}/terms").filter(
                col("shelf") < _MAX_TIER * _SHELVES_PER_TIER
            )
            partition_id = coalesce("shelf", _partition_id(lit(_MAX_TIER))).alias(
                "shelf"
            )
            postings = words.join(broadcast(frequent_terms), "term", "left").select(
                partition_id, *_POSTING_COLUMNS
            )
            postings.sortWithinPartitions("shelf").write.options(
                **_WRITE_OPTIONS
            ).parquet(f"{path}/postings")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("documents", "terms", "postings")
            )
        )

    def lookup(self, terms: DataFrame) -> DataFrame:
        """Return the postings for ``terms``, reading only the term partitions listed in its ``shelf`` column."""
        query_terms = SideTable.of(terms.select("term", "shelf").distinct())
        partition_ids = query_terms.rows.agg(collect_set("shelf")).first()[0]
        pruned_postings = self.postings.filter(
            _partition_range_filter(partition_ids)
        ).select(*_POSTING_COLUMNS)
        return query_terms.joined_to(pruned_postings, ["term"]).select(
            *_POSTING_COLUMNS
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find where the ``terms`` of each ``phrase`` occur in order, with at most ``slop`` other words among them.

        ``phrases`` has one row per phrase. The result has one row per ``entry``, ``phrase`` and ``start``, with the
        earliest ``end`` (exclusive) and ``n_skipped``, which is 0 for an exact match.

        Candidate start positions are the postings of a phrase's rarest term minus that term's offset. They are
        intersected with the postings of the second rarest term, fetched in the same lookup. A second lookup fetches
        the other terms of phrases that still have candidates, and matching runs only on the candidate documents.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        slots = SideTable.of(
            phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        )
        plans = SideTable.of(
            _order_slots_by_frequency(
                slots, join_lookup(self.terms, slots.distinct("term"), ["term"])
            )
        )
        with ScratchSpace(phrases.sparkSession, "rare-postings") as scratch:
            rare_postings = scratch.table(
                self.lookup(plans.rows.select(inline(F.slice("slots", 1, 2))))
            )
            candidates = SideTable.of(
                _intersect_rarest(rare_postings, plans.rows, slop)
            )

        candidate_plans = plans.joined_to(candidates.distinct("phrase"), ["phrase"])
        candidate_docs = SideTable.of(candidates.distinct("entry"))
        # An entry is a single document and never a hot key, so even a shuffle join reads the postings only once.
        entries = (
            broadcast(candidate_docs.rows)
            if fits_broadcast(candidate_docs.size)
            else candidate_docs.rows.hint("merge")
        )
        candidate_postings = self.lookup(candidate_plans.select(inline("slots"))).join(
            entries, "entry"
        )
        expected_terms = plans.joined_to(candidates.rows, ["phrase"]).select(
            *_CANDIDATE_KEY,
            size("slots").alias("length"),
            col("slots")[0]["offset"].alias("anchor"),
            inline("slots"),
        )
        return _match_phrases(
            _expand_positions(expected_terms, slop).join(
                candidate_postings, list(_POSTING_COLUMNS)
            ),
            slop,
        )


def _partition_id(tier: Column) -> Column:
    n_buckets = when(tier < _MAX_TIER, _SHELVES_PER_TIER).otherwise(
        _SHELVES_OF_LAST_TIER
    )
    return (tier * _SHELVES_PER_TIER + pmod("term", n_buckets)).cast("int")


def _partition_range_filter(partition_ids: Iterable[int]) -> Column:
    """Build a predicate from contiguous ranges, because Parquet pushdown reduces a long IN list to its min and max."""
    unique_ids = set(partition_ids)
    starts, ends = (
        sorted(pid for pid in unique_ids if pid + step not in unique_ids)
        for step in (-1, 1)
    )
    ranges = [
        f"(shelf >= {start} AND shelf <= {end})"
        for start, end in zip(starts, ends, strict=True)
    ]
    return expr(" OR ".join(ranges) or "false")


def _intersect_rarest(postings: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """Return the candidate positions where a phrase's two rarest terms match. A one-word phrase uses its term twice."""
    second_slot = coalesce(get("slots", 1), get("slots", 0))
    term_pairs = plans.select(
        "phrase",
        col("slots")[0]["term"].alias("term"),
        col("slots")[0]["offset"].alias("anchor"),
        second_slot["term"].alias("second_term"),
        second_slot["offset"].alias("offset"),
    )
    pair_table = SideTable.of(term_pairs)
    if fits_broadcast(pair_table.size):
        anchor_postings = postings.join(broadcast(pair_table.rows), "term")
    else:
        anchor_postings = join_salted(postings, pair_table.rows, ["term"])
    expected_terms = anchor_postings.selectExpr(
        "entry",
        "phrase",
        "position - anchor AS origin",
        "anchor",
        "offset",
        "second_term AS term",
    )
    return (
        _expand_positions(expected_terms, slop)
        .join(postings, list(_POSTING_COLUMNS), "left_semi")
        .select(*_CANDIDATE_KEY)
        .distinct()
    )


def _order_slots_by_frequency(slots: SideTable, terms: DataFrame) -> DataFrame:
    """Sort each phrase's ``slots`` by posting list length, dropping phrases that contain an unindexed term."""
    with_frequencies = join_lookup(slots.rows, terms, ["term"], "left").fillna(
        {"frequency": 0}
    )
    sorted_slots = sort_array(
        collect_list(struct("frequency", "offset", "term", "shelf"))
    )
    return (
        with_frequencies.groupBy("phrase")
        .agg(sorted_slots.alias("slots"))
        .filter("slots[0].frequency > 0")
        .coalesce(slots.n_tasks)
    )


def _expand_positions(expected_terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into every allowed ``position``. Skipped words ``shift`` it away from the rarest term."""
    max_shift = signum(col("offset") - col("anchor")).cast("int") * slop
    shifted = expected_terms.withColumn("shift", explode(sequence(lit(0), max_shift)))
    return shifted.withColumn("position", expr("origin + offset + shift"))


def _match_phrases(term_hits: DataFrame, slop: int) -> DataFrame:
    """Greedily match each candidate's terms from left to right, taking the nearest occurrence of the next term.

    Each hit is packed into one integer, ``offset * width + shift + slop``, because structs are much slower to collect
    and sort.
    """
    width = 2 * slop + 1
    hits = expr(f"sort_array(collect_list(offset * {width} + shift + {slop})) AS hits")
    candidate_hits = (
        term_hits.groupBy(*_CANDIDATE_KEY, "length")
        .agg(hits)
        .filter("size(hits) >= length")
    )
    starts = candidate_hits.withColumn(
        "first", explode(F.filter("hits", lambda hit: hit < width))
    )

    is_next_term = (
        f"hit >= so_far + {width} AND hit DIV {width} = so_far DIV {width} + 1"
    )
    chains = with_columns_evaluated_once(
        starts,
        last=expr(
            f"aggregate(hits, first, (so_far, hit) -> if({is_next_term}, hit, so_far))"
        ),
    )
    matches = (
        chains.filter(f"last DIV {width} = length - 1")
        .withColumns(
            {
                "start": expr(f"origin + first - {slop}"),
                "n_skipped": expr(f"last % {width} - first"),
            }
        )
        .filter(col("n_skipped") <= slop)
    )
    shortest_matches = matches.groupBy("entry", "phrase", "start", "length").agg(
        F.min("n_skipped").alias("n_skipped")
    )
    return shortest_matches.selectExpr(
        "entry", "phrase", "start", "start + length + n_skipped AS end", "n_skipped"
    )
