"""Check index-based contamination search against a brute-force scan of every document."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from mansard.llm.decontamination import drop_contaminated, find_contamination
from mansard.llm.positional_index import PositionalIndex, as_term
from mansard.llm.queries import benchmark_overlap
from tests.builders import evaluate_column_function
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(rows, items, window, slop):
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for offset in range(max(len(words) - window + 1, 1) if words else 0):
            phrases_by_first_word[words[offset]].add(
                (item_id, tuple(words[offset : offset + window]))
            )
    for doc_id, text in rows:
        words, matches, exact_ids, near_ids = split_words(text), set(), set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                lookahead = enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                )
                ends = [
                    next(
                        (end for end, doc_word in lookahead if doc_word == target), None
                    )
                    for target in phrase
                ]
                if ends[-1]:
                    matches.add((start, ends[-1], ends[-1] - start - len(phrase)))
                    (exact_ids if ends[-1] - start == len(phrase) else near_ids).add(
                        item_id
                    )
        hit_positions = {
            position
            for start, end, skipped in matches
            if not skipped
            for position in range(start, end)
        }
        item_id_lists = sorted(exact_ids - {None}), sorted(
            near_ids - exact_ids - {None}
        )
        yield doc_id, len(words), len(hit_positions), bool(
            hit_positions
        ), *item_id_lists, sorted(matches)


def hash_item_ids(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def collect_results(report_df):
    return [
        (*row[:-1], list(map(tuple, row.matches)))
        for row in report_df.drop("doc_order", "doc_digest").collect()
    ]


def test_stored_index_records_every_word_position(spark, tmp_path):
    PositionalIndex.build(
        documents(spark, [(7, "Élan_VITAL, 3x élan"), (8, None)]),
        str(tmp_path / "index"),
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    assert_same_rows(index.documents.select("doc_id", "n_words"), [(7, 4), (8, 0)])
    terms = evaluate_column_function(
        spark, xxhash64, words := ["Élan", "vital", "3x", "élan"]
    )
    assert_same_rows(
        index.postings.select("position", "term"),
        enumerate(terms[word] for word in words),
    )


def test_lookup_skips_parquet_pages_of_other_terms(spark, tmp_path):
    rng = random.Random(0)
    words = [f"w{int(50_000 ** rng.random())}" for _ in range(600_000)]
    docs_df = documents(
        spark, [(i, " ".join(words[i : i + 1000])) for i in range(0, len(words), 1000)]
    )
    index = PositionalIndex.build(docs_df.coalesce(1), str(tmp_path / "index"))
    counts = Counter(words)
    query_terms = evaluate_column_function(
        spark, as_term, [min(counts, key=counts.get), "w100"]
    )
    terms_df = index.terms.filter(col("term").isin(*query_terms.values()))
    assert_same_rows(
        terms_df.select("term", "frequency"),
        [(term, counts[word]) for word, term in query_terms.items()],
    )

    postings_df = index.lookup(terms_df)
    doc_offsets = dict(index.documents.select("entry", "doc_id").collect())
    positions = sorted(
        doc_offsets[row.entry] + row.position for row in postings_df.collect()
    )
    assert positions == [
        position for position, word in enumerate(words) if word in query_terms
    ]
    scan = (
        postings_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
        .head()
    )
    assert 0 < scan.metrics().apply("numOutputRows").value() < len(words) / 5


@pytest.mark.parametrize(("slop", "huge"), [(0, False), (2, True)])
def test_matches_brute_force_on_small_vocabulary(spark, request, slop, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(slop)

    def make_text(n_words):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "c.", "É", "é", "rare"],
                [5, 3, 5, 3, 1, 1, 0.3],
                k=n_words,
            )
        )

    rows = [
        (i, make_text(rng.randint(0, 40))) for i in range(40)
    ] + make_edge_case_rows(make_text(30))
    items = [(i, make_text(rng.randint(3, 7))) for i in range(8)]
    items += [
        items[0],
        (8, "rare"),
        (9, None),
        (10, "..."),
        (None, "b é b"),
        (11, "a b unseen"),
    ]
    report_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=4, slop=slop
    )
    assert_same_rows(
        collect_results(report_df), brute_force_matches(rows, items, 4, slop)
    )


def test_drops_ten_word_overlap_and_keeps_nine_word_overlap(spark):
    item_words = [f"word{i}" for i in range(15)]
    ten_words = " ".join(item_words[2:12]).upper()
    nine_words = " ".join(item_words[:9])
    interrupted = " ".join(item_words).replace("7", "7 x")
    rows = [
        (1, f"{generate_text(random.Random(0), 50)}: {ten_words}!"),
        (1, nine_words),
        (2, interrupted),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(0, " ".join(item_words))])
    clean_rows = drop_contaminated(
        with_clashing_columns(docs_df), with_clashing_columns(benchmark_df)
    ).collect()
    assert_same_rows([row[:2] for row in clean_rows], rows[1:])
    assert_clashing_columns_intact(clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_tables(spark, rows, items):
    report_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        collect_results(report_df), brute_force_matches(rows, items, 10, 0)
    )


def test_report_matches_brute_force_on_sample_corpus(spark, medium_tables, sample_rows):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{medium_tables}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(exact_ids),
            hash_item_ids(exact_ids),
            is_contaminated,
            len(near_ids),
        )
        for doc_id, n_words, n_hits, is_contaminated, exact_ids, near_ids, _ in brute_force_matches(
            sample_rows, items, 10, 1
        )
    ]
    assert any(row[5] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_tables), expected)
