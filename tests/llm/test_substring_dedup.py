"""Test substring deduplication against a brute-force dictionary of all byte windows."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mansard.llm.kernels.bucket_refinement import sort_suffixes
from mansard.llm.kernels.parcels import Exchange
from mansard.llm.queries import repeated_substrings
from mansard.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    with_clashing_columns,
)


def brute_force_substring_dedup(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_rank_by_window = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank(row[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_rank_by_window.setdefault(
                data[start : start + width], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, kept_bytes


def collect_results(df):
    return [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=70), min_size=1, max_size=5), st.integers(8, 50))
def test_bucket_refinement_sorts_suffixes_by_prefix(strings, depth):
    data = "".join(strings).encode()
    starts = np.cumsum([0, *map(len, strings)])
    suffixes, pointers = sort_suffixes(
        np.frombuffer(data, np.uint8), np.diff(starts), depth
    )
    expected = [
        position
        for start, end in pairwise(starts)
        for position in range(start, end - depth + 1)
    ]
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == expected and prefixes == sorted(prefixes)
    assert list(pointers) == [prefixes.index(prefix) for prefix in prefixes]


def test_matches_require_fifty_bytes_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefghij", k=100))
    rows = [
        (1, passage[:60]),
        (2, passage[60:]),
        (3, f"[{passage[:49]}]"),
        (4, f"<{passage[:50]}>"),
        (5, passage[30:]),
    ]
    result = remove_repeated_substrings(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_same_rows(result.select("doc_id", "text"), [*rows[:3], (4, "<>"), rows[4]])


def test_batches_per_sender_are_bounded_by_fan_out():
    rows = pa.table({"block": np.zeros(100_000, np.int64), "shard": np.arange(100_000)})
    exchange = Exchange(
        rows.schema, "block", "shard", n_senders=1, n_receivers=len(rows), fan_out=64
    )
    batches = exchange.pack(rows)
    assert (
        exchange.n_levels == 3
        and len(batches) <= 64
        and exchange.open(batches).sort_by("shard") == rows
    )
    assert len(exchange.pack(exchange.open(batches.slice(0, 1)), level=2)) <= 64


@pytest.mark.parametrize(
    ("width", "division"),
    [
        (50, {}),
        (50, {"block_bytes": 3_000, "crowded_above": 3}),
        (50, {"block_bytes": 3_000, "fan_out": 3}),
        (9, {}),
    ],
)
def test_edge_case_and_repetitive_rows_match_brute_force(spark, width, division):
    rng = random.Random(1)
    passages = [generate_text(rng, rng.randint(6, 30)) for _ in range(8)] + [
        "a" * 300,
        "ab" * 90,
        "é" * 40,
    ]
    rows = [
        (
            i,
            generate_text(rng, i % 9).join(rng.choices(passages, k=3))
            + generate_text(rng, 9),
        )
        for i in range(150)
    ]
    rows += [
        (200, generate_text(rng, 20) * 3),
        *make_edge_case_rows(generate_text(rng, 40)),
    ]
    result = remove_repeated_substrings(
        with_clashing_columns(documents(spark, rows)), width, **division
    )
    assert_same_rows(collect_results(result), brute_force_substring_dedup(rows, width))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "short"), (2, "short")]]
)
def test_handles_empty_input_and_short_documents(spark, rows):
    assert_same_rows(
        collect_results(remove_repeated_substrings(documents(spark, rows))),
        brute_force_substring_dedup(rows, 50),
    )


def test_sample_corpus_report_matches_brute_force(spark, medium_tables, sample_rows):
    reference_rows = brute_force_substring_dedup(sample_rows, 50)
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(repeated_substrings(spark, medium_tables), expected)
