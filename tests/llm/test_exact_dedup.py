"""Check sort-based exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mansard.llm import exact_dedup
from mansard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from mansard.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.compare import DuckDBClient, assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    with_clashing_columns,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(rb"[\x20\x09-\x0D]+", b" ", (text or "").encode())].append(doc_id)
    for content, doc_ids in groups.items():
        doc_ids.sort(key=rank)
        for position, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), position == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Build a skewed corpus: a third are duplicates of one text, others share a long prefix or differ only in whitespace."""
    rng = random.Random(0)
    hot_text = generate_text(rng, 30)
    prefix = generate_text(rng, 20)
    texts = [
        hot_text.replace(" ", rng.choice([" ", "\t", " \r\n", "\v\f"]))
        for _ in range(200)
    ]
    texts += [f"{prefix} {rng.randrange(100)}" for _ in range(200)] + [
        generate_text(rng, 1) for _ in range(200)
    ]
    texts += [
        "a b",
        " a b",
        "a b ",
        "a b",
        "a\x1cb",
        "A b",
        "a b\0",
        "x" * 300_000 + "a",
        "x" * 300_000 + "b",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(hot_text),
        (None, "only without an id"),
        (None, "only without an id"),
    ]


@pytest.mark.parametrize("n_ranges", [1, 5, 60])
def test_groups_match_brute_force_for_any_range_partitioning(spark, rows, n_ranges):
    groups_df = find_exact_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), n_ranges=n_ranges
    )
    assert_same_rows(groups_df, brute_force_exact_dedup(rows))


def test_distinguishes_texts_by_bytes_when_routing_keys_collide(
    spark, rows, monkeypatch, as_if_huge
):
    monkeypatch.setattr(exact_dedup, "_route_of_group", lambda content: lit("same "))
    assert_same_rows(
        find_exact_duplicate_groups(documents(spark, rows), n_ranges=7),
        brute_force_exact_dedup(rows),
    )


def test_skewed_group_is_split_across_ranges_with_one_shuffle_and_no_python_udfs(
    spark, rows, tmp_path, capsys
):
    documents(spark, [row for row in rows if len(row[1] or "") < 1000]).write.parquet(
        f"{tmp_path}/docs"
    )
    runs_df = exact_dedup._assign_duplicate_runs(
        spark.read.parquet(f"{tmp_path}/docs"), lit(True), 20
    )
    runs_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert runs_df.agg(F.max("run_size")).first()[0] < 30


def test_deduplication_leaves_retained_rows_unchanged(spark):
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (None, "a b"),
        (5, None),
        (6, ""),
        (7, " "),
        (None, "c"),
    ]
    deduplicated_rows = drop_exact_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [(2, "a\nb"), (5, None), (7, " "), (None, "c")],
    )
    assert_clashing_columns_intact(deduplicated_rows)


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicate_groups(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )


def test_report_matches_duckdb_on_sample_corpus(spark, medium_tables):
    DuckDBClient(medium_tables).assert_matches(
        exact_copies(spark, medium_tables), EXACT_COPIES_SQL
    )
