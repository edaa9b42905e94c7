"""The sharded trie against one that lists every prefix. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from mansard.llm.kernels import trie_shards
from mansard.llm.prefix_trie import build_prefix_trie, collect_turns
from tests.compare import assert_same_rows
from tests.llm.corpora import table, with_clashing_columns

TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
REPORT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def make_conversations_df(spark, rows):
    return table(spark, rows, conv_id=pa.int64(), turns=TURNS_TYPE)


def brute_force_trie(rows):
    ids_by_prefix = defaultdict(list)
    ids_by_full_path = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in rows:
        if conv_id is not None:
            path = tuple((role or "", text or "") for role, text in turns or ())
            ids_by_full_path[path].append(conv_id)
            for depth in range(len(path) + 1):
                ids_by_prefix[path[:depth]].append(conv_id)
    for node in ids_by_prefix.keys() - {()}:
        children[node[:-1]].append(node)
    for node, conv_ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        yield (
            min(conv_ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode().split())
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(
                ",".join(map(str, sorted(ids_by_full_path[node]))).encode()
            ).hexdigest(),
        )


@pytest.fixture(scope="module")
def rows():
    """Return conversations: a third are identical, others branch often or share a prefix longer than a shard split key."""
    rng = random.Random(0)
    turn_pool = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", " a\tb c\n"),
        (None, None),
        ("", ""),
    ]
    long_path = [("user", f"step {i}") for i in range(70)]
    paths = [rng.choices(turn_pool, k=rng.randrange(6)) for _ in range(300)] + [
        turn_pool[:3]
    ] * 170
    paths += [
        long_path[: rng.randint(62, 70)] + rng.choices(turn_pool, k=rng.randrange(2))
        for _ in range(25)
    ]
    paths += [
        None,
        [("a:", "b")],
        [("a", ":b")],
        *([("user", "word " * 100_000 + suffix)] for suffix in "aab"),
    ]
    ids = rng.sample(range(-300, 2000), len(paths) - 1) + [2**63 - 1]
    return [*zip(ids, paths, strict=True), (ids[0], paths[0]), (None, turn_pool)]


@pytest.mark.parametrize("n_shards", [1, 4, 90])
def test_nodes_match_brute_force_regardless_of_shard_boundaries(spark, rows, n_shards):
    trie = build_prefix_trie(
        with_clashing_columns(make_conversations_df(spark, rows)), n_shards=n_shards
    )
    assert_same_rows(
        trie.with_ending_digests().select(*REPORT_COLUMNS), brute_force_trie(rows)
    )


def test_endings_per_row_are_capped_and_nodes_reference_parents(
    spark, rows, monkeypatch, as_if_huge
):
    monkeypatch.setattr(trie_shards, "ENDINGS_PER_ROW", 7)
    trie = build_prefix_trie(make_conversations_df(spark, rows), n_shards=10)
    assert_same_rows(
        trie.with_ending_digests().select(*REPORT_COLUMNS), brute_force_trie(rows)
    )
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] == 7
    nodes = {row.node: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent][2:4] == (row.parent_conv_id, row.depth - 1)
        for row in nodes.values()
        if row.depth
    )


def test_heavily_duplicated_conversation_is_spread_across_shards(spark):
    trie = build_prefix_trie(
        make_conversations_df(spark, [(i, [("user", "a b")]) for i in range(100)]),
        n_shards=10,
    )
    assert sorted(row.conv_ids for row in trie.endings.collect()) == [
        [*range(i, i + 10)] for i in range(0, 100, 10)
    ]
    assert_same_rows(
        trie.nodes.select(*REPORT_COLUMNS[:-1]),
        [(0, 0, None, 100, 1, 1, 198), (0, 1, 0, 100, 0, 1, 198)],
    )


def test_collect_turns_sorts_nulls_first_and_breaks_ties_by_role_and_text(spark):
    rows = [
        (1, 10, "b", "x"),
        (1, 2, "b", "y"),
        (1, 2, "a", "z"),
        (1, None, None, None),
        (None, 0, "a", "lost"),
    ]
    rows += [(2, 0, "a", "twice")] * 2
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    turns_by_conv = {
        row.conv_id: row.turns
        for row in collect_turns(with_clashing_columns(turns_df)).collect()
    }
    assert turns_by_conv == {
        1: [("", ""), ("a", "z"), ("b", "y"), ("b", "x")],
        2: [("a", "twice")] * 2,
    }


def test_empty_input(spark):
    assert (
        build_prefix_trie(make_conversations_df(spark, []))
        .with_ending_digests()
        .collect()
        == []
    )
