"""Test Merkle trees against a hashlib reference, and diffs against known edits."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from mansard.llm.fingerprints import (
    diff_trees,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    sentences,
    table,
    with_clashing_columns,
)


def digest(*parts):
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()


def split_sentences(line):
    return re.findall(r"[^.!?]{1,160}[.!?]*|[.!?]+", line)


def paragraph_hash(line):
    return digest(
        "paragraph",
        *(f"{digest(sentence)}{len(sentence)}" for sentence in split_sentences(line)),
    )


def split_sections(text):
    """Return the lines of each section, keyed by the index of its first line."""
    lines = (text or "").split("\n")
    start = 0
    sections = {}
    for end, line in enumerate(lines, start=1):
        if not line or paragraph_hash(line) < "2" or end == len(lines):
            sections[start], start = tuple(lines[start:end]), end
    return sections


def compute_root_hash(text):
    return digest(
        "root",
        *(
            digest("section", *map(paragraph_hash, lines))
            for lines in split_sections(text).values()
        ),
    )


def reference_similarity(left, right):
    left_set, right_set = (
        {s for line in (text or "").split("\n") for s in split_sentences(line)}
        for text in (left, right)
    )
    total_chars = sum(map(len, [*left_set, *right_set]))
    return (
        1
        if (left or "") == (right or "")
        else 2 * sum(map(len, left_set & right_set)) / max(total_chars, 1)
    )


def reference_diff(before, after):
    """Return the sections and paragraphs that differ, comparing text instead of hashes."""

    def find_unmatched(blocks, other_blocks):
        remaining = Counter(other_blocks.values())
        for start, content in sorted(blocks.items()):
            remaining[content] -= 1
            if remaining[content] < 0:
                yield start, content

    def diff_blocks(old, new):
        return dict(find_unmatched(old, new)), dict(find_unmatched(new, old))

    def to_edit_spans(old, new):
        changes = {"removed": old, "added": new}
        return sorted(
            (start, len(lines), change)
            for change, blocks in changes.items()
            for start, lines in blocks.items()
        )

    sections = diff_blocks(split_sections(before), split_sections(after))
    lines = [
        {n: (line,) for start in blocks for n, line in enumerate(blocks[start], start)}
        for blocks in sections
    ]
    return to_edit_spans(*sections), to_edit_spans(*diff_blocks(*lines))


def test_tree_diff_and_similarity_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [*sentences(rng, 12), "", " ".join(sentences(rng, 3))]
    pairs = [
        (text, f"Inserted.\n{(text or '')[:-9]}")
        for _, text in make_edge_case_rows("One.\n\nOne.\n\n")
    ] + [(None, "")]
    for _ in range(200):
        lines = rng.choices(line_pool, k=rng.randrange(40))
        edit_at = rng.randrange(40)
        edited = (
            lines[:edit_at]
            + rng.choices(line_pool, k=rng.randrange(4))
            + lines[edit_at + rng.randrange(4) :]
        )
        pairs.append(("\n".join(lines), "\n".join(edited)))
    texts = table(spark, pairs, before=pa.string(), after=pa.string())
    trees = texts.withColumns(
        {
            "old": build_merkle_tree(col("before")),
            "new": build_merkle_tree(col("after")),
        }
    )
    result = trees.select(
        "before",
        "after",
        diff_trees(trees.old, trees.new),
        tree_similarity(trees.old, trees.new),
    )
    for before, after, diff, similarity in result.collect():
        assert diff == reference_diff(before, after) and similarity == pytest.approx(
            reference_similarity(before, after)
        )


def test_locates_edit_in_long_text_with_clashing_columns(spark):
    lines = sentences(random.Random(1), 6_000)
    texts = ["\n".join(lines), "\n".join(lines[:5_000] + lines[5_001:])]
    before, after = (
        with_fingerprints(with_clashing_columns(documents(spark, [(1, text)])))
        for text in texts
    )
    edits = locate_edits(before, after).filter("level = 'paragraph'")
    assert edits.collect() == [(1, "paragraph", "removed", 5_000, 1)]


def test_root_hashes_match_only_for_equal_texts(spark):
    similar_texts = [
        "a.b",
        "a.\nb",
        "a.b\n",
        "\na.b",
        "b.a",
        "A.b",
        "a. b",
        "a..b",
        "\n",
        "x" * 500,
        "x" * 501,
    ]
    rows = list(enumerate(similar_texts)) + make_edge_case_rows("One. Two!\n\nThree?")
    result = (
        with_fingerprints(with_clashing_columns(documents(spark, rows)))
        .drop("tree")
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row.fingerprint) for row in result],
        [(i, compute_root_hash(text)) for i, text in rows],
    )
    assert len({row.fingerprint for row in result}) == len(
        {text or "" for _, text in rows}
    )
    assert_clashing_columns_intact(result)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        (None, "", 1),
        ("", "\n", 0),
        ("", "a.", 0),
        ("abc.def.", "abc.xyz.", 0.5),
        ("abc.\nde.", "abc.", 8 / 11),
    ],
)
def test_similarity_is_fraction_of_characters_in_shared_sentences(
    spark, left, right, expected
):
    pair = table(spark, [(left, right)], left=pa.string(), right=pa.string())
    trees = pair.select(
        *(build_merkle_tree(col(name)).alias(name) for name in pair.columns)
    )
    assert trees.select(tree_similarity(col("left"), col("right"))).first()[
        0
    ] == pytest.approx(expected)


def test_locates_edits_without_flagging_unchanged_sections(spark):
    lines = sentences(random.Random(0), 200)
    edited = [*lines[:10], "Inserted.", *lines[10:150], "Replaced.", *lines[151:]]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (3, "a\na"),
        (4, "gone"),
        (5, "p\nq"),
        (None, "x"),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "same"),
        (2, "same"),
        (3, "a"),
        (5, "q\np"),
        (None, "y"),
    ]
    edits = locate_edits(
        *(with_fingerprints(documents(spark, rows)) for rows in (before, after))
    ).collect()

    paragraph_edits = [
        (row.doc_id, row.change, row.first_line)
        for row in edits
        if row.level == "paragraph"
    ]
    added = [(1, "added", 10), (1, "added", 151)]
    removed = [(1, "removed", 150), (3, "removed", 1), (4, "removed", 0)]
    assert sorted(paragraph_edits) == added + removed
    assert {row.doc_id for row in edits if row.level == "document"} == {1, 3, 4, 5}
    assert (
        sum(
            row.n_lines
            for row in edits
            if (row.doc_id, row.level, row.change) == (1, "section", "added")
        )
        < 70
    )


def test_empty_input(spark):
    empty_df = with_fingerprints(documents(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
