"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from mansard.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from mansard.llm.queries import near_duplicates
from mansard.llm.star_components import star_components
from mansard.workspace import ScratchSpace
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    table,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    def is_similar(a, b):
        passes_size_filter = a and 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        )
        return passes_size_filter and 100 * len(a & b) >= threshold_pct * len(a | b)

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    )
    components = find_components(range(len(rows)), edges)
    for index, (doc_id, _) in enumerate(rows):
        component_id = min((rows[member][0] for member in components[index]), key=rank)
        yield doc_id, len(shingle_sets[index]), component_id, component_id == doc_id


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def test_star_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 260)
    edges = [
        *pairwise(nodes[:101]),
        *((nodes[101], leaf) for leaf in nodes[101:250]),
        nodes[250:252],
    ]
    with ScratchSpace(spark, "test") as scratch:
        result = star_components(
            table(spark, edges * 2, left=pa.int64(), right=pa.int64()), scratch
        ).collect()
    components = find_components(nodes, edges)
    assert_same_rows(
        result,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    rows = [
        (1, make_text(0, 102)),
        (2, make_text(0, 87)),
        (3, make_text(0, 75)),
        (4, make_text(500, 602)),
        (5, make_text(500, 586)),
    ]
    rows += [(6, "Two\tWORDS"), (7, " two words\n"), (8, "É"), (9, "é")]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(3, 0.85)
    ).select("doc_id", "component_id")
    assert dict(groups.collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
        8: 8,
        9: 9,
    }


@pytest.mark.parametrize("cell_size", [256, 3])
def test_duplicates_boilerplate_and_edge_case_rows_match_brute_force(spark, cell_size):
    rng = random.Random(2)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(50)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(40)
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *make_edge_case_rows(generate_text(rng, 30)),
    ]
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)),
        SimilarityConfig(cell_size=cell_size),
    )
    assert_same_rows(groups.select(*COLUMNS), brute_force_near_dedup(rows, 5, 80))


def test_tiled_comparison_finds_pairs_split_across_cells(spark, as_if_huge):
    """With a single band and a cell size of 1, the first comparison pass misses half of these pairs."""
    rng = random.Random(3)
    originals = [generate_text(rng, 2_000) for _ in range(20)]
    rows = list(enumerate(originals + [f"{text} more" for text in originals]))
    config = SimilarityConfig(
        threshold=0.99, rows_per_band=1, miss_probability=0.02, cell_size=1
    )
    assert config.hasher().bands == 1
    groups = near_duplicate_groups(documents(spark, rows), config)
    assert_same_rows(groups.select(*COLUMNS), brute_force_near_dedup(rows, 5, 99))


def test_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(rng, text, 1)),
        (None, text),
        (7, other_text),
        (8, ""),
        (8, ""),
        (9, None),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(5, text), (7, other_text), (8, ""), (8, ""), (9, None)],
    )
    assert_clashing_columns_intact(result)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_brute_force(spark, medium_tables, sample_rows):
    assert_same_rows(
        near_duplicates(spark, medium_tables),
        brute_force_near_dedup(sample_rows, 3, 85),
    )
