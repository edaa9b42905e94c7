"""Test Strassen multiplication, top-k heaps and hard negative mining against pure Python references."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mansard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from mansard.llm.kernels.heaps import NO_SCORE, TopKHeaps
from mansard.llm.kernels.strassen import multiply
from tests.compare import assert_same_rows
from tests.llm.corpora import table, with_clashing_columns

SIDES = st.integers(1, 20)


def make_vectors_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def brute_force_negatives(rows, is_anchor, config=MiningConfig()):
    valid = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            entry = label, [math.floor(config.scale * x) for x in vector]
            valid[vec_id] = min(valid.get(vec_id, entry), entry)
    for anchor in filter(is_anchor, valid):
        label, vector = valid[anchor]
        scores = {
            other: sum(x * y for x, y in zip(vector, other_vec, strict=False))
            for other, (_, other_vec) in valid.items()
        }
        ranking = sorted(
            valid.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranking if valid[other][0] == label][
            : config.n_positives
        ]:
            low, high = (
                config.lowest_percent * scores[positive],
                config.highest_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranking
                if valid[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.n_negatives], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


@settings(deadline=None, max_examples=60)
@given(SIDES, SIDES, SIDES, st.integers(2, 5))
def test_multiply_is_exact_beyond_double_precision_for_any_shape(
    n_rows, inner_dim, n_columns, leaf_size
):
    rng = np.random.default_rng(inner_dim)
    left = rng.integers(-(2**29), 2**29, (n_rows, inner_dim))
    right = rng.integers(-(2**29), 2**29, (inner_dim, n_columns))
    assert (
        multiply(left, right, leaf_size).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_multiply_tolerates_intermediate_overflow():
    large = np.full((2, 2), 2**62)
    assert (
        multiply(large, np.eye(2, dtype=np.int64), leaf_side=1).tolist()
        == large.tolist()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 10, 200])
def test_heaps_keep_top_k_regardless_of_merge_order(size):
    rng = np.random.default_rng(size)
    scores = np.where(
        rng.random((30, 120)) < 0.3, NO_SCORE, rng.integers(-6, 6, (30, 120))
    )
    heaps = TopKHeaps(30, size)
    ids = np.arange(-60, 60)
    for columns in np.sort(rng.permutation(120).reshape(8, 15)):
        heaps.offer(np.arange(30), scores[:, columns], ids[columns])
    ranked = [
        sorted(
            (-score, vec_id)
            for score, vec_id in zip(row, ids, strict=True)
            if score != NO_SCORE
        )
        for row in scores
    ]
    expected = [
        (heap, vec_id, -negated)
        for heap, entries in enumerate(ranked)
        for negated, vec_id in entries[:size]
    ]
    assert sorted(zip(*heaps.entries(), strict=True)) == sorted(expected)


@pytest.mark.parametrize(
    "block_values", [2**22, 70 * 400], ids=["few blocks", "many blocks"]
)
def test_triplets_match_brute_force(spark, block_values):
    rng = random.Random(0)
    config = MiningConfig(block_values=block_values)
    rows = [
        (i, [rng.gauss(0, 0.1) for _ in range(67)], rng.randrange(3))
        for i in range(-50, 450)
    ]
    rows += [(i, rows[0][1], rng.randrange(3)) for i in range(450, 700)]
    triplets = mine_hard_negatives(
        make_vectors_df(spark, rows), col("vec_id") % 5 == 0, config
    )
    assert triplets.dtypes[2] == ("rank", "int") and triplets.count() > 5000
    assert_same_rows(
        triplets, brute_force_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    )


def test_handles_edge_case_rows_ties_and_score_bounds(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0, 7.0], 0),
        (2, [0.0], 0),
        (3, [-5.0], 0),
        (4, [3.0], 7),
        (5, [], 1),
    ]
    rows += [
        (10 + i, [x], 1)
        for i, x in enumerate([29.9, 30.0, 90.9, 91.0, 60.0, 60.0, -2.0])
    ]
    rows += [
        (20, [50.0], 1),
        (20, [50.0], 1),
        (20, [55.0], 2),
        (21, [70.0, math.nan], 1),
        (22, [70.0, None], 1),
    ]
    rows += [(23, [-math.inf], 1), (24, None, 1), (25, [70.0], None), (None, [70.0], 1)]
    input_df = with_clashing_columns(
        make_vectors_df(spark, rows).withColumnRenamed("label", "own")
    ).drop("label")
    config = MiningConfig(scale=1, block_values=40)
    triplets = mine_hard_negatives(
        input_df.withColumnRenamed("own", "label"), lit(True), config
    ).collect()
    assert_same_rows(triplets, brute_force_negatives(rows, lambda _: True, config))
    first_anchor_rows = sorted(
        (row.positive_id, row["rank"], row.negative_id)
        for row in triplets
        if row.anchor_id == 0
    )
    assert first_anchor_rows == [
        (1, 1, 12),
        (1, 2, 14),
        (1, 3, 15),
        (1, 4, 20),
        (1, 5, 11),
        (2, 1, 5),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_no_triplets_without_rows_anchors_or_second_label(spark, rows):
    assert (
        mine_hard_negatives(make_vectors_df(spark, rows), col("vec_id") == 0).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(ValueError, match="exceed 64 bits"):
        mine_hard_negatives(make_vectors_df(spark, [(0, [1e30], 0)]), lit(True))
