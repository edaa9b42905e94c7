"""Compare the skew-handling operators with reference implementations, using synthetic data with a hot key."""

import math
import random
import statistics
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, spark_partition_id

from mansard.operators import trimming
from mansard.operators.components import connected_components, label_components
from mansard.operators.edit_distance import pairs_within_two_edits
from mansard.operators.joins import join_lookup, join_salted, size_in_bytes
from mansard.operators.ordering import sort_rows
from mansard.operators.quantiles import exact_median, exact_quantiles
from mansard.operators.running import running_totals, with_previous
from mansard.operators.sampling import stratified_sample
from tests import brute_force
from tests.builders import column, frame
from tests.compare import assert_same_rows


@pytest.fixture
def dice():
    return random.Random(7)


def test_quantiles_are_exact(spark, any_size, dice):
    groups = {
        "spread": [dice.lognormvariate(9, 0.3) for _ in range(500)],
        "dense": [1e4 + dice.random() * 1e-6 for _ in range(301)],
        "adjacent": [1.0, math.nextafter(1.0, 2)] * 50,
        "copies": [7.0] * 200 + [1.0, 9.0],
        "signed": [dice.gauss(0, 1e-3) for _ in range(100)] + [0.0, -1e300, 1e300],
        "single": [3.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("spread", None),
        ("empty", None),
    ]
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "greatest": 1.0}
    df = frame(spark, rows, "key string, value double").repartition(3)
    result = exact_quantiles(
        df, ["key"], "value", quantiles, sums={"positive": "if(value > 0, 1, 0)"}
    ).collect()
    assert {row.key: row[1:3] for row in result} == {
        key: (len(v), sum(x > 0 for x in v)) for key, v in groups.items()
    }
    for row in result:
        assert row[3:] == pytest.approx(
            np.quantile(groups[row.key], list(quantiles.values())), rel=1e-14, abs=0
        )


def test_median_handles_no_grouping_keys_and_empty_input(spark):
    assert exact_median(spark.range(4), [], "id", "median").collect() == [(4, 1.5)]
    assert exact_median(spark.range(0), [], "id", "median").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, any_size, dice, how):
    df = frame(
        spark,
        [(dice.choice([0, None, dice.randrange(30)]), n) for n in range(200)],
        "key long, n long",
    )
    lookup_df = frame(
        spark,
        [(key, str(key)) for key in (None, *range(0, 40, 2))],
        "key long, name string",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_matches_plain_join(spark, any_size, dice):
    left_df = frame(
        spark,
        [(dice.choice([0, None, dice.randrange(9)]), n) for n in range(200)],
        "key long, n long",
    )
    right_df = frame(spark, [(n % 7, n) for n in range(20)], "key long, m long")
    assert_same_rows(
        join_salted(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df, keys_df: join_lookup(df, keys_df, ["key"], "left"),
        lambda df, keys_df: join_salted(df, keys_df, ["key"]),
        lambda df, _: running_totals(df, ["key"], ["id"], ["id"]),
        lambda df, _: with_previous(df, ["key"], ["id"], {"before": "id"}),
        lambda df, _: sort_rows(df.drop("id"), ["key"]),
    ],
    ids=["lookup", "salted", "totals", "previous", "sorted copies"],
)
def test_hot_key_is_split_across_partitions(spark, as_if_huge, operator, hot_key):
    df = spark.range(0, 2000, 1, 8).selectExpr(
        "id", f"if(id % 10 = 0, id, {hot_key}) AS key"
    )
    result = operator(df, spark.range(2000).toDF("key"))
    assert (
        max(
            Counter(
                column(result.withColumn("task", spark_partition_id()), "task")
            ).values()
        )
        < 1800
    )


def test_size_in_bytes_counts_strings_and_nested_values(spark):
    df = frame(
        spark,
        [("é" * 500, [{"x": 1.0}] * 100), (None, None)],
        "name string, edges array<struct<x: double>>",
    )
    assert 1800 < df.select(size_in_bytes(df)).first()[0] < 5000
    map_df = df.selectExpr("map('name', name) AS properties")
    assert 1000 < map_df.select(size_in_bytes(map_df)).first()[0] < 1300


def test_running_totals_continue_across_partitions(spark, several_tasks, dice):
    rows = [
        (key, n, dice.randrange(5))
        for key, size in (("hot", 300), (None, 20), ("a", 1))
        for n in range(size)
    ]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        sums = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]
    df = frame(spark, dice.sample(rows, len(rows)), "key string, n long, weight long")
    assert_same_rows(running_totals(df, ["key"], ["n"], ["weight"]), expected)


def test_previous_row_is_found_across_partitions(spark, several_tasks, dice):
    sizes = {"a": 1, "hot": 300, None: 90, "z": 2}
    rows = [
        (key, n, dice.choice([None, n]))
        for key, size in sizes.items()
        for n in range(size)
    ]
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in pairwise([("", 0, 0), *rows])
    ]
    df = frame(spark, dice.sample(rows, len(rows)), "key string, n long, value long")
    assert_same_rows(with_previous(df, ["key"], ["n"], {"before": "value"}), expected)


def test_connected_components_handle_long_chains_and_stars(spark, any_size, dice):
    nodes = dice.sample(range(400), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:300])]
    edges += [(dice.choice(nodes[300:]), dice.choice(nodes[300:])) for _ in range(40)]
    edges += [edges[0][::-1], (nodes[-1], nodes[-1])]
    labelled_df = label_components(
        spark.range(400),
        "id",
        frame(spark, edges, "a long, b long"),
        [F.min("id"), count("*")],
    )
    expected = [
        (node, min(members), len(members))
        for node, members in brute_force.components(nodes, edges).items()
    ]
    assert_same_rows(labelled_df, expected)


@pytest.mark.parametrize("groups", [[], ["abcde", "xy"]])
def test_small_graphs_are_not_coalesced_to_one_partition(spark, monkeypatch, groups):
    edges_df = frame(
        spark,
        [("z", "z"), *(edge for group in groups for edge in pairwise(group))],
        "a string, b string",
    )
    for method in ("coalesce", "mapInArrow"):
        monkeypatch.setattr(
            type(edges_df), method, lambda *_: pytest.fail("The edges were gathered.")
        )
    components = (
        connected_components(edges_df)
        .groupBy("leader")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted("".join(sorted(nodes)) for _, nodes in components) == groups


def test_finds_all_pairs_within_edit_distance_two(spark, dice):
    def add_typos(text):
        for _ in range(dice.randrange(1, 4)):
            index = dice.randrange(len(text) + 1)
            text = (
                text[:index]
                + dice.choice(["", "A", "B", " "])
                + text[index + dice.randrange(2) :]
            )
        return text

    short_texts = {
        "".join(letters)
        for length in range(6)
        for letters in product("AB", repeat=length)
    }
    streets = [
        "".join(dice.choices("ABCD ", k=dice.randrange(6, 40))) for _ in range(100)
    ] + ["AB C" * 400]
    texts = short_texts | set(streets)
    probes = short_texts | {add_typos(street) for street in streets for _ in range(10)}
    expected = duckdb.execute(
        "SELECT a, b, levenshtein(a, b) AS edits FROM unnest(?) AS p(a), unnest(?) AS t(b) WHERE edits <= 2",
        [list(probes), list(texts)],
    ).fetchall()
    dfs = [
        frame(spark, [(text,) for text in side], "text string")
        for side in (probes, texts)
    ]
    assert_same_rows(pairs_within_two_edits(*dfs, [], "text"), expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, any_size, dice):
    sizes = {"hot": 1000, "even": 40, "over": 21, "single": 1}
    rows = [
        (stratum, f"{stratum}{n}")
        for stratum, size in sizes.items()
        for n in range(size)
    ]
    first_df, second_df = (
        stratified_sample(
            frame(spark, dice.sample(rows, len(rows)), "stratum string, id string"),
            ["stratum"],
            "id",
            20,
        )
        for _ in range(2)
    )
    sampled_rows = first_df.collect()
    assert Counter(row.stratum for row in set(sampled_rows)) == {
        "hot": 50,
        "even": 2,
        "over": 2,
        "single": 1,
    }
    assert sum(row.weight for row in sampled_rows) == len(rows)
    assert_same_rows(second_df, sampled_rows)


@pytest.mark.parametrize("buckets", [trimming.BUCKETS, 4], ids=["fine", "coarse"])
def test_outlier_trimming_matches_iterative_sigma_clipping(
    spark, monkeypatch, dice, buckets
):
    def sigma_clip(values, n_rounds=0):
        logs = [math.log(value) for value in values]
        mean = statistics.mean(logs)
        stddev = statistics.pstdev(logs)
        inliers = [
            value
            for value, log in zip(values, logs, strict=True)
            if abs(log - mean) <= 3 * stddev
        ]
        if len(inliers) < len(values):
            return sigma_clip(inliers, n_rounds + 1)
        return (
            len(inliers),
            n_rounds,
            min(inliers),
            max(inliers),
            statistics.mean(inliers),
        )

    groups = {
        "heavy tails": [
            math.exp(9 + dice.gauss(0, 0.1) * dice.expovariate(1)) for _ in range(2000)
        ],
        "staircase": [1000.0] * 30
        + [1000 * math.exp(3 / 2**step) for step in range(30)],
        "equal": [12345.6] * 77,
        "single": [5000.0],
    }
    monkeypatch.setattr(trimming, "BUCKETS", buckets)
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    result = trimming.trim_log_outliers(df, ["key"], "x", 3)
    assert_same_rows(
        result,
        [(key, len(values), *sigma_clip(values)) for key, values in groups.items()],
    )
    assert max(column(result, "n_rounds")) > 15


def test_lookup_join_filters_unmatched_rows_before_counting_and_shuffling(
    spark, as_if_huge, monkeypatch
):
    left_df = spark.range(20_000).selectExpr(
        "id", "nullif(string(id DIV 2), '7') AS key"
    )
    lookup_df = spark.range(0, 10_000, 100).selectExpr(
        "string(id) AS key", "id AS value"
    )
    group_by_inputs = []
    original_group_by = type(left_df).groupBy
    with monkeypatch.context() as patch:
        patch.setattr(
            type(left_df),
            "groupBy",
            lambda df, *keys: group_by_inputs.append(df)
            or original_group_by(df, *keys),
        )
        joined_df = join_lookup(left_df, lookup_df, ["key"])
    assert max(df.count() for df in group_by_inputs) < 2000
    assert_same_rows(joined_df, left_df.join(lookup_df, "key"))


def test_large_lookup_join_matches_int_keys_to_long_keys(spark, as_if_huge):
    df = spark.range(100).selectExpr("int(id) AS id")
    lookup_df = spark.range(0, 100, 10)
    assert sorted(column(join_lookup(df, lookup_df, ["id"]), "id")) == list(
        range(0, 100, 10)
    )
