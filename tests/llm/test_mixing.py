"""Test raking (iterative proportional fitting) against NumPy, and samples against their target shares."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import mix_sources
from mansard.llm import mixing
from mansard.llm.mixing import TemperedTarget, plan_mix, rake, sample_mix
from mansard.llm.queries import source_mix
from mansard.llm.topics import with_tokens_and_topic
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

TARGETS = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 1, "fr": 1},
    "topic": {"x": 3, "y": 1},
}


def profiles(spark, rows):
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(TARGETS, pa.string()),
        n_tokens=pa.int64(),
    )


def test_rates_match_numpy_raking_and_sample_meets_targets(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [3 if source == "web" else 1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice("xyy" if lang == "fr" else "xy"),
                rng.randint(1, 100),
            )
        )
    plan = plan_mix(profiles(spark, rows), TARGETS).toPandas()

    tokens = plan.groupby(list(TARGETS)).n_tokens.sum().to_numpy().reshape(3, 2, 2)
    fitted = tokens.astype(float)
    for axis, target in list(enumerate(TARGETS.values())) * 100:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape([target[value] for value in sorted(target)], marginal.shape)
            / marginal
        )
    rates = plan.groupby(list(TARGETS)).rate.first().to_numpy()
    assert rates == pytest.approx(
        (fitted / tokens).ravel() / (fitted / tokens).max(), rel=2e-3
    )

    sampled_tokens = plan.n_tokens * plan.n_copies
    assert set(plan.n_copies) == {0, 1}
    for name, target in TARGETS.items():
        shares = {
            value: weight / sum(target.values()) for value, weight in target.items()
        }
        assert (
            sampled_tokens.groupby(plan[name]).sum() / sampled_tokens.sum()
        ).to_dict() == pytest.approx(shares, abs=0.025)


def test_token_budget_upsamples_documents_and_handles_edge_case_rows(spark, any_size):
    rows = [
        (1, "a", "en", "x", 10),
        (1, "a", "en", "x", 10),
        (2, None, None, None, 10),
        (None, None, "en", "x", None),
    ]
    rows += [(3, "unlisted", "en", "x", 10), (4, "hollow", "en", "x", -5)]
    targets = {"source": {"a": 2, "unknown": 3, "hollow": 9, "absent": 9}}
    mix = sample_mix(
        with_clashing_columns(profiles(spark, rows)), targets, token_budget=50
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.rate) for row in mix],
        [(1, 1.0)] * 2 + [(2, 3.0)] * 3 + [(None, 3.0)] * 3,
    )
    assert_clashing_columns_intact(mix)


def test_conflicting_targets_are_logged(spark, caplog):
    docs = profiles(spark, [(1, "web", "en", "x", 5), (2, "books", "fr", "x", 5)])
    cells = rake(
        docs,
        {"source": {"web": 9, "books": 1}, "lang": TemperedTarget(0)},
        max_sweeps=2,
    ).collect()
    assert [cell.share for cell in cells] == pytest.approx([0.5, 0.5]) and min(
        cell.misfit for cell in cells
    ) > 0.1
    assert "still missed" in caplog.text


@pytest.mark.parametrize("own_tokens", [1_999, 9_999_999])
def test_nearly_monolingual_sources_meet_targets(spark, caplog, own_tokens):
    """The misfit plateaus while the small cells grow, which takes over 50 sweeps for the more skewed sources."""
    rows = [(1, "web", "en", "x", 9 * own_tokens), (2, "web", "fr", "x", 9)]
    rows += [(3, "books", "fr", "x", own_tokens), (4, "books", "en", "x", 1)]
    plan = plan_mix(profiles(spark, rows)).toPandas()
    shares = plan.n_tokens * plan.rate / (plan.n_tokens * plan.rate).sum()
    assert shares[plan.source == "books"].sum() == pytest.approx(0.25, rel=1e-4)
    lang_weights = plan.groupby("lang").n_tokens.sum() ** 0.7
    assert shares[plan.lang == "fr"].sum() == pytest.approx(
        lang_weights["fr"] / lang_weights.sum(), rel=1e-4
    )
    assert plan.misfit.max() <= 1e-4 and "still missed" not in caplog.text


def test_conflicting_targets_terminate_without_max_sweeps_and_report_misfit_per_row(
    spark, caplog
):
    docs = profiles(
        spark,
        [
            (1, "web", "en", "x", 5),
            (2, "books", "fr", "x", 5),
            (3, "books", "en", "x", 5),
        ],
    )
    plan = (
        plan_mix(docs, {"source": {"web": 9, "books": 1}, "lang": TemperedTarget(0)})
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rate for row in plan] == pytest.approx([1, 1, 0], abs=1e-4)
    assert [row.misfit for row in plan] == pytest.approx([4 / 9, 4, 4], rel=1e-3)
    assert "still missed" in caplog.text


def test_outlier_document_does_not_limit_mix_size_or_get_upsampled(spark, tmp_path):
    rows = [(doc_id, "word " * 50, "web", "en") for doc_id in range(2000)] + [
        (2000, "word " * 10, None, "en")
    ]
    docs = table(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(("text", "source", "lang"), pa.string()),
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = source_mix(spark, str(tmp_path)).toPandas().set_index("doc_id")
    expected_tokens = plan.n_tokens * plan.rate
    assert expected_tokens.sum() == pytest.approx(100_010 / 2)
    assert plan.rate[2000] == pytest.approx(0.5)

    mix = mix_sources(spark, docs, str(tmp_path)).toPandas()
    assert mix.n_tokens.sum() == pytest.approx(100_010 / 2, rel=0.07)
    assert mix.doc_id.value_counts().to_dict() == plan.n_copies[plan.sampled].to_dict()


def test_rare_values_are_pooled_before_tempering(spark):
    rows = [(0, "web", "en", "x", 9_000)] + [
        (i, f"stray {i}", "en", "x", 5 + 10 * (i % 2)) for i in range(1, 101)
    ]
    shares = {
        row.cell[0]: row.share
        for row in rake(
            profiles(spark, rows), {"source": TemperedTarget(0.5)}
        ).collect()
    }
    assert [shares[name] for name in ("web", "stray 1", "stray 2")] == pytest.approx(
        [0.75, 0.00375, 0.00125]
    )


def test_topics_are_tempered_within_their_language(spark, caplog):
    rows = [
        (1, "web", "en", "a", 800),
        (2, "web", "en", "b", 100),
        (3, "web", "fr", "c", 100),
    ]
    cells = rake(
        profiles(spark, rows),
        {"lang": {"en": 3, "fr": 2}, "topic": TemperedTarget(0, within="lang")},
    ).collect()
    assert {row.cell[1]: row.share for row in cells} == pytest.approx(
        {"a": 0.3, "b": 0.3, "c": 0.4}
    )
    assert "still missed" not in caplog.text


def test_single_row_raking_matches_distributed_raking(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (
            i,
            *(rng.choice(list(target)) for target in TARGETS.values()),
            10 ** rng.randrange(5),
        )
        for i in range(14)
    ]
    single_row_result = rake(profiles(spark, rows), TARGETS, max_sweeps=4).collect()
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_ROW", 0)
    assert_same_rows(
        rake(profiles(spark, rows), TARGETS, max_sweeps=4), single_row_result
    )


def test_thousands_of_sweeps_run_in_few_spark_jobs(spark, monkeypatch):
    """These targets are met only as one cell tends to zero, so the misfit decays as 1 / sweeps."""
    calls, original_sweep = [], mixing._sweep
    monkeypatch.setattr(
        mixing, "_sweep", lambda *args: calls.append(1) or original_sweep(*args)
    )
    docs = profiles(
        spark,
        [
            (1, "web", "en", "x", 5),
            (2, "books", "fr", "x", 5),
            (3, "books", "en", "x", 5),
        ],
    )
    cells = rake(
        docs, {"source": TemperedTarget(0), "lang": TemperedTarget(0)}
    ).collect()
    assert max(cell.misfit for cell in cells) <= 1e-4 and len(calls) <= 5


def test_empty_input(spark):
    assert sample_mix(profiles(spark, [])).collect() == []


def test_recovers_synthetic_topics_per_language(spark):
    rng, rows, true_labels = random.Random(0), [], {}
    for doc_id in range(900):
        lang, topic = true_labels[doc_id] = rng.choice(["en", "fr", None]), rng.choice(
            "abc"
        )
        words = [f"{topic}{rng.randrange(60)}" for _ in range(20)] + [
            f"any{rng.randrange(200)}" for _ in range(10)
        ]
        rows.append((doc_id, "The, " + " ".join(words).upper(), lang))
    rows += [(doc_id, text, "de") for doc_id, text in make_edge_case_rows("A1 a2.")]
    docs = with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    )
    result = with_tokens_and_topic(docs).collect()
    assert_clashing_columns_intact(result)

    label_counts = defaultdict(Counter)
    for row in result:
        assert row.n_tokens == len(
            re.findall(r"[0-9a-z\x80-\U0010ffff]+", (row.text or "").lower())
        )
        assert row.n_tokens or row.topic == "general"
        label_counts[row.topic][true_labels.get(row.doc_id)] += 1
    assert len(result) == len(rows) and sum(
        max(counts.values()) for counts in label_counts.values()
    ) > 0.97 * len(rows)


def test_uses_existing_topic_and_token_count_columns(spark, tmp_path):
    docs = profiles(spark, [(1, "web", "en", "mine", 1000), (2, "web", "en", None, 10)])
    docs = docs.withColumn("text", lit("a b"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    common, rare = source_mix(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (common.topic, common.n_tokens) == (
        "mine",
        1000,
    ) and rare.rate / common.rate == pytest.approx(100**0.1)
    assert {row.topic for row in mix_sources(spark, docs, str(tmp_path)).collect()} <= {
        "mine",
        None,
    }
    assert_same_rows(
        with_tokens_and_topic(docs.drop("n_tokens")).select("topic", "n_tokens"),
        [("mine", 2), (None, 2)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_topic_defaults_to_general_without_common_words_or_language(spark, rows):
    assert [
        row.topic for row in with_tokens_and_topic(documents(spark, rows)).collect()
    ] == ["general"] * len(rows)


def test_sample_corpus_report_meets_tempered_targets(spark, medium_tables, sample_rows):
    plan = source_mix(spark, medium_tables).toPandas()
    expected_tokens = plan.n_tokens * plan.rate
    assert plan.probability.equals(plan.rate.clip(upper=1))
    assert len(plan) == len(sample_rows) and expected_tokens.sum() == pytest.approx(
        plan.n_tokens.sum() / 2
    )
    assert plan.topic.value_counts(normalize=True).max() < 0.25

    def compute_tempered_shares(pdf, column, exponent):
        raw_shares = pdf.groupby(column).n_tokens.sum() / pdf.n_tokens.sum()
        rare = raw_shares[raw_shares < 0.005]
        weights = raw_shares[raw_shares >= 0.005] ** exponent
        rare_total = rare.sum()
        rare_target = (
            rare_total
            if rare_total <= 0.005
            else rare_total**exponent / (rare_total**exponent + weights.sum())
        )
        return Counter(
            dict(rare_target * rare / rare.sum())
            | dict((1 - rare_target) * weights / weights.sum())
        )

    targets = {
        "source": compute_tempered_shares(plan, "source", 0.5),
        "lang": compute_tempered_shares(plan, "lang", 0.7),
        "topic": Counter(),
    }
    for lang, group in plan.groupby("lang"):
        for name, share in compute_tempered_shares(group, "topic", 0.9).items():
            targets["topic"][name] += targets["lang"][lang] * share
    for name, shares in targets.items():
        actual_shares = (
            expected_tokens.groupby(plan[name]).sum() / expected_tokens.sum()
        )
        assert dict(actual_shares) == pytest.approx(shares, rel=1e-3)
