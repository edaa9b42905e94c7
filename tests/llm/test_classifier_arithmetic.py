"""Check the three classifiers' arithmetic against plain Python references. Toxic and low-quality data is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from mansard.llm import quality
from mansard.llm.ftrl import TrainingExample, FtrlOptimizer
from mansard.llm.kernels.character_grams import FEATURE_BITS
from mansard.llm.kernels.noisy_or import ToxicityModel, bags, fit_noisy_or, vocabularies
from mansard.llm.kernels.text_statistics import STATISTIC_NAMES
from mansard.llm.language import fit_language_model, identify_language
from mansard.llm.toxicity import score_toxicity
from tests.llm.corpora import documents, generate_text, table

SHORT_WORDS = ["zog", "urk", "ka", "lo"]


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def noisy_or(text, weights, bias):
    word_sets = [
        set(re.findall("[a-z]+", sentence.lower()))
        for sentence in re.split(r"[.!?\n]", text)
    ]
    return 1 - math.prod(
        1 - sigmoid(bias + sum(weights[word] for word in words))
        for words in word_sets
        if words
    )


@pytest.fixture(scope="module")
def short_texts():
    """Return random texts and their features. The words are too short to have stems, so each is a single feature."""
    rng = random.Random(0)
    tokens = [*SHORT_WORDS, "ZOG", ".", "!", "\n"]
    texts = [
        " ".join(rng.choices(tokens, [1, 1, 9, 9, 1, 4, 1, 1], k=rng.randrange(25)))
        for _ in range(400)
    ]
    return texts, np.concatenate(vocabularies(pa.array(SHORT_WORDS)).to_pylist())


def test_toxicity_score_is_noisy_or_of_sentence_scores(spark, short_texts):
    (texts, features), weights = short_texts, [5.0, 2.0, 0.0, 0.3]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)),
        ToxicityModel(features, np.array(weights), -4.0),
    )
    for row in scored_df.collect():
        assert row.score == pytest.approx(
            noisy_or(row.text, dict(zip(SHORT_WORDS, weights, strict=True)), -4.0)
        )


def test_noisy_or_fit_is_local_minimum_of_penalised_loss(short_texts):
    (texts, features), rng = short_texts, random.Random(1)
    labels = [
        int(rng.random() < noisy_or(text, Counter(zog=4, urk=2), -3)) for text in texts
    ]
    examples = pa.Table.from_struct_array(bags(features, pa.array(texts)))
    examples = examples.append_column("label", [labels]).append_column(
        "weight", [[1.0] * len(texts)]
    )
    model = fit_noisy_or(
        examples, features, evidence=np.full(len(features), 3.0), n_steps=400
    )

    def loss(params):
        scores = [
            noisy_or(text, dict(zip(SHORT_WORDS, params, strict=False)), params[-1])
            for text in texts
        ]
        log_loss = -sum(
            math.log(score if label else 1 - score)
            for score, label in zip(scores, labels, strict=True)
        )
        return log_loss + sum(params[:-1]) + 0.1 * abs(params[-1])

    weight_by_feature = dict(zip(model.features, model.weights, strict=True))
    fitted = np.array(
        [*(weight_by_feature.get(feature, 0) for feature in features), model.bias]
    )
    perturbed = [
        fitted + step * axis for axis in np.eye(len(fitted)) for step in (-0.05, 0.05)
    ]
    assert loss(fitted) <= min(
        loss(params) for params in perturbed if min(params[:-1]) >= 0
    )


def count_ngrams(text):
    letters = re.sub(r"[\W\d_]+", "\0", f"{text} ".lower()).lstrip("\0")
    counts = Counter()
    for start in range(len(letters)):
        hash_value = 0
        for letter in letters[start : start + 3]:
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(letter) + 1) * 0x9E3779B1 % 2**32
            )
            counts[hash_value >> 32 - FEATURE_BITS] += 1
    return counts


def test_language_prediction_is_softmax_over_tf_idf_and_ties_pick_first_language(spark):
    rng = random.Random(0)
    syllables = {"aa": ("ka", "lo", "ün"), "bb": ("ka", "lo", "да")}
    rows = [
        (i, f"{generate_text(rng, 3, syllables[lang]).title()}, 7", lang)
        for i, lang in enumerate(["bb", "aa"] * 40)
    ]
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    model = fit_language_model(docs_df)
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    idf = {
        ngram: 1 + math.log((1 + len(rows)) / (1 + count))
        for ngram, count in doc_freq.items()
    }

    for row in identify_language(docs_df, model).collect():
        tf_idf = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(row.text).items()
        }
        norm = math.hypot(*tf_idf.values())
        logits = model.bias + sum(
            value / norm * model.weights[model.rows[ngram]]
            for ngram, value in tf_idf.items()
        )
        exp_logits = dict(
            zip(model.languages, np.exp(logits / model.temperature), strict=True)
        )
        assert row.lang_pred == max(exp_logits, key=exp_logits.get)
        assert row.score == pytest.approx(
            max(exp_logits.values()) / sum(exp_logits.values()), rel=1e-4
        )
    zero_model = replace(model, weights=model.weights * 0, bias=model.bias * 0)
    assert set(
        identify_language(docs_df, zero_model).select("lang_pred", "score").collect()
    ) == {("aa", 0.5)}


def test_ftrl_weights_match_published_update_rule():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, l1=0.3)
    examples = [
        TrainingExample(
            rng.permutation(8)[:3], rng.random(3), i % 3, rng.uniform(0.5, 2)
        )
        for i in range(40)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def weight(*key):
        thresholded = math.copysign(max(abs(z[key]) - optimizer.l1, 0), z[key])
        return -thresholded / (
            (optimizer.beta + math.sqrt(n[key])) / optimizer.alpha + optimizer.l2
        )

    for features, values, label, sample_weight in examples * optimizer.epochs:
        exp_logits = [
            math.exp(
                sum(x * weight(i, c) for i, x in zip(features, values, strict=True))
            )
            for c in range(3)
        ]
        for i, x, c in (
            (i, x, c) for i, x in zip(features, values, strict=True) for c in range(3)
        ):
            gradient = (
                sample_weight * x * (exp_logits[c] / sum(exp_logits) - (c == label))
            )
            z[i, c] += gradient - (
                math.sqrt(n[i, c] + gradient**2) - math.sqrt(n[i, c])
            ) / optimizer.alpha * weight(i, c)
            n[i, c] += gradient**2
    expected = np.array([[weight(i, c) for c in range(3)] for i in range(8)])
    assert optimizer.fit(examples, 8, 3) == pytest.approx(expected, abs=1e-4)


def test_rules_match_tree_paths_and_weights_minimise_lasso_objective(
    spark, monkeypatch
):
    rng = random.Random(0)
    forests = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: forests.append(original_fit(*args)) or forests[0],
    )
    doc_stats = [{name: rng.random() for name in STATISTIC_NAMES} for _ in range(300)]
    rows = [
        (
            float(stats["letter_share"] + rng.random() > 2 * stats["digit_share"]),
            1.0,
            stats,
        )
        for stats in doc_stats
    ]
    stats_type = pa.struct(dict.fromkeys(STATISTIC_NAMES, pa.float64()))
    examples_df = table(
        spark, rows, label=pa.float64(), weight=pa.float64(), statistics=stats_type
    ).coalesce(1)
    rules = quality._generate_candidate_rules(examples_df, n_trees=2, depth=3)

    paths, path = set(), []
    for indent, index, op, threshold in re.findall(
        r"( +)\w+ \(feature (\d+) (\S+) (\S+)\)", forests[0].toDebugString
    ):
        path[len(indent) - 4 :] = [
            ((STATISTIC_NAMES[int(index)], op), float(threshold))
        ]
        paths.add(
            tuple(
                sorted(
                    (*condition, threshold)
                    for condition, threshold in dict(path).items()
                )
            )
        )
    assert set(rules) == paths

    def matches(rule, stats):
        return all(
            (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
        )

    model = quality._select_rules(examples_df, rules, penalty=0.01)
    weights = dict(model.rules)
    errors = [
        sigmoid(
            model.intercept + sum(w * matches(rule, stats) for rule, w in model.rules)
        )
        - y
        for y, _, stats in rows
    ]
    assert 0 < len(weights) < len(rules) and np.mean(errors) == pytest.approx(
        0, abs=1e-3
    )
    for rule in rules:
        gradient = np.mean(
            [
                error * matches(rule, stats)
                for error, stats in zip(errors, doc_stats, strict=True)
            ]
        )
        assert abs(gradient + 0.01 * np.sign(weights.get(rule, 0))) <= 1e-3 + 0.01 * (
            rule not in weights
        )
