"""The three classifiers, by their accuracy on held-out documents. Insults and junk are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mansard.llm.ftrl import TrainingExample, FtrlOptimizer, fit_temperature
from mansard.llm.kernels.character_grams import count_ngrams, softmax
from mansard.llm.kernels.characters import CodePointBatch
from mansard.llm.kernels.text_statistics import text_statistics
from mansard.llm.language import fit_language_model, identify_language
from mansard.llm.quality import drop_low_quality, fit_quality, score_quality
from mansard.llm.queries import (
    language_guesses,
    quality_scores,
    toxicity_scores,
    training_labels,
)
from mansard.llm.toxicity import fit_toxicity, score_toxicity
from mansard.llm.training import SampleLimits, is_held_out, labelled_sample
from mansard.workspace import ScratchSpace
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    sentences,
    table,
    with_clashing_columns,
)

INSULTS = ("grobnik", "zarfle", "blurgo")
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ra"),
    "bb": ("ka", "sch", "ün", "ra"),
    "cc": ("да", "ло", "ми"),
}


def make_multilingual_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def test_labelled_sample_is_bounded_balanced_and_reweighted(spark):
    invalid_rows = [(1000, "y"), (1001, "y"), (None, "y")]
    docs_df = documents(
        spark, [(i, "x" * 10) for i in (0, *range(1000))] + invalid_rows
    )
    labels_df = labels(
        spark,
        [(i, int(i < 100)) for i in range(1000)]
        + [(1000, 0), (1000, 1), (1001, None), (None, 1)],
    )
    with ScratchSpace(spark, "test") as scratch:
        sample = labelled_sample(
            docs_df, labels_df, SampleLimits(max_rows=150, max_bytes=1_000), scratch
        ).toPandas()
    assert (
        len(sample) == 100
        and set(sample.text) == {"x" * 10}
        and 35 < sample.label.sum() < 65
    )
    assert (sample.weight * sample.label).mean() == pytest.approx(0.1)


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = text_statistics(
        pa.array(["Go go go, 42!\n# #\n# #", ""])
    ).to_pylist()
    assert set(empty_stats.values()) == {0}
    assert stats == pytest.approx(
        {
            "n_words": 8,
            "mean_word_length": 14 / 8,
            "words_per_line": 8 / 3,
            "letter_share": 6 / 14,
            "upper_share": 1 / 6,
            "digit_share": 2 / 14,
            "symbol_share": 4 / 14,
            "end_marks_per_word": 1 / 8,
            "pauses_per_word": 1 / 8,
            "short_word_share": 1,
            "letterless_word_share": 5 / 8,
            "distinct_word_share": 5 / 8,
            "top_word_share": 4 / 8,
            "stutter_share": 3 / 8,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_quality_model_is_sparse_and_scores_match_summed_rule_weights(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: "spam " * len(text.split()),
    ]
    rows = [(i, " ".join(sentences(rng, rng.randint(2, 12)))) for i in range(400)]
    rows = [(i, text if i % 4 else rng.choice(corruptions)(text)) for i, text in rows]
    docs_df = with_clashing_columns(
        documents(spark, rows + make_edge_case_rows("Some text."))
    )
    model = fit_quality(
        docs_df, labels(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    )
    assert 0 < len(model.rules) == len(model.describe()) < 100

    scored_rows = score_quality(docs_df, model).collect()
    assert_clashing_columns_intact(scored_rows)
    assert all(
        row.predicted == (row.doc_id % 4 > 0)
        for row in scored_rows
        if row.doc_id in range(300, 400)
    )
    assert drop_low_quality(docs_df, model).count() == sum(
        row.predicted for row in scored_rows
    )
    for row in scored_rows:
        stats = text_statistics(pa.array([row.text or ""]))[0].as_py()
        matched_weights = [
            weight
            for rule, weight in model.rules
            if all(
                (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
            )
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )


def test_detects_toxic_sentences_from_document_level_labels(spark):
    rng, rows, toxic_by_id = random.Random(1), [], {}
    for doc_id in range(400):
        parts = sentences(rng, 3_000 if doc_id in (396, 397) else rng.randint(1, 20))
        if doc_id % 4 == 0:
            insult = rng.choice([str.upper, str.lower])(rng.choice(INSULTS))
            toxic_by_id[doc_id] = parts[rng.randrange(len(parts))] = (
                f"{generate_text(rng, 3)} 😀 {insult} {generate_text(rng, 2)}!"
            )
        rows.append((doc_id, " ".join(parts)))
    docs_df = with_clashing_columns(
        documents(spark, rows + make_edge_case_rows("Some text."))
    )
    model = fit_toxicity(
        docs_df, labels(spark, [(i, int(i in toxic_by_id)) for i in range(300)])
    )

    scored_rows = score_toxicity(docs_df, model).collect()
    assert_clashing_columns_intact(scored_rows)
    assert all(row.score == 0 for row in scored_rows if not (row.text or "").strip())
    for row in (row for row in scored_rows if row.doc_id not in range(300)):
        detected = [row.text[span.start : span.end] for span in row.offending_sentences]
        assert (row.predicted, detected) == (
            (1, [toxic_by_id[row.doc_id]]) if row.doc_id in toxic_by_id else (0, [])
        )

    toxic, clean, combined = model.judge(
        pa.array([toxic_by_id[0], "Kalo mira.", f"{toxic_by_id[0]} Kalo mira."])
    ).to_pylist()
    assert 1 - combined["score"] == pytest.approx(
        (1 - toxic["score"]) * (1 - clean["score"])
    )


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    texts = ["Abab, ab!", "", "12", " é"]
    features, counts, offsets = count_ngrams(CodePointBatch(pa.array(texts)))
    normalised = "abab ab "
    ngrams = [
        normalised[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalised) - n + 1)
    ]
    assert sorted(counts[: offsets[1]]) == sorted(map(ngrams.count, set(ngrams)))
    for index, text in enumerate(texts):
        assert list(count_ngrams(CodePointBatch(pa.array([text])))[0]) == list(
            features[offsets[index] : offsets[index + 1]]
        )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    examples = [
        TrainingExample(
            np.array([i % 3, rng.integers(3, 500)]), np.array([1.0, 0.2]), i % 3, 1.0
        )
        for i in range(600)
    ]
    weights = FtrlOptimizer(l1=0.5).fit(examples, 500, 3)
    assert list(weights[:3].argmax(axis=1)) == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    targets = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, targets, np.ones(len(logits))) == pytest.approx(
        4, rel=0.1
    )


def test_identifies_languages_and_returns_und_for_texts_without_letters(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, 30, LANGUAGES[lang]), lang)
        for i, lang in enumerate(rng.choices(list(LANGUAGES), k=300))
    ]
    edge_cases = [
        (doc_id, text, None) for doc_id, text in make_edge_case_rows("123 ... ́")
    ]
    model = fit_language_model(
        with_clashing_columns(
            make_multilingual_df(spark, rows[:200] + edge_cases + [(300, None, "aa")])
        )
    )

    predictions = identify_language(
        with_clashing_columns(make_multilingual_df(spark, rows[200:] + edge_cases)),
        model,
    ).collect()
    assert_clashing_columns_intact(predictions)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions
        if row.lang
    )
    for row in predictions:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )


@pytest.mark.parametrize("rows", [[], [(1, "Some text.", None), (2, None, None)]])
def test_models_predict_constants_without_labels(spark, rows):
    docs_df = make_multilingual_df(spark, rows)
    labels_df = labels(spark, [])
    assert [
        row.score
        for row in score_quality(docs_df, fit_quality(docs_df, labels_df)).collect()
    ] == [0.5] * len(rows)
    assert [
        row.predicted
        for row in score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    ] == [0] * len(rows)
    assert [
        row.lang_pred
        for row in identify_language(docs_df, fit_language_model(docs_df)).collect()
    ] == ["und"] * len(rows)


def test_training_labels_exclude_held_out_documents(spark, medium_tables):
    labels_df = training_labels(spark, medium_tables, "toxic")
    assert labels_df.count() > 0 == labels_df.where(is_held_out()).count()


@pytest.mark.parametrize(
    ("report", "source", "truth", "guess", "least_accuracy"),
    [
        (quality_scores, "labels", "quality", "predicted", 0.97),
        (toxicity_scores, "labels", "toxic", "predicted", 0.93),
        (language_guesses, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, medium_tables, sample_rows, report, source, truth, guess, least_accuracy
):
    scored = (
        report(spark, medium_tables)
        .select("doc_id", "held_out", "score", guess)
        .toPandas()
    )
    assert len(scored) == len(sample_rows) and scored.score.between(0, 1).all()
    labelled = scored[scored.held_out].merge(
        pq.read_table(f"{medium_tables}/{source}.parquet").to_pandas()
    )
    assert (labelled[truth] == labelled[guess]).mean() >= least_accuracy


def test_detects_toxic_documents_with_high_recall_and_precision(spark, large_tables):
    scored = (
        toxicity_scores(spark, large_tables)
        .where("held_out")
        .select("doc_id", "predicted")
        .toPandas()
    )
    labelled = scored.merge(pq.read_table(f"{large_tables}/labels.parquet").to_pandas())
    assert (
        labelled.predicted[labelled.toxic == 1].mean() >= 0.85
        and labelled.toxic[labelled.predicted == 1].mean() >= 0.9
    )


def test_toxicity_fit_keeps_all_features_of_large_insult_vocabulary(spark):
    insults = [
        "".join(letters) for letters in itertools.product("bcdfghjqwxyzéèàùç", repeat=3)
    ]
    rows = list(
        enumerate([f"{insult}!" for insult in insults] * 4 + ["Kalo mira."] * 40_000)
    )
    labels_df = labels(spark, [(doc_id, int("!" in text)) for doc_id, text in rows])
    model = fit_toxicity(
        documents(spark, rows), labels_df, SampleLimits(max_rows=60_000), n_steps=1
    )
    assert len(model.features) == len(insults) > 4_900
