"""The five stages together, on the small sample corpus with planted cases that are made up for the test."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from mansard.llm.queries import read_table
from mansard.workspace import materialize_to_parquet
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    sentences,
    with_clashing_columns,
)

JUNK, REPEATED_LINES, ORIGINAL, NEAR_COPY, LEAK = range(5000, 5005)


def corpus_folder(data_dir, small_tables, corpus):
    pq.write_table(corpus, data_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def planted(tmp_path, small_tables):
    base_corpus = pq.read_table(f"{small_tables}/documents.parquet")
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
        if row["quality"]
    }
    texts = [
        row["text"]
        for row in base_corpus.to_pylist()
        if row["doc_id"] in high_quality_ids and row["text"].count("\n") > 5
    ]
    benchmark_text = pq.read_table(f"{small_tables}/benchmark.parquet")["text"][
        0
    ].as_py()

    def reverse_words(text):
        """Reverse the words of each sentence, giving one line of prose that shares no passage with the input."""
        return " ".join(
            " ".join(sentence.split()[::-1]).capitalize() + "."
            for sentence in text.split(".")
            if sentence.split()
        )

    cases = {
        JUNK: "$$$ ".join(texts[0].split()),
        REPEATED_LINES: f"{reverse_words(texts[1])}\n{texts[1]}",
        ORIGINAL: reverse_words(texts[2]),
        NEAR_COPY: f"{reverse_words(texts[2])} End.",
        LEAK: f"{reverse_words(texts[3])} {benchmark_text}",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *cases.items(),
            *make_edge_case_rows(reverse_words(texts[4])),
        ]
    ]
    corpus = pa.concat_tables(
        [base_corpus, pa.Table.from_pylist(rows, base_corpus.schema)]
    )
    for name in CLASHING_NAMES:
        corpus = corpus.append_column(name, pa.repeat("mine", len(corpus)))
    return corpus_folder(tmp_path, small_tables, corpus)


def test_each_stage_removes_its_injected_case(spark, planted):
    docs = read_table(spark, planted, "documents")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage(spark, docs, planted), name)
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert_clashing_columns_intact(list(outputs[name].values()))

    remaining_cases = {
        name: sorted(rows.keys() & range(JUNK, LEAK + 1))
        for name, rows in outputs.items()
    }
    assert (
        remaining_cases["quality"]
        == remaining_cases["line_dedup"]
        == [REPEATED_LINES, ORIGINAL, NEAR_COPY, LEAK]
    )
    assert "\n" not in outputs["line_dedup"][REPEATED_LINES].text
    assert all(
        row.n_chars == len(row.text)
        for row in outputs["line_dedup"].values()
        if row.text
    )
    assert remaining_cases["near_dedup"] == [REPEATED_LINES, ORIGINAL, LEAK]
    assert remaining_cases["decontamination"] == [REPEATED_LINES, ORIGINAL]
    assert len(outputs["decontamination"]) > 140
    assert (
        outputs["mixing"]
        and outputs["mixing"].keys() < outputs["decontamination"].keys()
    )


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(
    spark, tmp_path, any_size
):
    rng = random.Random(0)
    lines = sentences(rng, 40)
    body = sentences(rng, 60)
    footer = sentences(rng, 3)
    near_duplicate = [*lines[:20], *sentences(rng, 3), *lines[23:]]
    texts = {
        1: lines,
        2: near_duplicate,
        3: footer,
        4: body + footer,
        5: [*sentences(rng, 20), *lines[:10]],
        6: [" ".join(body)],
    }
    documents(spark, [(i, "\n".join(text)) for i, text in texts.items()]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = str(tmp_path)
    line_deduped_df = materialize_to_parquet(
        corpus_pipeline.deduplicate_lines(
            spark, read_table(spark, data_dir, "documents"), data_dir
        ),
        "cut",
    )
    assert line_deduped_df.filter("doc_id = 2").first().text == "\n".join(
        near_duplicate[20:23]
    )
    near_deduped_df = corpus_pipeline.deduplicate_documents(
        spark, line_deduped_df, data_dir
    )
    assert_same_rows(near_deduped_df, line_deduped_df.filter("doc_id IN (1, 3, 4, 5)"))


TEXT = "\n".join(sentences(random.Random(5), 6))
EDGE_CASE_ROWS = make_edge_case_rows(TEXT)
ROWS_WITHOUT_LAST_DUPLICATE = [row for row in EDGE_CASE_ROWS if row != (None, TEXT)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("line_dedup", ROWS_WITHOUT_LAST_DUPLICATE),
        ("near_dedup", set(ROWS_WITHOUT_LAST_DUPLICATE)),
        ("decontamination", EDGE_CASE_ROWS),
    ],
    ids=["line_dedup", "near_dedup", "decontamination"],
)
def test_filter_stage_handles_edge_case_rows_in_isolation(
    spark, small_tables, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), small_tables
    ).collect()
    assert_same_rows([row[:2] for row in result], expected)
    assert_clashing_columns_intact(result)


def test_quality_stage_filters_identical_texts_consistently_regardless_of_id(
    spark, planted
):
    docs = read_table(spark, planted, "documents")
    result = corpus_pipeline.keep_good_quality(spark, docs, planted).collect()
    accepted_texts = {row.text or "" for row in result}
    assert_same_rows(
        result, [row for row in docs.collect() if (row.text or "") in accepted_texts]
    )
    assert sum(row.doc_id in (9003, None) for row in result) >= 3


def test_mixing_stage_samples_duplicates_consistently_and_treats_null_as_category(
    spark, small_tables
):
    rows = EDGE_CASE_ROWS + [(doc_id, None) for doc_id in range(200)] * 2
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(("source", "lang", "topic"), lit(None).cast("string"))
    )
    mix = corpus_pipeline.mix_sources(
        spark, with_clashing_columns(docs), small_tables
    ).collect()
    assert_clashing_columns_intact(mix)
    sampled = {row[:2] for row in mix}
    assert_same_rows([row[:2] for row in mix], [row for row in rows if row in sampled])
    assert 70 < len(sampled) < 140 and [row.rate for row in mix] == pytest.approx(
        [0.5] * len(mix)
    )


def test_empty_corpus(spark, tmp_path, small_tables):
    empty_corpus = pq.read_table(f"{small_tables}/documents.parquet").slice(0, 0)
    assert (
        corpus_pipeline.run(
            spark, corpus_folder(tmp_path, small_tables, empty_corpus)
        ).collect()
        == []
    )
