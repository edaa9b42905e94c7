"""Test line deduplication against a single-pass reference over the sorted corpus."""

import random

from pyspark.sql.functions import xxhash64

from mansard.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from mansard.llm.queries import repeated_lines
from tests.builders import evaluate_column_function
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "text", "n_removed_lines")


def brute_force_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank) - 2):
            indices, window = zip(*non_blank[start : start + 3], strict=True)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def test_merges_overlapping_windows_and_keeps_shorter_runs(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\n c\r\nd\ny\na\nb\nz\nb\nc\nd"),
        (3, "ab\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a\nb\nc\nd",
        "x\ny\na\nb\nz",
        "ab\nc\nd",
        "p\nq\nr",
    ]
    assert (result[2].removed_spans, result[2].n_lines, result[2].n_removed_lines) == (
        [(1, 6), (10, 13)],
        13,
        8,
    )


def test_random_lines_match_brute_force(spark, any_size):
    rng = random.Random(0)
    rows = [
        (i, "\n".join(rng.choices([*"abcdefgh", "", " a"], k=rng.randint(0, 25))))
        for i in range(120)
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select(*COLUMNS),
        brute_force_line_dedup(rows),
    )


def test_drops_only_null_id_duplicate_from_edge_case_rows(spark):
    rows = make_edge_case_rows("one\ntwo\nthree")
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = without_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for row in rows if row != (None, "one\ntwo\nthree")],
    )
    assert_clashing_columns_intact(deduped_df.collect())


def test_breaks_doc_id_ties_by_smaller_text_hash(spark):
    hashes = evaluate_column_function(spark, xxhash64, ["a\nb\nc\nx", "a\nb\nc\ny"])
    earlier, later = sorted(hashes, key=hashes.get)
    docs = documents(spark, [(1, later), (1, earlier)])
    assert_same_rows(without_repeated_lines(docs), [(1, earlier), (1, later[-1])])


def test_large_side_table_uses_salted_join_with_single_scan(
    spark, tmp_path, as_if_huge, capsys
):
    documents(spark, [(1, "a\nb\nc")] + [(2, "a\nb\nc\nd")] * 40).write.parquet(
        f"{tmp_path}/docs"
    )
    deduped_df = without_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1 and "_salt" in plan
    assert_same_rows(deduped_df, [(1, "a\nb\nc")] + [(2, "d")] * 40)


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_brute_force(spark, medium_tables, sample_rows):
    assert_same_rows(
        repeated_lines(spark, medium_tables).select(*COLUMNS),
        brute_force_line_dedup(sample_rows),
    )
