"""Tests for the projection, filter, ordering and summary operators."""

import math

import pytest

from mansard.operators import columns, filters, ordering, summary
from tests.builders import column, frame


def test_select_required_matches_exact_names_and_reports_all_missing(spark):
    df = frame(spark, [("1", "2")], "iris string, `a.b c` string")
    assert columns.select_required(df, ["a.b c", "iris"]).collect() == [("2", "1")]
    with pytest.raises(columns.MissingColumnsError) as exc_info:
        columns.select_required(df, ["IRIS", "iris", "annee"])
    assert exc_info.value.missing == ["IRIS", "annee"]


@pytest.mark.parametrize(
    "step",
    [
        lambda df: columns.rename_columns(df, {"absent": "b"}),
        lambda df: columns.drop_columns(df, ["absent"]),
        lambda df: columns.copy_column(df, "absent", "b"),
    ],
    ids=["rename", "drop", "copy"],
)
def test_column_operators_raise_on_missing_column(spark, step):
    with pytest.raises(columns.MissingColumnsError):
        step(spark.range(1))


def test_optional_columns_are_skipped_when_absent(spark):
    df = frame(spark, [("1", "2")], "a string, b string")
    assert columns.select_existing(df, ["b", "A", "a"]).columns == ["b", "a"]
    assert columns.if_column_present(df, "c", lambda df: df.limit(0)) is df
    assert columns.if_column_present(df, "a", lambda df: df.limit(0)).isEmpty()


def test_renames_apply_simultaneously_and_integer_constants_are_bigint(spark):
    swapped_df = columns.rename_columns(
        frame(spark, [("1", "2")], "a string, b string"), {"a": "b", "b": "a"}
    )
    with_year_df = columns.with_constant(swapped_df, "annee", 2021)
    assert with_year_df.dtypes == [
        ("b", "string"),
        ("a", "string"),
        ("annee", "bigint"),
    ]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = frame(spark, [("1", "2")], "a string, b string")
    second_df = frame(spark, [("3", "4")], "c string, a string")
    rows = columns.union_by_name([first_df, second_df, first_df]).collect()
    assert rows == [("1", "2", None), ("4", None, "3"), ("1", "2", None)]


def test_null_markers_are_matched_exactly(spark):
    df = frame(
        spark,
        [(text,) for text in ("NA", "", "#N/A N/A", "na", " NA", "ns")],
        "text string",
    )
    assert column(columns.null_missing_words(df), "text") == [
        None,
        None,
        None,
        "na",
        " NA",
        "ns",
    ]


def test_split_lat_lon_parses_each_coordinate_independently(spark):
    expected = [
        ("48.85, 2.35", 48.85, 2.35),
        ("48.85,", 48.85, None),
        ("x,2.35", None, 2.35),
        ("48,85, 2,35", None, None),
        ("48.85", None, None),
        (None, None, None),
    ]
    points_df = frame(spark, [row[:1] for row in expected], "point string")
    assert columns.split_lat_lon(points_df, "point").collect() == expected


def test_numeric_filters_reject_null_and_nan(spark):
    df = frame(
        spark, [(x,) for x in (-1.0, 0.0, 5.0, 10.0, math.nan, None)], "x double"
    )
    assert column(filters.filter_positive(df, ["x"]), "x") == [5, 10]
    assert column(filters.filter_closed_range(df, "x", 0, 10), "x") == [0, 5, 10]
    assert column(filters.filter_open_range(df, "x", 0, 10), "x") == [5]
    assert column(filters.drop_missing(df, ["x"]), "x") == [-1, 0, 5, 10]


def test_text_filters_do_not_trim_whitespace(spark):
    towns_df = frame(
        spark,
        [(town,) for town in ("Paris", "PARIS", "Paris ", " Paris", None)],
        "town string",
    )
    assert column(filters.filter_equals(towns_df, "town", "Paris"), "town") == ["Paris"]
    assert column(filters.filter_in(towns_df, "town", ["PARIS", "Lyon"]), "town") == [
        "PARIS"
    ]
    assert column(
        filters.filter_equals_ignore_case(towns_df, "town", "paRis"), "town"
    ) == ["Paris", "PARIS"]
    assert column(filters.filter_prefix(towns_df, "town", "Par"), "town") == [
        "Paris",
        "Paris ",
    ]


def test_sorting_puts_nulls_last_and_breaks_ties_by_remaining_columns(spark):
    expected = [("Z", 2), ("a", 2), ("a", 2), (None, 2), ("a", 10), ("a", None)]
    df = frame(spark, expected[::-1], "name string, year long").repartition(3)
    assert ordering.sort_rows(df, ["year"]).collect() == expected
    assert ordering.preview_rows(df, 2, ["year"]).collect() == expected[:2]
    assert ordering.numbered_preview(df, ["year"]).collect() == [
        (n, *row) for n, row in enumerate(expected[:5], 1)
    ]


def test_summaries_report_shape_and_non_null_counts(spark):
    df = frame(spark, [("1", None), ("1", "2"), ("1", "2")], "a string, `b.c` string")
    assert summary.table_shape(df).collect() == [(3, 2)]
    assert summary.table_shape(df.limit(0)).collect() == [(0, 2)]
    assert summary.list_columns(df).collect() == [(1, "a", 3), (2, "b.c", 2)]
