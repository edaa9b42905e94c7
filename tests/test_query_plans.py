"""Properties of the physical plans that matter for large tables."""

import re

import pytest

from mansard.datasets import Datasets
from mansard.operators import joins
from mansard.operators.proximity import sum_within_radius
from mansard.quality import sales
from mansard.quality.files import file_shapes
from mansard.sources.tables import write_table
from mansard.sources.yearly import read_year_partitions, overwrite_year_partitions
from mansard.streaming.jobs import filter_new_lines
from tests.builders import column, line, make_text_df
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_tables):
    return Datasets(spark, small_tables)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_shuffled_columns(plan):
    inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    "dataset",
    ["sales", "rents", "social_housing", "population", "income", "boundaries"],
)
def test_cleaning_has_no_shuffle_or_python_udf(data, plan_of, dataset):
    plan = plan_of(getattr(data, dataset)())
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_csv_parsing_has_no_shuffle_or_python_udf(data, plan_of):
    plan = plan_of(file_shapes(data.raw("csv_files")))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_string_filters_are_pushed_down(data, plan_of):
    pushed_filters = re.search("PushedFilters: (.*)", plan_of(data.sales()))[1]
    assert (
        "EqualTo(nature_mutation,Vente)" in pushed_filters
        and "In(type_local" in pushed_filters
    )
    assert "StringStartsWith(iris,751)" in plan_of(data.income())


def test_columns_are_pruned_and_price_is_parsed_once(data, plan_of):
    plan = plan_of(data.sales().select("prix_m2"))
    read_columns = set(
        re.findall(r"(\w+):string", re.search("ReadSchema: (.*)", plan)[1])
    )
    assert read_columns == {
        "nature_mutation",
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
        "source_file",
    }
    assert plan.count("RLIKE(replace(valeur_fonciere") == 1


def test_single_dwelling_sales_shuffle_once_after_partial_aggregation(data, plan_of):
    plan = plan_of(data.dwelling_sales())
    assert count_shuffles(plan) == 1 and "partial_min" in plan
    exchange = data.dwelling_sales()._jdf.queryExecution().executedPlan().initialPlan()
    while exchange.nodeName() != "Exchange":
        exchange = exchange.children().head()
    expected_string_fields = 5  # ID, district, parcel, lot and type
    assert exchange.schema().catalogString().count(":string") == expected_string_fields


def test_materialized_sales_match_views_and_are_invalidated_on_source_change(
    spark, tmp_path, data, plan_of
):
    write_table(data.lines(), str(tmp_path), "mutation_lines")
    prepared = Datasets(spark, str(tmp_path))
    prepared.prepare()
    for stored, view in (
        (prepared.sales(), data.sales()),
        (prepared.dwelling_sales(), data.dwelling_sales()),
    ):
        plan = plan_of(stored.filter("annee = 2022 AND prix_m2 > 9000"))
        assert (
            count_shuffles(plan) == 0
            and "RLIKE" not in plan
            and "GreaterThan(prix_m2,9000.0)" in plan
        )
        assert (
            re.search(r"PartitionFilters: \[.*annee#\d+L = 2022", plan)
            and stored.dtypes == view.dtypes
        )
        assert_same_rows(stored, view)
    write_table(data.reissued_lines(), str(tmp_path), "mutation_lines")
    assert_same_rows(prepared.sales(), data.reissued_sales())


def test_small_batch_does_not_shuffle_archive(spark, tmp_path, data, plan_of):
    archive_path = str(tmp_path / "archive")
    filter_new_lines(data.lines(), archive_path).write.parquet(
        archive_path, partitionBy="annee"
    )
    batch_df = make_text_df(
        spark, [row.asDict() for row in data.lines().take(9)] + [line()]
    )
    plan = plan_of(filter_new_lines(batch_df, archive_path))
    assert count_shuffles(plan) == 1 and "Sort" not in plan
    assert column(filter_new_lines(batch_df, archive_path), "id_mutation") == ["m1"]


def test_large_batch_does_not_shuffle_raw_columns(
    spark, tmp_path, data, plan_of, monkeypatch
):
    archive_path = str(tmp_path / "archive")
    lines_df = data.lines()
    filter_new_lines(lines_df.limit(500), archive_path).write.parquet(
        archive_path, partitionBy="annee"
    )
    batch_df = lines_df.union(data.reissued_lines()).union(lines_df)
    expected = filter_new_lines(batch_df, archive_path)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", batch_df.count())
    new_lines_df = filter_new_lines(batch_df, archive_path)
    assert not get_shuffled_columns(plan_of(new_lines_df)) & set(lines_df.columns)
    assert_same_rows(new_lines_df, expected)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(filter_new_lines(batch_df, archive_path), expected)


def test_year_filter_prunes_partitions(spark, tmp_path, plan_of):
    overwrite_year_partitions(
        spark.range(2021, 2024).selectExpr("id", "id AS annee"), str(tmp_path)
    )
    plan = plan_of(read_year_partitions(spark, str(tmp_path)).filter("annee = 2022"))
    assert re.search(r"PartitionFilters: \[.*annee#\d+ = 2022", plan)


def test_radius_join_shuffles_each_side_once_by_tile(spark, as_if_huge, plan_of):
    points_df = spark.range(100).selectExpr(
        "id AS probe", "id / 1e4D AS longitude", "0D AS latitude", "1L AS weight"
    )
    plan = plan_of(
        sum_within_radius(points_df, points_df.drop("probe"), 100.0, ["weight"])
    )
    tile_shuffles, probe_shuffles = 2, 1
    assert count_shuffles(plan) == tile_shuffles + probe_shuffles
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_duplicate_lines_are_aggregated_only_in_bounded_partitions(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 10)
    rows = [line()] * 60 + [
        line(id_mutation=None, lot1_numero=str(i % 40)) for i in range(50)
    ]
    duplicates_df = sales.repeated_sale_lines(make_text_df(spark, rows))
    plan = plan_of(duplicates_df)
    assert (
        re.findall(r"^\(\d+\) (Exchange|HashAggregate)", plan, re.MULTILINE)[0]
        == "Exchange"
    )
    assert count_shuffles(plan) == 2 and plan.count(", 11), REPARTITION_BY_NUM") == 2
    assert_same_rows(
        duplicates_df.drop("source_file"), [("m1", 60, 1, 60), (None, 50, 40, 2)]
    )
