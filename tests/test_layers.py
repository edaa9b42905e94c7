"""Tests for the jobs that load source files into the raw and clean layers."""

import logging
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from mansard.datasets import Datasets
from mansard.operators import ordering
from mansard.operators.columns import MissingColumnsError
from mansard.plans import cleaning, landing
from mansard.plans.rebuild import rebuild_all_layers
from mansard.plans.tabulate import tabulate_sources
from mansard.sources import csv_lines
from mansard.sources.tables import REGISTER_COLUMNS
from tests import builders
from tests.builders import (
    to_csv_text,
    place,
    programme,
    record,
    rent,
    read_stored_records,
    omit_keys,
    write_extract,
    write_file,
)
from tests.compare import assert_same_rows


def land_years(spark, tmp_path, years):
    return landing.land_sales(
        spark, f"{tmp_path}/source/{landing.EXTRACT_TEMPLATE}", years, f"{tmp_path}/raw"
    )


def test_sales_land_unchanged_and_partitioned_by_file_year(spark, tmp_path):
    edge_case = record(
        id_mutation="NA",
        adresse_nom_voie=' Rue "A",\nB ',
        code_postal="01990",
        valeur_fonciere="1,5",
    )
    write_extract(tmp_path / "source", 2021, [edge_case, edge_case])
    write_extract(
        tmp_path / "source", 2023, [dict(reversed(record(latitude="").items()))]
    )
    expected = [
        (*edge_case.values(), 2021),
        (*edge_case.values(), 2021),
        (*record(latitude=None).values(), 2023),
    ]
    for _ in range(2):
        report = land_years(spark, tmp_path, [2021, 2023])
        assert report.n_rows == 3
        assert_same_rows(report.table, expected)


def test_missing_yearly_extract_raises_before_writing(spark, tmp_path):
    write_extract(tmp_path / "source", 2021, [record()])
    with pytest.raises(FileNotFoundError, match="2022"):
        land_years(spark, tmp_path, [2021, 2022])
    assert not (tmp_path / "raw").exists()


@pytest.mark.parametrize(
    ("bad", "complaint"),
    [("," * 20 + "x", "more fields"), ("," * 16 + '"48.8', "inside quotes")],
)
def test_failed_landing_leaves_existing_partition_unchanged(
    spark, tmp_path, bad, complaint
):
    write_extract(tmp_path / "source", 2021, [record()])
    land_years(spark, tmp_path, [2021])
    mtimes_before = builders.get_file_mtimes(tmp_path / "raw")
    # Inject a malformed record to make the job fail.
    write_file(
        tmp_path / "later" / "dvf_paris_2021.csv.gz",
        to_csv_text([record()]) + f"{bad}\nm2\nm3\n",
    )
    with pytest.raises(Exception, match=complaint):
        landing.reland_sales_years(spark, f"{tmp_path}/later", f"{tmp_path}/raw")
    assert builders.get_file_mtimes(tmp_path / "raw") == mtimes_before


def test_relanding_overwrites_only_downloaded_year_partitions(spark, tmp_path):
    for year in (2022, 2023, 2024):
        write_extract(tmp_path / "source", year, [record(id_mutation="old")])
    land_years(spark, tmp_path, [2022, 2023, 2024])
    mtimes_before = builders.get_file_mtimes(tmp_path / "raw" / "annee=2022")
    for year in (2024, 2025, "old"):
        write_extract(tmp_path / "later", year, [record(id_mutation="new")])
    write_file(tmp_path / "later" / "dvf_paris_2023.csv.gz", ",".join(record()))

    for download_dir in ("later", "later", "absent"):
        table = landing.reland_sales_years(
            spark, f"{tmp_path}/{download_dir}", f"{tmp_path}/raw"
        ).table
        assert_same_rows(
            table.select("id_mutation", "annee"),
            [("old", 2022), ("new", 2024), ("new", 2025)],
        )
    assert builders.get_file_mtimes(tmp_path / "raw" / "annee=2022") == mtimes_before


@pytest.mark.parametrize(
    ("land", "row"),
    [
        (
            landing.land_rents,
            rent(annee="2019.0", ref="25,5", ville=" paris\t", epoque="NA"),
        ),
        (
            landing.land_social_housing,
            programme(code_postal="01990", commentaires='a;b,"c"\\\r\nd', bs="NA"),
        ),
        (
            landing.land_population,
            place(com_arm_code="01001", com_arm_name='L\'Île; "Nord"', dep_code="NA"),
        ),
    ],
)
def test_exports_land_as_comma_csv_with_only_null_markers_normalized(
    spark, tmp_path, land, row
):
    report = land(
        spark,
        builders.write_export(tmp_path / "export.csv", [row] * 7),
        f"{tmp_path}/new/raw",
    )
    expected = {name: "" if value == "NA" else value for name, value in row.items()}
    assert read_stored_records(tmp_path / "new" / "raw") == [expected] * 7
    assert (report.n_rows, report.n_columns, len(report.first_rows)) == (7, len(row), 5)


def test_landing_infers_types_when_requested(spark, tmp_path):
    export = builders.write_export(
        tmp_path / "export.csv", [programme(code_postal="01990")]
    )
    landing.land_social_housing(spark, export, f"{tmp_path}/raw", infer=True)
    assert read_stored_records(tmp_path / "raw")[0]["code_postal"] == "1990"


def test_run_all_landings_continues_after_failed_step(spark, tmp_path):
    write_extract(tmp_path / "source" / "sales", 2021, [record()])
    builders.write_export(tmp_path / "source" / "social_housing.csv", [programme()] * 2)
    write_file(tmp_path / "source" / "rents.csv", "annee\n2021;surplus\n")
    builders.write_export(tmp_path / "source" / "population.csv", [place()])
    steps = landing.run_all_landings(
        spark, f"{tmp_path}/source", f"{tmp_path}/raw"
    ).collect()
    assert [step[:4] for step in steps] == [
        (1, "sales", "failed", None),
        (2, "social_housing", "ok", 2),
        (3, "rents", "failed", None),
        (4, "population", "ok", 1),
        (5, "transport", "failed", None),
    ]
    assert all((step.message is None) == (step.outcome == "ok") for step in steps)


def test_landing_reassembles_multiline_records_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "BYTES_PER_TASK", 50_000)
    captured, checkpoint = [], csv_lines.checkpoint
    monkeypatch.setattr(
        csv_lines,
        "checkpoint",
        lambda lines: captured.append(checkpoint(lines)) or captured[-1],
    )
    texts = ["one line" if i % 9 else f'a\r\n"b"\n\r\n{i}\n\n' for i in range(3000)]
    sales = [
        record(id_mutation=str(i), adresse_nom_voie=text)
        for i, text in enumerate(texts)
    ]
    programmes = [
        programme(id_livraison=str(i), commentaires=text)
        for i, text in enumerate(texts)
    ]
    for year in landing.SALES_YEARS:
        write_extract(
            tmp_path / "source" / "sales", year, sales if year == 2021 else [record()]
        )
    builders.write_export(tmp_path / "source" / "social_housing.csv", programmes)

    steps = landing.run_all_landings(
        spark, f"{tmp_path}/source", f"{tmp_path}/raw", ["sales", "social_housing"]
    )
    assert [step.n_rows for step in steps.collect()] == [3003, 3000]
    landed_df = spark.read.parquet(f"{tmp_path}/raw/sales/annee=2021")
    assert_same_rows(landed_df, [tuple(sale.values()) for sale in sales])
    assert read_stored_records(tmp_path / "raw" / "social_housing") == programmes
    groupings = [
        landed_df.groupBy("_metadata.file_path"),
        *(df.groupBy(spark_partition_id()) for df in captured),
    ]
    assert [
        max(row["count"] for row in grouped.count().collect()) < 700
        for grouped in groupings
    ] == [True] * 3


def test_extracts_are_cleaned_using_per_file_headers(spark, tmp_path, caplog):
    source = tmp_path / "source"
    write_extract(source, 2021, [record(surface_terrain="10")])
    write_extract(
        source, 2022, [dict(reversed(omit_keys(record(), "surface_terrain").items()))]
    )
    write_extract(source, 2023, [omit_keys(record(TYPE_LOCAL="Maison"), "type_local")])
    write_extract(source, "old", [record()])
    write_file(source / "dvf_paris_2021.csv.gz.tmp", to_csv_text([record()]))
    with caplog.at_level(logging.INFO, "mansard"):
        report = cleaning.clean_sales_extracts(spark, str(source), f"{tmp_path}/clean")
    assert_same_rows(
        report.table.select("annee", "surface_terrain"), [(2021, 10.0), (2022, None)]
    )
    assert report.refused.collect() == [("dvf_paris_old.csv.gz", "no_year")]
    assert read_stored_records(tmp_path / "clean" / "_refused") == [
        report.refused.first().asDict()
    ]
    assert "sales: stored 2 rows of 18 columns" in caplog.text
    assert [
        (len(extract.columns), extract.n_raw_rows, extract.n_kept_rows)
        for extract in report.extracts
    ] == [
        (17, 1, 1),
        (16, 1, 1),
        (17, 1, 0),
    ]
    log_record = next(
        entry for entry in caplog.records if "dvf_paris_2023" in entry.message
    )
    assert log_record.levelname == "WARNING" and "TYPE_LOCAL" in log_record.message


def test_cleaning_writes_nothing_without_extracts(spark, tmp_path):
    report = cleaning.clean_sales_extracts(
        spark, f"{tmp_path}/absent", f"{tmp_path}/clean"
    )
    assert (report.n_rows, report.n_columns) == (0, 18)
    assert not (tmp_path / "clean").exists()


@pytest.mark.parametrize(
    ("dataset", "rows", "shown"),
    [
        (
            "rents",
            [
                rent(annee="2019", id_zone=None, ref="1"),
                rent(id_zone="2", ref="2"),
                rent(id_zone="10", ref="3"),
            ]
            + [
                rent(id_zone=None, id_quartier=str(n), ref=str(n)) for n in range(4, 40)
            ],
            "loyer_reference_m2",
        ),
        (
            "social_housing",
            [
                programme(
                    annee=str(999 + n // 10), code_postal=f"7501{n % 10}", nb_pls=str(n)
                )
                for n in range(1, 40)
            ],
            "nb_logements_pls",
        ),
        (
            "population",
            [
                place(
                    geo_year=str(n // 3),
                    com_arm_code=f"7510{n % 3}",
                    com_arm_pop_mun=str(n),
                )
                for n in range(1, 40)
            ],
            "population",
        ),
    ],
)
def test_clean_tables_are_written_in_sorted_order(
    spark, tmp_path, dataset, rows, shown
):
    raw_path = write_file(
        tmp_path / "raw.csv", to_csv_text(random.Random(2).sample(rows, len(rows)))
    )
    report = cleaning.clean_dataset(spark, dataset, raw_path, f"{tmp_path}/clean")
    assert [
        float(row[shown]) for row in read_stored_records(tmp_path / "clean")
    ] == list(range(1, 40))
    assert [row[shown] for row in report.first_rows] == [1, 2, 3, 4, 5]


def test_empty_clean_table_is_written_with_header(spark, tmp_path):
    raw_path = write_file(
        tmp_path / "raw.csv", to_csv_text([place(com_arm_code="01001")])
    )
    report = cleaning.clean_population_files(spark, raw_path, f"{tmp_path}/clean")
    assert report.n_rows == 0 and report.table.isEmpty()
    assert next((tmp_path / "clean").glob("part-*")).read_text().strip() == ",".join(
        report.table.columns
    )


def test_income_cleaning_requires_uppercase_header(spark, tmp_path):
    income_path = write_file(
        tmp_path / "income.csv", to_csv_text([builders.block()], ";")
    )
    with pytest.raises(MissingColumnsError, match="IRIS, DEC_MED21, DEC_TP6021"):
        cleaning.clean_income_files(spark, income_path, f"{tmp_path}/clean")


def test_rebuild_is_idempotent_after_interrupted_run(spark, tmp_path):
    source = builders.write_sources(tmp_path / "source")
    expected = [
        ("sales", 8, 4, 18),
        ("rents", 2, 1, 14),
        ("social_housing", 2, 1, 16),
        ("population", 2, 1, 4),
        ("income", 2, 1, 5),
        ("boundaries", 2, 1, 4),
    ]
    assert (
        rebuild_all_layers(
            spark, source, f"{tmp_path}/raw", f"{tmp_path}/clean"
        ).collect()
        == expected
    )
    # Simulate partial files left behind by an interrupted run.
    for folder in (
        "raw/sales/annee=2022",
        "raw/rents",
        "raw/boundaries/file_name=x",
        "clean/income",
    ):
        write_file(tmp_path / folder / "part-99999", "half a fi")
    assert (
        rebuild_all_layers(
            spark, source, f"{tmp_path}/raw", f"{tmp_path}/clean"
        ).collect()
        == expected
    )


def test_tabulate_sources_writes_tables_readable_by_datasets(spark, tmp_path):
    source = tmp_path / "source"
    tables_dir = f"{tmp_path}/tables"
    builders.write_sources(source)
    write_extract(
        source / "sales_reissue",
        2025,
        [omit_keys(record(id_mutation="NA", extra="1"), "latitude")],
    )
    write_extract(source / "deliveries" / "first", 2022, [record()])
    builders.write_export(
        source / "deliveries" / "second" / "programmes.csv", [programme()]
    )
    write_file(
        source / "sales" / "dvf_paris_2022.csv.gz.tmp" / "part-0.csv.gz",
        to_csv_text([record()]),
    )
    write_file(source / "sales" / "dvf_paris_2023.csv.gz.part", to_csv_text([record()]))
    write_file(source / "sales" / "notes.txt", "Downloaded on Monday")
    shapes = {
        name: shape
        for name, *shape in tabulate_sources(spark, str(source), tables_dir).collect()
    }
    assert (
        shapes["mutation_lines"] == [9, 18]
        and shapes["csv_files"] == [2, 3]
        and len(shapes) == 8
    )
    rejected = read_stored_records(
        tmp_path / "tables" / "mutation_lines.parquet" / "_refused"
    )
    assert [row["file_name"] for row in rejected] == [
        "dvf_paris_2023.csv.gz.part",
        "notes.txt",
    ]

    data = Datasets(spark, tables_dir)
    assert data.reissued_lines().columns == list(REGISTER_COLUMNS)
    assert data.reissued_lines().first().asDict() == builders.line(
        2025, id_mutation="NA", latitude=None
    )
    cleaned = [
        data.sales(),
        data.rents(),
        data.social_housing(),
        data.population(),
        data.income(),
        data.boundaries(),
    ]
    assert [table.count() for table in cleaned] == [4, 1, 1, 1, 1, 1]


def test_tabulate_sources_compacts_small_files(spark, tmp_path):
    texts = [f"a;b\n{i};x\n" * (i % 50) for i in range(400)]
    for i, text in enumerate(texts):
        write_file(tmp_path / "source" / "deliveries" / f"{i}.csv", text)
    tabulate_sources(spark, f"{tmp_path}/source", str(tmp_path))
    table_path = tmp_path / "csv_files.parquet"
    assert len(list(table_path.glob("part-*"))) <= spark.sparkContext.defaultParallelism
    assert_same_rows(
        spark.read.parquet(str(table_path)).select("file_text"),
        [(text,) for text in texts],
    )


def test_large_clean_table_uses_more_sort_partitions_with_same_order(
    spark, tmp_path, monkeypatch
):
    rows = [rent(id_quartier=str(i * 7 % 50) if i % 3 else None) for i in range(300)]
    raw_path = write_file(tmp_path / "raw.csv", to_csv_text(rows))
    cleaning.clean_rent_files(spark, raw_path, f"{tmp_path}/usual")
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 30)
    cleaning.clean_rent_files(spark, raw_path, f"{tmp_path}/large")
    assert len(list(tmp_path.glob("large/part-*"))) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert read_stored_records(tmp_path / "large") == read_stored_records(
        tmp_path / "usual"
    )
    assert len(read_stored_records(tmp_path / "large")) == len(rows)
