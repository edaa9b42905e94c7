"""End-to-end tests for the command-line interface."""

import pytest

from mansard.catalog import all_queries
from mansard.cli import main
from mansard.warehouse.sales import load_download, sales_warehouse
from tests.builders import (
    to_csv_text,
    line,
    record,
    rent,
    read_stored_records,
    make_text_df,
    write_extract,
    write_file,
    write_sources,
)


@pytest.fixture
def mansard(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory with sample data in ``source``."""
    write_sources(tmp_path / "source")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_query_with_its_summary(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(
        name in listing and query.summary in listing
        for name, query in all_queries().items()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run no_such_query --tables t", "invalid choice"),
        ("run export_sales_geojson --tables t", "needs --store"),
        ("stream price_alerts --inbox i --table t --progress p", "--baseline"),
        ("--conf nonsense list", "KEY=VALUE"),
    ],
)
def test_usage_errors_are_reported_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err.partition("error:")[2]


def test_missing_input_logs_error_and_exits_nonzero(mansard, caplog):
    assert mansard("clean rents --src ~/absent --dst ~/clean") == 1
    assert "No CSV file or folder at" in caplog.text


def test_sales_are_landed_relanded_and_cleaned(mansard, tmp_path):
    write_extract(tmp_path / "later", 2025, [record()])
    assert mansard("land sales transport --source ~/source --raw ~/raw") == 0
    assert mansard("land transport --strict --source ~/source --raw ~/raw") == 1
    assert mansard("reland --download ~/later --raw ~/raw") == 0
    assert mansard("clean sales --src ~/raw/sales --dst ~/clean") == 0
    assert sorted(
        int(row["annee"]) for row in read_stored_records(tmp_path / "clean")
    ) == list(range(2021, 2026))
    assert mansard("clean-extracts --download ~/later --dst ~/clean") == 0
    assert len(read_stored_records(tmp_path / "clean")) == 1


def test_queries_and_streams_run_on_tabulated_sources(mansard, spark, tmp_path):
    mansard("tabulate --source ~/source --tables ~/tables")
    mansard("prepare --tables ~/tables")
    mansard(
        "run sales_rejection_report --tables ~/tables --store ~/store --output ~/report --format csv"
    )
    assert {row["outcome"] for row in read_stored_records(tmp_path / "report")} == {
        "kept",
        "not_sale",
    }
    assert spark.read.parquet(f"{tmp_path}/store/quarantine").count() == 4

    write_extract(
        tmp_path / "inbox", 2025, [record(), record(valeur_fonciere="100000")]
    )
    mansard("baseline --tables ~/tables --dst ~/baseline")
    mansard(
        "stream price_alerts --format csv --inbox ~/inbox --baseline ~/baseline --table ~/alerts --progress ~/seen"
    )
    assert spark.read.parquet(f"{tmp_path}/alerts").select(
        "annee", "alert"
    ).collect() == [(2025, "low")]


@pytest.mark.parametrize(
    "command",
    [
        "land boundaries --source ~/source --raw ~/out",
        "clean boundaries --src ~/source/boundaries --dst ~/out/boundaries",
    ],
)
def test_every_rejected_file_is_recorded(mansard, tmp_path, command):
    for i in range(24):
        write_file(
            tmp_path / "source" / "boundaries" / f"{i}.geojson", "{ made up and broken"
        )
    assert mansard(command) == 0
    assert len(read_stored_records(tmp_path / "out" / "boundaries" / "_refused")) == 25


def test_no_multiline_flag_rejects_multiline_records(mansard, tmp_path, caplog):
    assert (
        mansard("land rents --strict --no-multiline --source ~/source --raw ~/raw") == 0
    )
    write_file(tmp_path / "rents.csv", to_csv_text([rent(nom_quartier="two\nlines")]))
    assert mansard("clean rents --no-multiline --src ~/rents.csv --dst ~/clean") == 1
    assert "line break" in caplog.text and not (tmp_path / "clean").exists()


def test_release_is_published_atomically(mansard, tmp_path, caplog):
    assert mansard("release --source ~/source --releases ~/releases") == 0
    # Write a synthetic Latin-1 file to fail UTF-8 validation.
    write_file(
        tmp_path / "source" / "rents.csv", to_csv_text([rent()], ";").encode("latin-1")
    )
    assert mansard("release --source ~/source --releases ~/releases") == 1
    assert (
        "rents.csv is broken: not_utf8" in caplog.text
        and len(list((tmp_path / "releases").iterdir())) == 1
    )
    assert (
        mansard(
            "land-deliveries --deliveries ~/source --raw ~/raw --quarantine ~/refused"
        )
        == 0
    )
    assert len(list((tmp_path / "raw" / "deliveries").glob("*/part-*"))) == 7


def test_dump_warehouse_writes_full_and_incremental_exports(mansard, spark, tmp_path):
    load_download(
        make_text_df(spark, [line(), line(2023)]),
        sales_warehouse(spark, f"{tmp_path}/star"),
    )
    assert mansard("dump-warehouse --warehouse ~/star --dst ~/dump") == 0
    row_counts = {
        folder.name: len(read_stored_records(folder))
        for folder in (tmp_path / "dump").iterdir()
    }
    assert row_counts == {"facts": 2, "address": 1, "kind": 1, "day": 1}

    load_download(
        make_text_df(spark, [line(2023)] * 3),
        sales_warehouse(spark, f"{tmp_path}/star"),
    )
    assert mansard("dump-warehouse --warehouse ~/star --dst ~/changes --since 3") == 1
    assert mansard("dump-warehouse --warehouse ~/star --dst ~/changes --since 1") == 0
    assert [
        (row["annee"], row["n_change"])
        for row in read_stored_records(tmp_path / "changes/facts")
    ] == [("2023", "2")]
