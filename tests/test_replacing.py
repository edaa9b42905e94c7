"""A rerun that fails or is stopped leaves the earlier output. The broken files are made up for the tests."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from mansard.plans import cleaning, landing
from mansard.plans.tabulate import tabulate_sources
from mansard.sources import filesystem
from mansard.sources.documents import write_documents
from mansard.sources.replacing import list_previous_outputs, replacing, sink_parquet
from tests.builders import (
    to_csv_text,
    get_file_mtimes,
    place,
    programme,
    make_source_block,
    record,
    rent,
    read_stored_records,
    write_extract,
    write_file,
)

# Job name -> (job function, input path, delimiter, valid record).
JOBS = {
    "land_rents": (landing.land_rents, "rents.csv", ";", rent()),
    "land_social_housing": (
        landing.land_social_housing,
        "social_housing.csv",
        ";",
        programme(),
    ),
    "land_population": (landing.land_population, "population.csv", ";", place()),
    "clean_income": (
        cleaning.clean_income_files,
        "income.csv",
        ";",
        make_source_block(),
    ),
    "clean_sales": (
        cleaning.clean_sales_extracts,
        "sales/dvf_paris_2022.csv.gz",
        ",",
        record(),
    ),
    "tabulate": (tabulate_sources, "source/rents.csv", ";", rent()),
}
# Malformed records to append to a file. Commas are placeholders for the job's delimiter.
MALFORMED_RECORDS = {
    "surplus field": b"x," * 30,
    "text after a closing quote": b'"a"b,c',
    "text after a quote that closes a line later": b'"a\n"b",c\nd"',
    "unclosed quote": b'a,"b',
    "Latin-1": "Dépendance".encode("latin-1"),
}


@pytest.mark.parametrize("name", JOBS)
def test_malformed_input_reports_file_name_and_preserves_output(spark, tmp_path, name):
    job, file, sep, row = JOBS[name]
    src = str(tmp_path / file.partition("/")[0])
    dst = tmp_path / "out" / "table"
    text = to_csv_text([row] * 3, sep)
    write_file(tmp_path / file, text)
    job(spark, src, str(dst))
    mtimes_before = get_file_mtimes(dst)
    paths_before = set(dst.parent.rglob("*"))
    for malformed_record in MALFORMED_RECORDS.values():
        write_file(
            tmp_path / file,
            text.encode() + malformed_record.replace(b",", sep.encode()) + b"\n",
        )
        with pytest.raises(Exception, match=Path(file).name):
            job(spark, src, str(dst))
        assert (
            mtimes_before
            and get_file_mtimes(dst) == mtimes_before
            and set(dst.parent.rglob("*")) == paths_before
        )


@pytest.mark.parametrize("sink", [write_documents, sink_parquet])
def test_partitioned_output_is_preserved_on_failure_and_fully_overwritten_on_success(
    spark, tmp_path, sink
):
    def write(name, text):
        sink(
            spark.range(1).select(
                lit(name).alias("file_name"), text.alias("file_text")
            ),
            str(dst),
            ["file_name"],
        )

    dst = tmp_path / "layer"
    write("old", lit("{}"))
    mtimes_before = get_file_mtimes(dst)
    with pytest.raises(Exception, match="made up"):
        write("new", raise_error("made up for the test").cast("string"))
    assert (
        mtimes_before
        and get_file_mtimes(dst) == mtimes_before
        and list(tmp_path.iterdir()) == [dst]
    )
    write("new", lit("{}"))
    assert [partition_dir.name for partition_dir in dst.glob("file_name=*")] == [
        "file_name=new"
    ]


def overwrite_output(spark, output_dir, text):
    with replacing(spark, str(output_dir)) as staging_dir:
        write_file(Path(filesystem.normalize_path(spark, staging_dir), "part-0"), text)


def test_previous_outputs_are_archived_in_order_and_hidden_from_readers(
    spark, tmp_path
):
    for text in "abc":
        overwrite_output(spark, tmp_path / "table", text)
    previous_dirs = [
        Path(filesystem.normalize_path(spark, path))
        for path in list_previous_outputs(spark, f"{tmp_path}/table/")
    ]
    assert [(path / "part-0").read_text() for path in previous_dirs] == ["a", "b"]
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).collect() == [
        ("c",)
    ]


def test_previous_output_is_restored_if_staging_rename_fails(
    spark, tmp_path, monkeypatch
):
    def failing_rename(spark, src, dst):
        if ".writing" in src:
            raise OSError("made up for the test")
        original_rename(spark, src, dst)

    overwrite_output(spark, tmp_path / "table", "old")
    original_rename = filesystem.rename
    monkeypatch.setattr(filesystem, "rename", failing_rename)
    with pytest.raises(OSError, match="made up"):
        overwrite_output(spark, tmp_path / "table", "new")
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
    assert (tmp_path / "table" / "part-0").read_text() == "old"


def test_run_killed_between_renames_is_rolled_back_by_next_run(spark, tmp_path):
    write_file(tmp_path / ".table.leaving" / "part-0", "old")
    with replacing(spark, f"{tmp_path}/table"):
        assert (tmp_path / "table" / "part-0").read_text() == "old"
    assert len(list_previous_outputs(spark, f"{tmp_path}/table")) == 1


def test_run_without_extracts_keeps_table_and_clears_previous_rejections(
    spark, tmp_path
):
    for year in (2022, "old"):
        write_extract(tmp_path / "source", year, [record()])
    for source, n_rejected in (("source", 1), ("absent", 0)):
        cleaning.clean_sales_extracts(
            spark, f"{tmp_path}/{source}", f"{tmp_path}/clean"
        )
        assert [
            len(read_stored_records(tmp_path / name))
            for name in ("clean", "clean/_refused")
        ] == [1, n_rejected]
