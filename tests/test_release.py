"""Readers get one whole release, whatever becomes of the next run. The broken files are made up for the tests."""

import pytest
from pyspark.sql import DataFrameWriter

from mansard.plans import cleaning
from mansard.plans.release import (
    RELEASE_DATASETS,
    ReleaseError,
    current_release,
    publish_clean_release,
)
from tests.builders import (
    to_csv_text,
    get_file_mtimes,
    record,
    rent,
    read_stored_records,
    write_extract,
    write_file,
    write_sources,
)
from tests.compare import assert_same_rows

OTHER_COUNTS = [
    ("social_housing", 2020, 1),
    ("population", 2021, 1),
    ("income", 2021, 1),
    ("rents", 2022, 1),
]
INITIAL_COUNTS = [("sales", year, 1) for year in range(2021, 2025)] + OTHER_COUNTS


def test_only_successful_run_changes_current_release(spark, tmp_path, monkeypatch):
    source_dir = write_sources(tmp_path / "source")
    releases_dir = tmp_path / "releases"
    assert current_release(spark, str(releases_dir)) is None
    first = publish_clean_release(spark, source_dir, str(releases_dir))
    (first_dir,), mtimes_before = releases_dir.iterdir(), get_file_mtimes(releases_dir)
    assert [
        len(read_stored_records(first_dir / name)[0]) for name in RELEASE_DATASETS
    ] == [18, 16, 4, 5, 14]

    for year in (2024, 2025):
        write_extract(tmp_path / "source" / "sales_reissue", year, [record()] * 2)
    write_file(
        tmp_path / "source" / "rents.csv",
        to_csv_text([rent()], ";") + ";".join("x" * 15),
    )
    with pytest.raises(ReleaseError, match="rents.csv is broken: long_record"):
        publish_clean_release(spark, source_dir, str(releases_dir))
    assert get_file_mtimes(releases_dir) == mtimes_before

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_file(tmp_path / "source" / "rents.csv", to_csv_text([rent()], ";"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "json", raise_interrupt)
        publish_clean_release(spark, source_dir, str(releases_dir))
    assert (
        len(list(releases_dir.iterdir())) == 2
        and current_release(spark, str(releases_dir)).number == 1
    )
    assert_same_rows(
        current_release(spark, str(releases_dir)).rows_by_year(), INITIAL_COUNTS
    )

    publish_clean_release(spark, source_dir, str(releases_dir))
    second = current_release(spark, str(releases_dir))
    assert (
        second.number == 2
        and dict(second.table("rents").dtypes)["loyer_max_m2"] == "double"
    )
    assert_same_rows(
        second.rows_by_year(),
        [*INITIAL_COUNTS[:3], ("sales", 2024, 2), ("sales", 2025, 2), *OTHER_COUNTS],
    )
    assert_same_rows(first.rows_by_year(), INITIAL_COUNTS)


def test_nothing_is_published_without_sales(spark, tmp_path):
    with pytest.raises(ReleaseError, match="holds no yearly extract"):
        publish_clean_release(spark, f"{tmp_path}/absent", f"{tmp_path}/releases")
    assert current_release(spark, f"{tmp_path}/releases") is None


def test_malformed_export_aborts_run_before_sales_are_written(
    spark, tmp_path, monkeypatch
):
    source_dir = write_sources(tmp_path / "source")
    calls = []
    write_file(
        tmp_path / "source" / "rents.csv",
        to_csv_text([rent()], ";") + ";".join("x" * 15),
    )
    monkeypatch.setattr(
        cleaning, "clean_sales_extracts", lambda *args, **_: calls.append(args)
    )
    with pytest.raises(ReleaseError, match="rents.csv is broken: long_record"):
        publish_clean_release(spark, source_dir, f"{tmp_path}/releases")
    assert not calls
