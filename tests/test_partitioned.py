"""Tests that partitioned writes skip sorting by the partition column and preserve the session configuration."""

import pyarrow.parquet as pq

from mansard.sources.partitioned import MAX_OPEN_FILES, unsorted_writes
from mansard.sources.yearly import read_year_partitions, overwrite_year_partitions
from tests.compare import assert_same_rows

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_year_partitions_are_written_without_sorting(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    overwrite_year_partitions(
        session.range(40, numPartitions=1).selectExpr(
            "id", "2024 - id DIV 20 AS annee"
        ),
        str(tmp_path),
    )
    first_file = min(tmp_path.rglob("part-*"), key=lambda file: file.stat().st_mtime_ns)
    assert first_file.parent.name == "annee=2024"


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", f"2000 + id % {MAX_OPEN_FILES + 3} AS annee"
    )
    overwrite_year_partitions(df, str(tmp_path))
    assert_same_rows(read_year_partitions(spark, str(tmp_path)), df)


def test_unsorted_writes_restores_conf_on_outermost_exit_and_respects_existing_value(
    spark,
):
    session = spark.newSession()
    with unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert session.conf.get(MAX_WRITERS_CONF) == str(MAX_OPEN_FILES)
    assert session.conf.get(MAX_WRITERS_CONF, None) is None
    session.conf.set(MAX_WRITERS_CONF, 3)
    with unsorted_writes(session):
        assert session.conf.get(MAX_WRITERS_CONF) == "3"
    assert session.conf.get(MAX_WRITERS_CONF) == "3"


def test_year_partitions_use_zstd_and_dictionary_encode_only_low_cardinality_columns(
    spark, tmp_path
):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "string(id DIV 4) AS id_mutation", "'Maison' AS type_local"
    )
    overwrite_year_partitions(df.selectExpr("*", "2024 AS annee"), str(tmp_path))
    row_group = pq.read_metadata(next(tmp_path.glob("annee=2024/part-*"))).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    assert [(column.compression, column.has_dictionary_page) for column in columns] == [
        ("ZSTD", False),
        ("ZSTD", True),
    ]
    assert_same_rows(read_year_partitions(spark, str(tmp_path)).drop("annee"), df)
