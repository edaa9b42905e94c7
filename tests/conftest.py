"""Fixtures for the shared Spark session and the sample tables stored under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from mansard.operators import components, joins, quantiles, tiling
from mansard.plans.tabulate import TABLE_SOURCES
from mansard.session import build_session

pytest.register_assert_rewrite("tests.compare")

_KEYED_TABLES = ("block_incomes", "boundary_files", "csv_files")
_NON_NULL_COLUMNS = (
    "source_file",
    "iris",
    "file_name",
    "file_path",
    "file_text",
    "sep",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_tables_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small tables with damage that is made up for the tests: lost values, repeats and reused keys."""
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(1)

    def inject_missing_values(row: dict) -> dict:
        missing_columns = [
            name
            for name in row
            if name not in _NON_NULL_COLUMNS and rng.random() < 0.04
        ]
        return row | {
            name: rng.choice([None, None, "", "NA"]) for name in missing_columns
        }

    for table_name in TABLE_SOURCES:
        table = pq.read_table(f"{small_tables}/{table_name}.parquet")
        rows, key_column = table.to_pylist(), table.column_names[0]
        rows = [
            inject_missing_values(row) if rng.random() < 0.3 else row for row in rows
        ]
        if table_name not in _KEYED_TABLES:
            rows += rng.sample(rows, len(rows) // 20)
            rows += [
                row | {key_column: rng.choice(rows)[key_column]}
                for row in rng.sample(rows, len(rows) // 20)
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def several_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which would merge a test's tiny shuffle partitions into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch, several_tasks: None) -> None:
    """Lower all size thresholds so that a few hundred rows exercise the code paths meant for billions."""
    monkeypatch.setattr(components, "WIDENING_BUDGET", 1000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 20)
    monkeypatch.setattr(tiling, "MIN_TILE_ROWS", 5)
    monkeypatch.setattr(tiling, "TILE_ROWS_PER_ROOT", 0)


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default size thresholds and once with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
