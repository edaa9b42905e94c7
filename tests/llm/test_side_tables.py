"""Test that side tables preserve every row and scale their partition count with data size."""

from mansard.llm import side_tables
from mansard.llm.side_tables import SideTable
from tests.compare import assert_same_rows


def test_small_table_has_one_partition_per_core(spark):
    df = spark.range(100, numPartitions=40)
    table = SideTable.of(df)
    assert table.rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_same_rows(table.rows, df)


def test_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(side_tables, "_BYTES_PER_TASK", 240)
    tables = [
        SideTable.of(spark.range(n_rows, numPartitions=40)) for n_rows in (100, 300)
    ]
    assert [table.rows.rdd.getNumPartitions() for table in tables] == [10, 30]


def test_join_with_empty_table_returns_no_rows(spark):
    assert (
        SideTable.of(spark.range(0)).joined_to(spark.range(3), ["id"]).collect() == []
    )
