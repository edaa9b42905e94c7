"""Intermediate results must be written to storage that every executor can access."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from mansard import workspace
from mansard.sources import filesystem


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_folders_are_created_under_configured_checkpoint_dir(spark):
    first_folder, second_folder = (
        workspace.create_scratch_folder(spark, "test") for _ in range(2)
    )
    df = workspace.materialize_to_parquet(spark.range(3), "test")
    assert first_folder != second_folder and df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in (first_folder, *df.inputFiles())
    )


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    cluster_session = make_mock_session("yarn", "hdfs:///shared")
    workspace.get_checkpoint_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_mock_session("yarn", None))


@pytest.mark.parametrize("rows", [0, 100])
def test_checkpoint_metrics_count_each_row_once(spark, rows):
    checkpointed_df, metrics = workspace.checkpoint_with_metrics(
        spark.range(rows).orderBy(desc("id")), last=F.max("id")
    )
    assert metrics == {"rows": rows, "last": rows - 1 if rows else None}
    assert checkpointed_df.count() == rows


def test_cached_unpersists_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(KeyError), workspace.cached(df):
        raise KeyError
    assert not df.is_cached


def test_scratch_space_deletes_only_its_own_folder(spark):
    unrelated_df = workspace.materialize_to_parquet(spark.range(2), "test")
    with workspace.ScratchSpace(spark, "test") as scratch:
        scratch_df, metrics = scratch.measured(spark.range(3), last=F.max("id"))
        scratch_files = scratch_df.inputFiles()
    assert metrics == {"rows": 3, "last": 2} and unrelated_df.count() == 2
    assert scratch_files and not any(
        filesystem.exists(spark, path) for path in scratch_files
    )
