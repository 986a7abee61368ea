"""Tests for the shared working directory and concurrent job execution."""

import os
from unittest.mock import Mock

import pytest

from jobtide.session import (
    materialize,
    run_concurrently,
    scoped_working_paths,
    new_working_path,
)


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scoped_working_paths_deletes_only_files_created_in_scope(spark):
    def materialize_file() -> str:
        return materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")

    existing_path = materialize_file()
    with scoped_working_paths(spark):
        scoped_path = materialize_file()
        assert os.path.exists(scoped_path)
    assert list(
        map(os.path.exists, [existing_path, scoped_path, materialize_file()])
    ) == [True, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_working_path(session, "rows")


def test_failed_job_does_not_stop_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(2).count())]
        )
    assert results == [2]
