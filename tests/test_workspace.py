from types import SimpleNamespace

import pytest

from filinglake.reporting import MAX_LOGGED_ROWS, log_rows
from filinglake.workspace import hadoop_path, materialize, release, shared_root, staged


def test_materialize_writes_under_shared_root(spark):
    def qualify_path(path):
        return hadoop_path(spark, path)[1].toString()

    files = [qualify_path(path) for path in materialize(spark.range(3)).inputFiles()]
    assert files and all(
        path.startswith(f"{qualify_path(shared_root(spark))}/") for path in files
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3), spark) as staged_df:
        assert staged_df.count() == 3
        file_system, path = hadoop_path(spark, staged_df.inputFiles()[0])
    assert not file_system.exists(path)


def test_release_accepts_only_dataframes_returned_by_materialize(spark):
    materialized_df = materialize(spark.range(3))
    file_system, path = hadoop_path(spark, materialized_df.inputFiles()[0])
    with pytest.raises(KeyError):
        release(spark.read.parquet(path.toString()))
    assert file_system.exists(path)
    release(materialized_df)
    assert not file_system.exists(path)


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_report_exceeding_log_row_limit_is_saved_in_full(spark, caplog):
    assert len(log_rows("Numbers", spark.range(MAX_LOGGED_ROWS + 7))) == MAX_LOGGED_ROWS
    assert (
        spark.read.json(caplog.messages[-1].split()[-1]).count() == MAX_LOGGED_ROWS + 7
    )
