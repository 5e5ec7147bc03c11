"""Tests for the shared folder and for checkpointing under task failures."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from funnelrank.config import SettingsError
from funnelrank.session import (
    run_concurrently,
    materialize_and_measure,
    new_temp_path,
    get_shared_folder,
)
from funnelrank.sources import files


def test_temp_paths_are_under_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_shared_folder(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_warns_when_cluster_uses_local_checkpoint_dir(caplog):
    paths = [None]
    fake_sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: paths[-1], setCheckpointDir=paths.append
    )
    get_shared_folder(
        SimpleNamespace(
            conf={"spark.checkpoint.dir": "file:///scratch"}, sparkContext=fake_sc
        )
    )
    assert "same mount on every machine" in caplog.text


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with files.scratch_folder(spark) as scratch_dir:
        files.write_text(spark, f"{scratch_dir}/note", "é")
        assert files.read_text(spark, f"{scratch_dir}/note") == "é"
    assert not files.exists(spark, scratch_dir) and files.exists(
        spark, get_shared_folder(spark)
    )


def test_task_retries_do_not_duplicate_rows_or_metrics(spark):
    def fail_during_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch

    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_during_first_attempt, "id long"
    )
    materialized_df, metrics = materialize_and_measure(df, count=F.count("*"))
    assert metrics["count"] == materialized_df.distinct().count() == 60_000


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
