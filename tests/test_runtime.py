from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ratewright.runtime import scratch
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.session import session_settings


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert {
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in list_input_files(materialized_df)
    } == {True}


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_cleanup_removes_only_scratch_files(frame):
    source_df = frame([(1,)], "id int")
    with scratch.transient_scratch():
        scratch_files = list_input_files(scratch.materialize(source_df))
        scratch.discard(source_df)
    assert {path.exists() for path in scratch_files} == {False}
    assert source_df.count() == 1


def test_bounded_collect_fails_instead_of_truncating(spark):
    assert len(scratch.collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        scratch.collect_at_most(spark.range(4), 3, "ids")


def test_settings_are_restored(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_parallel_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(2).count, lambda: 1 / 0)
