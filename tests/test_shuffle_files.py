from pathlib import Path

from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_parallel_materialize_cleans_up_shuffle_files_and_restores_settings(spark):
    files_before = list_shuffle_files(spark)
    settings_before = spark.conf.getAll
    materialized_dfs = run_in_parallel(
        spark, *[lambda: materialize(spark.range(1_000).repartition(3))] * 3
    )
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.getAll == settings_before
    assert [df.count() for df in materialized_dfs] == [1_000] * 3
