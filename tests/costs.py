"""Helpers for measuring the stage-level cost of Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from ratewright.runtime.scratch import get_shared_dir
from ratewright.runtime.session import session_settings


@contextmanager
def stages_without_broadcasts(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Disable automatic broadcast joins in the block. The yielded list is populated with its stages on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    stages += [
        status_store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    ]


def count_large_shuffles(stages: list[JavaObject], min_rows: int) -> int:
    """Count the stages that wrote at least ``min_rows`` shuffle records."""
    return sum(stage.shuffleWriteRecords() >= min_rows for stage in stages)


def list_materialized_dirs(spark: SparkSession) -> set[Path]:
    """Return the directories of the intermediate results currently materialized on disk."""
    return set(Path(get_shared_dir(spark)).glob("*/step-*"))


def make_dated_movies(n_movies: int) -> list[tuple]:
    """Generate a synthetic movie catalogue with one release per year and four genre strings."""
    return [
        (movie, f"Tide ({1950 + movie})", f"Kind {movie % 4}")
        for movie in range(n_movies)
    ]


def make_dense_ratings(n_users: int, n_movies: int) -> list[tuple]:
    """Generate synthetic ratings for every user-movie pair, spread over three years."""
    pairs = [(user, movie) for user in range(n_users) for movie in range(n_movies)]
    return [
        (user, movie, 1.0 + hash((user, movie)) % 5, 10**9 + (user + movie) % 3 * 2**25)
        for user, movie in pairs
    ]
