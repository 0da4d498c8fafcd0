"""The end-to-end analysis, from raw files to the leaderboard, as one restartable job."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.holdout import get_dev_set
from ratewright.plans.exploration import publish_report
from ratewright.plans.ingestion import ingest_movies, ingest_ratings
from ratewright.plans.modelling import publish_leaderboard
from ratewright.plans.preparation import publish_folds, publish_missing_values
from ratewright.plans.settings import RunSettings
from ratewright.runtime.parallel import run_in_parallel
from ratewright.sources.table import Table

logger = logging.getLogger(__name__)


class _Stage(NamedTuple):
    name: str
    tables: list[str]
    run: Callable[[], object]


def run_analysis(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the ingest, split, check, explore and model stages, and return the leaderboard.

    A stage reads only what earlier stages have published in ``output_dir``, and is skipped if all its
    output tables exist. To resume an interrupted run, rerun with the same directory and settings; to
    analyse new input data or change a setting, use a new directory.
    """
    settings.record(spark, output_dir)

    def get_table(name: str) -> Table:
        return Table(spark, f"{output_dir}/{name}")

    def run_stages(*stages: _Stage) -> None:
        pending = [
            stage
            for stage in stages
            if not all(get_table(name).exists() for name in stage.tables)
        ]
        for stage in stages:
            logger.info(
                "%s: %s",
                stage.name,
                "running" if stage in pending else "already finished",
            )
        run_in_parallel(spark, *[stage.run for stage in pending])

    load_ratings = partial(ingest_ratings, spark, ratings_path, output_dir)
    load_movies = partial(ingest_movies, spark, movies_path, output_dir)
    run_stages(
        _Stage("ingest ratings", ["ratings", "rating_quarantine"], load_ratings),
        _Stage("ingest movies", ["movies", "movie_quarantine"], load_movies),
    )
    movies = get_table("movies").read()
    run_stages(
        _Stage(
            "split",
            ["folds"],
            partial(
                publish_folds, get_table("ratings").read(), output_dir, settings, movies
            ),
        )
    )
    folds = get_table("folds").read()
    run_exploration = partial(
        publish_report, get_dev_set(folds).drop("fold"), movies, output_dir
    )
    run_modelling = partial(
        publish_leaderboard, folds, movies, output_dir, settings=settings
    )
    run_stages(
        _Stage(
            "check",
            ["missing_values"],
            partial(publish_missing_values, get_table("folds"), output_dir),
        ),
        _Stage("explore", ["report/group_profiles"], run_exploration),
        _Stage("model", ["error_curves", "leaderboard"], run_modelling),
    )
    return get_table("leaderboard").read().orderBy("step")
