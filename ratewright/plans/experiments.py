"""Tracked experiments that split, tune and validate, to measure how sensitive results are to the settings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.grids import create_literal_table
from ratewright.operators.joins import union_by_name
from ratewright.plans.preparation import publish_folds
from ratewright.plans.settings import RunSettings
from ratewright.plans.tuning import full_model_curves
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import transient_scratch
from ratewright.sources.table import Table

_RESULT_SCHEMA = (
    "seed bigint, share double, n_train bigint, n_test bigint, n_validation bigint, "
    "lam double, test_rmse double, validation_rmse double"
)


@transient_scratch()
def run_experiment(
    ratings: DataFrame, movies: DataFrame, output: str, settings: RunSettings
) -> DataFrame:
    """Split, fit the full model on train at each penalty, and return one row for the penalty that is best on test.

    Publishes ``settings.json``, ``folds``, ``error_curves`` and ``result``. An interrupted run resumes
    from its existing outputs. If the test fold is empty, the penalty and both RMSEs are null.
    """
    spark = ratings.sparkSession
    settings.record(spark, output)
    folds_table, curves_table, result_table = (
        Table(spark, f"{output}/{name}") for name in ("folds", "error_curves", "result")
    )
    if result_table.exists():
        return result_table.read()
    folds = (
        folds_table.read()
        if folds_table.exists()
        else publish_folds(ratings, output, settings)
    )
    if not curves_table.exists():
        curves_table.replace(full_model_curves(folds, movies, settings.full_grid))

    points = curves_table.read().collect()
    fold_sizes = dict(folds.groupBy("fold").count().collect())
    best_lam = next(
        (point.lam for point in points if point.is_best and point.fold == "test"), None
    )
    fold_rmse = {point.fold: point.rmse for point in points if point.lam == best_lam}
    counts = [fold_sizes.get(fold, 0) for fold in ("train", "test", "validation")]
    row = (
        settings.seed,
        float(settings.share),
        *counts,
        best_lam,
        fold_rmse.get("test"),
        fold_rmse.get("validation"),
    )
    return result_table.replace(create_literal_table(spark, [row], _RESULT_SCHEMA))


def run_experiments(
    ratings: DataFrame, movies: DataFrame, output: str, configs: Sequence[RunSettings]
) -> DataFrame:
    """Run each config in its own subdirectory and union the results, numbered from 1 as ``experiment``."""
    output_dirs = {
        number: f"{output}/experiment-{number}" for number in range(1, len(configs) + 1)
    }
    tasks = [
        partial(run_experiment, ratings, movies, *args)
        for args in zip(output_dirs.values(), configs, strict=True)
    ]
    results = zip(
        output_dirs, run_in_parallel(ratings.sparkSession, *tasks), strict=True
    )
    return union_by_name(
        result.select(F.lit(number).alias("experiment"), "*")
        for number, result in results
    )
