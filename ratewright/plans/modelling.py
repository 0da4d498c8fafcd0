"""Jobs that train, compare, validate and apply the additive model."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.statistics import clip, rmse, regularized_bias
from ratewright.models.additive import (
    DEFAULT_PENALTY,
    RATING_SCALE,
    TARGET_RMSE,
    AdditiveModel,
    fit_additive,
)
from ratewright.models.content import fit_content_coefficients, predict_from_content
from ratewright.models.sweep import Penalties, PenaltySweep
from ratewright.operators.enrichment import (
    movie_totals,
    compute_global_mean,
    filter_rated,
    deduplicate_rated_events,
)
from ratewright.operators.grids import create_literal_table
from ratewright.operators.holdout import filter_folds, get_dev_set
from ratewright.operators.joins import lookup_join
from ratewright.plans.settings import RunSettings
from ratewright.plans.tuning import best_shared_penalty, with_best
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.table import Table


class CandidateModel(NamedTuple):
    """A model using the first ``factors`` factors, evaluated on ``fold`` and also tuned on it if ``grid`` is set."""

    method: str
    factors: int
    fold: str = "test"
    grid: Sequence[float] = ()


TARGET_METHOD = "Target"


def contenders(settings: RunSettings) -> list[CandidateModel]:
    """Return the candidate models for the leaderboard, simplest first."""
    return [
        CandidateModel("Overall mean", 0),
        CandidateModel("Movie effects", 1),
        CandidateModel("Movie and user effects", 2),
        CandidateModel("Movie, user and years-to-rate effects", 3),
        CandidateModel("All four effects", 4),
        CandidateModel("Penalised movie effects", 1, grid=settings.movie_grid),
        CandidateModel("All four effects, penalised", 4, grid=settings.full_grid),
        CandidateModel(
            "All four effects, penalised, tuned and scored on validation",
            4,
            "validation",
            settings.full_grid,
        ),
    ]


def fit_movie_effects(ratings: DataFrame, grid: Sequence[float] = (0,)) -> DataFrame:
    """Return ``(movie_id, lam, n, mu, residual_sum, effect)`` for every rated movie at each penalty in ``grid``."""
    totals = materialize(movie_totals(filter_rated(ratings)).drop("n_rows", "squares"))
    mu = F.lit(compute_global_mean(totals)[1]).cast("double")
    return totals.withColumn("lam", F.explode(F.lit(list(grid)))).select(
        "movie_id",
        "lam",
        "n",
        mu.alias("mu"),
        (F.col("total") - F.col("n") * mu).alias("residual_sum"),
        regularized_bias(mu, F.col("lam")).alias("effect"),
    )


@transient_scratch()
def train_model(
    ratings: DataFrame, movies: DataFrame, output: str, lam: float = DEFAULT_PENALTY
) -> AdditiveModel:
    """Fit the four-factor model, save it as ``model``, and return the reloaded model."""
    fit_additive(ratings, movies, lam=lam).save(f"{output}/model")
    return AdditiveModel.load(ratings.sparkSession, f"{output}/model")


def score_requests(
    model: AdditiveModel, requests: DataFrame, movies: DataFrame, output: str
) -> DataFrame:
    """Publish ``predictions`` for a batch of requests.

    ``prediction`` is null if any of a request's factor values was unseen in training. ``fallback_prediction``
    uses an effect of 0 for unseen values, for callers that always need a prediction.
    """
    predictions = model.predict(requests, movies).selectExpr(
        "request_id",
        "user_id",
        "movie_id",
        "n_unseen",
        "if(n_unseen = 0, prediction, NULL) AS prediction",
        "prediction AS fallback_prediction",
    )
    return Table(requests.sparkSession, f"{output}/predictions").replace(predictions)


def predict_cold_start(
    ratings: DataFrame, movies: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return ``(event_id, movie_id, rating, prediction)`` for feed events whose movie has no rating yet.

    The prediction is a content-based estimate from the movie's tags and age plus the user effect,
    clipped to the rating scale. Tags and age alone predict no better than the global mean.
    """
    effects = fit_additive(ratings).effects
    cold_start_events = deduplicate_rated_events(
        lookup_join(feed, effects["movie_id"], "movie_id", "left_anti")
    )
    content_predictions = predict_from_content(
        fit_content_coefficients(ratings, movies), cold_start_events, movies
    )
    prediction = clip(F.col("prediction") + F.zeroifnull("effect"), *RATING_SCALE)
    with_user_effects = lookup_join(
        content_predictions, effects["user_id"], "user_id", keys_from=feed
    )
    return with_user_effects.select(
        "event_id", "movie_id", "rating", prediction.alias("prediction")
    )


@transient_scratch()
def publish_leaderboard(
    folds: DataFrame,
    movies: DataFrame,
    output: str,
    target: float = TARGET_RMSE,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Fit every candidate model on train in one sweep, and publish ``error_curves`` and ``leaderboard``.

    The leaderboard is ``(step, method, lam, rmse, n_scored, meets_target)``, with the target RMSE as step 1.
    """
    spark = folds.sparkSession
    setting_ids: dict[Penalties, int] = {}
    entries = [(1, TARGET_METHOD, None, None, None)]
    for step, candidate in enumerate(contenders(settings), 2):
        for lam in candidate.grid or [None]:
            setting_id = setting_ids.setdefault(
                Penalties.shared(lam or 0, candidate.factors), len(setting_ids)
            )
            entries.append((step, candidate.method, candidate.fold, setting_id, lam))
    fits = create_literal_table(
        spark, entries, "step int, method string, fold string, setting int, lam double"
    )
    errors = PenaltySweep(folds, movies, list(setting_ids)).errors()
    scored = materialize(
        with_best(fits.join(errors, ["fold", "setting"], "left"), "step")
    )

    curves = scored.dropna(subset=["lam", "rmse"]).select(
        "step", "method", "fold", "lam", "rmse", "is_best"
    )
    is_target = F.col("step") == 1
    leaderboard = scored.where("is_best").select(
        "step",
        "method",
        F.when(F.isnotnull("rmse"), F.col("lam")).alias("lam"),
        F.when(is_target, target).otherwise(F.col("rmse")).alias("rmse"),
        F.when(~is_target, F.zeroifnull("n")).alias("n_scored"),
        (F.col("rmse") <= target).alias("meets_target"),
    )
    _, published = run_in_parallel(
        spark,
        partial(Table(spark, f"{output}/error_curves").replace, curves),
        partial(Table(spark, f"{output}/leaderboard").replace, leaderboard),
    )
    return published.orderBy("step")


@transient_scratch()
def validate_final_model(
    folds: DataFrame, movies: DataFrame, output: str, target: float = TARGET_RMSE
) -> DataFrame:
    """Tune the penalty on test, refit on train and test, and predict every validation rating.

    The validation fold is held out from both tuning and fitting. Publishes ``model``,
    ``validation_predictions`` and ``validation_error``, and returns the predictions.
    """
    spark = folds.sparkSession
    lam = best_shared_penalty(folds, movies)
    model = train_model(get_dev_set(folds), movies, output, lam)
    scored = model.predict(filter_folds(folds, "validation"), movies)
    predictions = Table(spark, f"{output}/validation_predictions").replace(
        scored.select(*RATING_COLUMNS, F.lit(lam).alias("lam"), "prediction")
    )
    validation_rmse = rmse(F.col("rating"), F.col("prediction"))
    metrics = predictions.agg(
        F.lit(lam).alias("lam"),
        F.count("*").alias("n"),
        validation_rmse.alias("rmse"),
        F.lit(target).alias("target"),
        (validation_rmse <= target).alias("meets_target"),
    )
    Table(spark, f"{output}/validation_error").replace(metrics)
    return predictions
