"""Evaluation of fitted models on newer ratings from a feed. Rated events are deduplicated."""

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.statistics import SCORE_DECIMALS, clip, rmse, strict_rmse
from ratewright.models.additive import (
    DEFAULT_PENALTY,
    RATING_SCALE,
    AdditiveModel,
    fit_additive,
)
from ratewright.operators.enrichment import deduplicate_rated_events
from ratewright.operators.ranking import (
    Ordering,
    order_by_score_desc,
    top_k_per_group,
    top_k_rows,
)
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize

CALIBRATION_BIN_WIDTH = 0.5
NUM_LARGEST_ERRORS = 100
NDCG_K = 10
NUM_RESAMPLES = 200
# A Poisson variable of mean 1 exceeds this with a probability under 1e-14.
_MAX_RESAMPLE_WEIGHT = 16


def score_events(
    model: AdditiveModel, feed: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Return the feed's rated events with ``prediction`` and ``residual``, or no rows if the model is untrained."""
    return model.residuals(deduplicate_rated_events(feed), movies).where(
        F.lit(model.n > 0)
    )


def rmse_by_genres(
    model: AdditiveModel, feed: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute RMSE per genre string. ``rmse`` is null if any event is unscored; ``rmse_scored`` skips those."""
    actual = F.col("rating")
    predicted = F.when(F.col("n_unseen") == 0, F.col("prediction"))
    return (
        model.predict(deduplicate_rated_events(feed), movies)
        .groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            F.count_if(predicted.isNull()).alias("n_unscored"),
            strict_rmse(actual, predicted).alias("rmse"),
            rmse(actual, predicted).alias("rmse_scored"),
        )
    )


def error_by_support(
    ratings: DataFrame, feed: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute RMSE with and without regularization, by order of magnitude of movie and user rating counts."""
    fit_tasks = [partial(fit_additive, ratings, lam=penalty) for penalty in (0, lam)]
    unregularized, regularized = run_in_parallel(ratings.sparkSession, *fit_tasks)
    events = deduplicate_rated_events(feed).select("user_id", "movie_id", "rating")
    scored = regularized.predict(
        unregularized.predict(events).select(
            *events.columns, F.col("prediction").alias("plain")
        )
    )
    support_bins = [
        _floor_power_of_ten(F.col(f"{entity}_id_n")).alias(f"{entity}_support")
        for entity in ("movie", "user")
    ]
    return scored.groupBy(*support_bins).agg(
        F.count("*").alias("n_events"),
        rmse(F.col("rating"), F.col("plain")).alias("plain_rmse"),
        rmse(F.col("rating"), F.col("prediction")).alias("shrunk_rmse"),
    )


def compute_calibration(
    scored: DataFrame, width: float = CALIBRATION_BIN_WIDTH
) -> DataFrame:
    """Return the mean predicted and actual rating per prediction bin, and RMSE with and without clipping."""
    actual = F.col("rating")
    predicted = F.col("prediction")
    bin_start = F.floor(F.round(predicted, SCORE_DECIMALS) / width) * width
    return scored.groupBy(bin_start.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg(predicted).alias("mean_prediction"),
        F.avg(actual).alias("mean_rating"),
        rmse(actual, predicted).alias("rmse"),
        rmse(actual, clip(predicted, *RATING_SCALE)).alias("clipped_rmse"),
    )


def get_largest_errors(scored: DataFrame, k: int = NUM_LARGEST_ERRORS) -> DataFrame:
    """Return the top ``k`` events by absolute residual, largest first."""
    events = scored.select(
        "event_id", "user_id", "movie_id", "title", "rating", "prediction", "residual"
    )
    return top_k_rows(events, order_by_score_desc(F.abs("residual"), "event_id"), k)


def compute_ndcg(scored: DataFrame, k: int = NDCG_K) -> DataFrame:
    """Compute normalized discounted cumulative gain (NDCG@k) for each user with more than one event."""
    events = materialize(scored.select("user_id", "event_id", "rating", "prediction"))

    def compute_dcg(output_col: str, ordering: Ordering) -> DataFrame:
        top_events = top_k_per_group(events, ["user_id"], ordering, k)
        return top_events.groupBy("user_id").agg(
            F.expr("sum(rating / log2(place + 1))").alias(output_col)
        )

    return (
        events.groupBy("user_id")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .join(
            compute_dcg("dcg", order_by_score_desc("prediction", "event_id")), "user_id"
        )
        .join(compute_dcg("ideal_dcg", [F.desc("rating")]), "user_id")
        .withColumn("ndcg", clip(F.try_divide("dcg", "ideal_dcg"), 0.0, 1.0))
    )


def bootstrap_rmse(
    scored: DataFrame,
    n_resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return the exact RMSE and its bootstrap confidence interval as ``(n_events, rmse, ci_low, ci_high)``.

    A Poisson bootstrap draws each event's weight in each resample independently, so all resamples
    are aggregated in one pass. Resample 0 gives every event a weight of 1 and yields the exact RMSE.
    """
    draw_hash = F.xxhash64(F.lit(seed), "resample", "event_id")
    errors = (
        scored.selectExpr(
            "event_id",
            "residual * residual AS error",
            f"explode(sequence(0, {n_resamples})) AS resample",
        )
        .withColumn("draw", draw_hash)
        .withColumn(
            "weight",
            F.when(F.col("resample") == 0, 1).otherwise(_poisson_from_hash("draw")),
        )
        .groupBy("resample")
        .agg(
            F.sum("weight").alias("n"),
            F.expr("sqrt(try_divide(sum(weight * error), sum(weight))) AS rmse"),
        )
    )
    tail_prob = (1 - confidence) / 2
    interval = errors.selectExpr(
        "max(n) FILTER (WHERE resample = 0) AS n_events",
        "max(rmse) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(rmse, {tail_prob}D) FILTER (WHERE resample > 0) AS ci_low",
        f"percentile(rmse, {1 - tail_prob}D) FILTER (WHERE resample > 0) AS ci_high",
    )
    return interval.where("n_events > 0")


def _poisson_from_hash(hash_col: str) -> Column:
    """Convert a column of uniform 64-bit hashes to Poisson samples with mean 1."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_RESAMPLE_WEIGHT)
    )
    cases = " ".join(
        f"WHEN {hash_col} < {int((prob - 0.5) * 2**64)}L THEN {k}"
        for k, prob in enumerate(cdf)
    )
    return F.expr(f"CASE {cases} ELSE {_MAX_RESAMPLE_WEIGHT} END")


def _floor_power_of_ten(count: Column) -> Column:
    """Round a count down to a power of ten using its number of digits. Null maps to 0."""
    return F.zeroifnull(F.pow(10, F.length(count.cast("string")) - 1).cast("bigint"))
