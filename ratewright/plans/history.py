"""Jobs that publish the full rating history with model predictions or point-in-time features."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.statistics import has_missing_values, regularized_bias
from ratewright.models.additive import CATALOGUE_FACTORS, DEFAULT_PENALTY, ID_FACTORS
from ratewright.models.stages import AdditiveRegression, AdditiveRegressionModel
from ratewright.operators.enrichment import with_features
from ratewright.operators.timeline import CumulativeSumSpec, with_point_in_time_sums
from ratewright.plans.preparation import BASE_COLUMNS
from ratewright.runtime.scratch import transient_scratch
from ratewright.sources.bucketed import BucketedTable
from ratewright.sources.checked import QualityChecks
from ratewright.sources.clustered import ClusteredTable
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.table import Table

EFFECT_COLUMNS = ("movie_effect", "user_effect", "years_effect", "genres_effect")


class ScoredHistory:
    """A directory with the stored ``ratings``, the ``models`` fitted to them, and the published ``scores``.

    The ratings are enriched and bucketed by user once. Fitting and scoring then reuse that layout,
    however often the model changes. The scores are clustered for lookups by user or by movie.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.ratings = BucketedTable(spark, f"{base_path}/ratings")
        self.scores = ClusteredTable(spark, f"{base_path}/scores")
        self._models = f"{base_path}/models"

    def store(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Overwrite the stored ratings, adding the model's factors and a flag for nulls in any base column."""
        enriched = with_features(ratings, movies)
        any_missing = has_missing_values(enriched.select(*BASE_COLUMNS)).alias(
            "any_missing"
        )
        output_df = enriched.select(*RATING_COLUMNS, *CATALOGUE_FACTORS, any_missing)
        return self.ratings.replace(
            output_df, "user_id", keys_from=ratings, source_rows=ratings.count()
        )

    @transient_scratch()
    def fit(self, lam: float = DEFAULT_PENALTY) -> str:
        """Fit the four-factor model to the stored ratings, save it as a Spark ML stage, and return its path."""
        path = f"{self._models}/{uuid.uuid4().hex[:16]}"
        AdditiveRegression(regParam=lam).fit(self.ratings.read()).save(path)
        return path

    def rescore(self, model_path: str) -> DataFrame:
        """Score every stored rating with a saved four-factor stage, publish the rows and read them back.

        Raises ``QualityCheckError`` and keeps the previous scores if the row count differs from
        that of the input to ``store``, or if a rated row has no prediction.
        """
        model = AdditiveRegressionModel.load(model_path)
        model.setParams(effectCols=EFFECT_COLUMNS, predictionCol="prediction")
        stored = self.ratings.read()
        scored = model.transform(stored)
        is_unscored = F.isnotnull("rating") & has_missing_values(
            scored.select("prediction")
        )
        checks = QualityChecks(
            self.ratings.properties["source_rows"],
            forbidden={"rated but unscored": is_unscored},
        )
        residual = (F.col("rating") - F.col("prediction")).alias("residual")
        columns = [
            *RATING_COLUMNS,
            *EFFECT_COLUMNS,
            "prediction",
            residual,
            "any_missing",
        ]
        return self.scores.replace(
            scored,
            ID_FACTORS,
            checks,
            keys_from=stored,
            columns=columns,
            model=model_path,
        )

    def of_users(self, user_ids: Iterable[int] | DataFrame) -> DataFrame:
        """Return the published scores for the given users."""
        return self.scores.rows_with("user_id", user_ids)

    def of_movies(self, movie_ids: Iterable[int] | DataFrame) -> DataFrame:
        """Return the published scores for the given movies."""
        return self.scores.rows_with("movie_id", movie_ids)


def publish_scored_history(
    ratings: DataFrame, movies: DataFrame, output: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Store the ratings in ``output``, fit and save a model, and publish every row scored with the saved model."""
    history = ScoredHistory(ratings.sparkSession, output)
    history.store(ratings, movies)
    return history.rescore(history.fit(lam))


@transient_scratch()
def publish_past_features(
    ratings: DataFrame, output: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Publish ``past_features``: each timestamped rating with point-in-time global, movie and user aggregates.

    Only earlier ratings are aggregated, which prevents temporal leakage in training and evaluation.
    Without earlier ratings, means are null and the movie effect is 0.
    """

    def build_spec(prefix: str, *group_cols: str) -> CumulativeSumSpec:
        return CumulativeSumSpec(
            {f"{prefix}_n": F.lit(1), f"{prefix}_total": F.col("rating")}, group_cols
        )

    dated = ratings.select(*RATING_COLUMNS).where(
        "rating IS NOT NULL AND ts IS NOT NULL"
    )
    with_sums = with_point_in_time_sums(
        dated,
        "ts",
        build_spec("all"),
        build_spec("movie", "movie_id"),
        build_spec("user", "user_id"),
    )
    mu = F.try_divide("all_total", "all_n")
    features = with_sums.select(
        *RATING_COLUMNS,
        F.col("all_n").alias("n_before"),
        mu.alias("mu_before"),
        "movie_n",
        F.zeroifnull(regularized_bias(mu, lam, "movie_total", "movie_n")).alias(
            "movie_effect"
        ),
        "user_n",
        F.try_divide("user_total", "user_n").alias("user_mean"),
    )
    return Table(ratings.sparkSession, f"{output}/past_features").replace(features)
