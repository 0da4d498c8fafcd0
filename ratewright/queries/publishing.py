"""Queries that publish the full rating history for downstream rescoring, lookups and training."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.stages import AdditiveRegression, MovieFeatures, with_id_effects
from ratewright.operators.enrichment import (
    FEATURE_COLUMNS,
    deduplicate_rated_events,
    with_features,
)
from ratewright.operators.joins import union_by_name
from ratewright.operators.sampling import sample_keys
from ratewright.plans import history
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, resolve_output_dir
from ratewright.sources.checked import QualityChecks, WriteReport, publish_checked
from ratewright.sources.clustered import ClusteredTable
from ratewright.sources.dataset import RATING_COLUMNS, Dataset
from ratewright.sources.table import Table


def publish_scored_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the full history with a saved model, validate it, and publish it for rescoring and lookups."""
    data = Dataset(spark, data_dir)
    return history.publish_scored_history(
        data.ratings, data.movies, resolve_output_dir(spark, output)
    )


_KNOWN_EFFECTS = ", ".join(
    f"if({factor}_n IS NULL, NULL, s.{factor}_effect) AS {name}"
    for factor, name in zip(sql.FOUR_FACTORS, history.EFFECT_COLUMNS, strict=True)
)

PUBLISH_SCORED_HISTORY_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT user_id, movie_id, rating, ts, {_KNOWN_EFFECTS}, prediction, rating - prediction AS residual,
           rating IS NULL OR ts IS NULL OR title IS NULL OR genres IS NULL AS any_missing
    FROM {sql.predict(sql.features("ratings"), sql.FOUR_FACTORS)} s"""


def retraining_shifts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the change in each stored rating's prediction after retraining on the history plus the feed."""
    data = Dataset(spark, data_dir)
    history_df = history.ScoredHistory(spark, resolve_output_dir(spark, output)).store(
        data.ratings, data.movies
    )
    feed_df = materialize(
        with_features(deduplicate_rated_events(data.feed), data.movies).select(
            *sql.FOUR_FACTORS, "rating"
        )
    )
    combined_df = union_by_name(
        df.select(*sql.FOUR_FACTORS, "rating") for df in (history_df, feed_df)
    )
    models = run_in_parallel(
        spark,
        lambda: AdditiveRegression().fit(history_df),
        lambda: AdditiveRegression(predictionCol="new_prediction").fit(combined_df),
    )
    rescored_df = PipelineModel(models).transform(with_id_effects(history_df, models))
    return rescored_df.selectExpr(
        *RATING_COLUMNS,
        "prediction",
        "new_prediction",
        "new_prediction - prediction AS shift",
    )


_NUMBERED_HISTORY = sql.features(
    "(SELECT *, row_number() OVER (ORDER BY user_id, movie_id, rating, ts) AS i FROM ratings)"
)
_HISTORY_AND_FEED = f"(FROM {sql.NON_NULL_RATINGS} UNION ALL SELECT user_id, movie_id, rating, ts FROM {sql.RATED_EVENTS})"

RETRAINING_SHIFTS_SQL = f"""
    SELECT old.user_id, old.movie_id, old.rating, old.ts, old.prediction, new.prediction AS new_prediction,
           new.prediction - old.prediction AS shift
    FROM (WITH {sql.FULL_MODEL} FROM {sql.predict(_NUMBERED_HISTORY, sql.FOUR_FACTORS)}) old
    JOIN (WITH {sql.fit(sql.features(_HISTORY_AND_FEED), sql.FOUR_FACTORS)}
          FROM {sql.predict(_NUMBERED_HISTORY, sql.FOUR_FACTORS)}) new USING (i)"""


def pipeline_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the movie catalog and model as one Spark ML pipeline, then reload it and score the raw requests."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_dir(spark, output)}/pipelines/{uuid.uuid4().hex[:16]}"
    Pipeline(stages=[MovieFeatures(data.movies), AdditiveRegression()]).fit(
        data.ratings
    ).save(path)
    return (
        PipelineModel.load(path)
        .transform(data.requests)
        .select("request_id", "user_id", "movie_id", "prediction")
    )


PIPELINE_PREDICTIONS_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT request_id, user_id, movie_id, prediction
    FROM {sql.predict(sql.features("score_requests"), sql.FOUR_FACTORS)}"""


def written_missing_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the enriched ratings and return the per-column null counts recorded during the write.

    The table is published only if the row count and non-null ID checks pass.
    """
    data = Dataset(spark, data_dir)
    table = Table(spark, f"{resolve_output_dir(spark, output)}/enriched_ratings")
    checks = QualityChecks(
        data.ratings.count(),
        forbidden={"without an id": F.isnull("user_id") | F.isnull("movie_id")},
    )
    publish_checked(table, with_features(data.ratings, data.movies), checks)
    return WriteReport.of(table).as_rows(spark)


WRITTEN_MISSING_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
           n_missing > 0 AS any_missing
    FROM {sql.features("ratings")}""" for name in (*RATING_COLUMNS, *FEATURE_COLUMNS))


def clustered_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ratings clustered by user and movie, then look up 180 random users and 180 random movies."""
    ratings = Dataset(spark, data_dir).ratings
    table = ClusteredTable(
        spark, f"{resolve_output_dir(spark, output)}/clustered_ratings"
    )
    table.replace(ratings, sql.ID_FACTORS)
    return union_by_name(
        table.rows_with(key, sample_keys(ratings, key)).withColumn(
            "found_by", F.lit(key)
        )
        for key in sql.ID_FACTORS
    )


CLUSTERED_LOOKUPS_SQL = " UNION ALL ".join(
    f"""
    SELECT *, '{key}' AS found_by FROM ratings
    WHERE {key} IN (SELECT {key} FROM ratings GROUP BY {key} ORDER BY md5('{key}:1:' || {key}) LIMIT 180)"""
    for key in sql.ID_FACTORS
)


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each rating with point-in-time movie and user features computed from strictly earlier ratings."""
    return history.publish_past_features(
        Dataset(spark, data_dir).ratings, resolve_output_dir(spark, output)
    )


POINT_IN_TIME_FEATURES_SQL = f"""
    SELECT user_id, movie_id, rating, ts, count(*) OVER past AS n_before, avg(rating) OVER past AS mu_before,
           count(*) OVER of_movie AS movie_n,
           coalesce((sum(rating) OVER of_movie - movie_n * mu_before) / (movie_n + 5), 0) AS movie_effect,
           count(*) OVER of_user AS user_n, avg(rating) OVER of_user AS user_mean
    FROM {sql.NON_NULL_RATINGS} WHERE ts IS NOT NULL
    WINDOW past AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           of_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           of_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
