"""Queries that ingest archived deliveries of raw lines and merge them into existing tables."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.plans import analysis, deliveries, ingestion, preparation, retraining
from ratewright.queries import sql_fragments as sql
from ratewright.queries.modelling import leaderboard_sql
from ratewright.runtime.scratch import materialize, resolve_output_dir, new_scratch_dir
from ratewright.runtime.session import repartition_if_small
from ratewright.sources.dataset import Dataset
from ratewright.sources.lines import write_lines


def ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw rating files into a typed table, quarantine invalid lines and return one row per input line."""
    delivery_dir = _write_lines_as_files(Dataset(spark, data_dir).rating_lines)
    return ingestion.get_line_outcomes(
        ingestion.ingest_ratings(spark, delivery_dir, resolve_output_dir(spark, output))
    )


INGEST_RATINGS_SQL = f"SELECT * FROM {sql.PARSED_RATING_LINES}"


def ingest_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw movie files into a table with one row per movie."""
    delivery_dir = _write_lines_as_files(Dataset(spark, data_dir).movie_lines)
    return ingestion.ingest_movies(
        spark, delivery_dir, resolve_output_dir(spark, output)
    ).accepted


INGEST_MOVIES_SQL = f"SELECT * FROM {sql.DELIVERED_MOVIES}"


def prepare_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build enriched dev and validation sets from raw rating and movie files."""
    return preparation.prepare_holdout(
        spark,
        *_write_raw_input_files(spark, data_dir),
        resolve_output_dir(spark, output),
    )


PREPARE_HOLDOUT_SQL = f"""
    SELECT * EXCLUDE (held), if(held, 'validation', 'working') AS subset
    FROM {sql.features(sql.holdout(sql.DELIVERED_RATINGS, "outer"), sql.DELIVERED_MOVIES)}"""


def full_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the restartable end-to-end analysis on the raw files and return its leaderboard."""
    return analysis.run_analysis(
        spark,
        *_write_raw_input_files(spark, data_dir),
        resolve_output_dir(spark, output),
    )


FULL_ANALYSIS_RUN_SQL = leaderboard_sql(sql.DELIVERED_RATINGS, sql.DELIVERED_MOVIES)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming rating as unchanged, changed or new relative to the stored ratings."""
    data = Dataset(spark, data_dir)
    incoming_df = materialize(
        ingestion.parse_ratings(repartition_if_small(data.rating_lines)).accepted
    )
    return deliveries.diff_delivery(incoming_df, data.ratings)


DELIVERY_DIFF_SQL = f"""
    SELECT *, CASE WHEN EXISTS (FROM ratings s WHERE s.user_id = d.user_id AND s.movie_id = d.movie_id
                                                 AND s.rating = d.rating AND s.ts = d.ts) THEN 'same'
                   WHEN EXISTS (FROM ratings s WHERE s.user_id = d.user_id AND s.movie_id = d.movie_id) THEN 'changed'
                   ELSE 'new' END AS status
    FROM {sql.DELIVERED_RATINGS} d"""


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming batches into a table of the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    return deliveries.merge_rating_delivery(
        data.ratings,
        _write_lines_as_files(data.rating_lines),
        resolve_output_dir(spark, output),
    )


MERGE_RATING_DELIVERY_SQL = f"""
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER pair THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT *, true AS stored FROM {sql.NON_NULL_RATINGS}
          UNION ALL BY NAME SELECT *, false AS stored FROM {sql.DELIVERED_RATINGS})
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, rating DESC, stored DESC) = 1"""


def merge_movie_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming movies into the movies table and return each row with its merge outcome."""
    data = Dataset(spark, data_dir)
    return deliveries.merge_movie_delivery(
        data.movies,
        _write_lines_as_files(data.movie_lines),
        resolve_output_dir(spark, output),
    )


MERGE_MOVIE_DELIVERY_SQL = f"""
    SELECT movie_id, coalesce(d.title, s.title) AS title, coalesce(d.genres, s.genres) AS genres,
           CASE WHEN s.movie_id IS NULL THEN 'inserted' WHEN d.movie_id IS NULL THEN 'kept'
                WHEN s.title = d.title AND s.genres = d.genres THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM movies s FULL JOIN {sql.DELIVERED_MOVIES} d USING (movie_id)"""


def refresh_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored movie effects with each incoming batch, without rereading the history."""
    data = Dataset(spark, data_dir)
    return deliveries.refresh_movie_effects(
        data.ratings,
        _write_lines_as_files(data.rating_lines),
        resolve_output_dir(spark, output),
    )


REFRESH_MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, count(*) FILTER (WHERE stored) AS n_old, count(*) - n_old AS n_added,
           sum(rating - old_mu) FILTER (WHERE stored) / (n_old + 5) AS old_effect,
           sum(rating - new_mu) / (count(*) + 5) AS new_effect
    FROM (SELECT *, avg(rating) FILTER (WHERE stored) OVER () AS old_mu, avg(rating) OVER () AS new_mu
          FROM (SELECT movie_id, rating, true AS stored FROM {sql.NON_NULL_RATINGS}
                UNION ALL SELECT movie_id, rating, false FROM {sql.DELIVERED_RATINGS}))
    GROUP BY movie_id"""


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the model with the delivery merged in, and promote it if it improves RMSE on the feed."""
    data = Dataset(spark, data_dir)
    dirs = (*_write_raw_input_files(spark, data_dir), resolve_output_dir(spark, output))
    return retraining.retrain_and_promote(data.ratings, data.movies, data.feed, *dirs)


def _model_evaluation_sql(name: str, ratings: str, movies: str) -> str:
    return f"""(
        WITH {sql.fit(sql.features(ratings, movies), sql.FOUR_FACTORS)}
        SELECT '{name}' AS model, (SELECT count(*) FROM fitted) AS n_train, count(*) AS n_events,
               count(*) FILTER (WHERE n_unseen > 0) AS n_unseen, {sql.rmse()} AS rmse
        FROM {sql.predict(sql.features(sql.RATED_EVENTS, movies), sql.FOUR_FACTORS)})"""


RETRAIN_AND_PROMOTE_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY n_train = 0, round(rmse, 12) NULLS LAST, model DESC) = 1 AS in_use
    FROM ({_model_evaluation_sql("current", sql.NON_NULL_RATINGS, "movies")} UNION ALL
          {_model_evaluation_sql("candidate", f"({MERGE_RATING_DELIVERY_SQL})", f"({MERGE_MOVIE_DELIVERY_SQL})")})"""


def _write_lines_as_files(lines: DataFrame) -> str:
    """Write archived lines as text files in a new scratch directory and return its path."""
    return write_lines(lines, new_scratch_dir(lines.sparkSession, "delivery"))


def _write_raw_input_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    data = Dataset(spark, data_dir)
    return _write_lines_as_files(data.rating_lines), _write_lines_as_files(
        data.movie_lines
    )
