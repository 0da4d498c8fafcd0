"""Queries that replay stored events through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.additive import fit_additive
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.scratch import resolve_output_dir, new_scratch_dir
from ratewright.sources.dataset import Dataset
from ratewright.streaming.feed import (
    CurrentRatingsJob,
    DailyGenreProfileJob,
    FeedEnrichmentJob,
    FeedStreamJob,
    MovieEffectsJob,
)
from ratewright.streaming.ingestion import LineIngestionJob
from ratewright.streaming.replay import (
    build_feed_arrivals,
    build_line_arrivals,
    replay,
    build_row_arrivals,
)
from ratewright.streaming.scoring import (
    UserEffectsJob,
    ModelMonitorJob,
    RequestOutcomesJob,
)

_IS_LATE = "coalesce(epoch_us(received_at) > (ts + 86400) * 1000000, false)"


def _create_job_dirs(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return a new input directory and the job's output directory."""
    return new_scratch_dir(spark, "inbox"), resolve_output_dir(spark, output)


def _replay_feed(job: FeedStreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, build_feed_arrivals(Dataset(job.spark, data_dir).feed, job.inbox)
    )


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating files as they arrive, quarantining invalid lines and recording audit metrics per batch."""
    job = LineIngestionJob(spark, *_create_job_dirs(spark, output))
    return replay(
        job, build_line_arrivals(Dataset(spark, data_dir).rating_lines, job.inbox)
    )


STREAM_INGEST_LINES_SQL = f"""
    SELECT batch_no, count(*) FILTER (WHERE accepted) AS n_accepted, count(*) - n_accepted AS n_quarantined,
           sum(if(accepted, rating, 0)) AS rating_sum,
           min(ts) FILTER (WHERE accepted) AS min_ts, max(ts) FILTER (WHERE accepted) AS max_ts
    FROM {sql.PARSED_RATING_LINES} GROUP BY batch_no"""


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate feed events and write them to an enriched ratings table."""
    return _replay_feed(
        FeedEnrichmentJob(
            spark, *_create_job_dirs(spark, output), Dataset(spark, data_dir).movies
        ),
        data_dir,
    )


STREAM_ENRICH_FEED_SQL = f"SELECT * EXCLUDE (received_at), {_IS_LATE} AS is_late FROM {sql.features(sql.DISTINCT_EVENTS)}"


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest feed rating per user and movie, handling late and duplicate events."""
    return _replay_feed(
        CurrentRatingsJob(spark, *_create_job_dirs(spark, output)), data_dir
    )


STREAM_CURRENT_RATINGS_SQL = f"""
    SELECT user_id, movie_id, event_id, rating, ts FROM {sql.RATED_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1"""


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean rating and regularized effect from the feed."""
    return _replay_feed(
        MovieEffectsJob(spark, *_create_job_dirs(spark, output)), data_dir
    )


STREAM_MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, sum(rating - mu) / (n + 5) AS effect
    FROM (SELECT *, avg(rating) OVER () AS mu FROM {sql.RATED_EVENTS}) GROUP BY movie_id"""


def stream_daily_genre_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    **source_options: object,
) -> DataFrame:
    """Compute the daily rating count, mean and standard error per genre string, excluding late events."""
    job = DailyGenreProfileJob(
        spark,
        *_create_job_dirs(spark, output),
        Dataset(spark, data_dir).movies,
        **source_options,
    )
    return _replay_feed(job, data_dir)


STREAM_DAILY_GENRE_PROFILE_SQL = f"""
    SELECT {sql.UTC_DATE} AS rated_on, genres, count(*) AS n, avg(rating) AS mean_rating, {sql.STANDARD_ERROR} AS se
    FROM {sql.features(sql.RATED_EVENTS)} WHERE ts IS NOT NULL AND NOT {_IS_LATE} GROUP BY ALL"""


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score feed ratings with the saved model and track its error over 7-day sliding windows."""
    data, (input_dir, output) = Dataset(spark, data_dir), _create_job_dirs(
        spark, output
    )
    fit_additive(data.ratings, data.movies).save(f"{output}/model")
    return _replay_feed(
        ModelMonitorJob(spark, input_dir, output, f"{output}/model", data.movies),
        data_dir,
    )


STREAM_MODEL_MONITOR_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT {sql.UTC_DATE} - CAST(back AS INT) AS window_start, count(*) AS n,
           count(*) FILTER (WHERE n_unseen > 0) AS n_unseen, avg(rating - prediction) AS bias,
           {sql.rmse()} AS rmse, rmse <= 0.8649 AS meets_target
    FROM {sql.SCORED_EVENTS}, range(7) AS days(back) WHERE ts IS NOT NULL GROUP BY window_start"""


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    **source_options: object,
) -> DataFrame:
    """Update user effects online, predicting each rating before using it to update the effect."""
    model = fit_additive(Dataset(spark, data_dir).ratings)
    return _replay_feed(
        UserEffectsJob(
            spark, *_create_job_dirs(spark, output), model, **source_options
        ),
        data_dir,
    )


STREAM_USER_EFFECTS_SQL = f"""
    WITH {sql.fit(sql.NON_NULL_RATINGS, ["movie_id"])},
    timeline AS (FROM {sql.NON_NULL_RATINGS} UNION ALL BY NAME FROM {sql.RATED_EVENTS})
    SELECT event_id, user_id, n_before, user_effect, prediction + user_effect AS prediction
    FROM (SELECT *, count(*) OVER past AS n_before,
                 coalesce(sum(rating - prediction) OVER past, 0) / (n_before + 5) AS user_effect
          FROM {sql.predict("timeline", ["movie_id"])}
          WINDOW past AS (PARTITION BY user_id ORDER BY received_at NULLS FIRST, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE event_id IS NOT NULL AND mu IS NOT NULL"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the prediction request stream to the ratings that follow within one day."""
    data = Dataset(spark, data_dir)
    job = RequestOutcomesJob(
        spark, *_create_job_dirs(spark, output), new_scratch_dir(spark, "inbox")
    )
    job.spread_busy_pairs(data.requests, data.feed)
    request_arrivals = build_row_arrivals(data.requests, F.col("ts"), job.request_inbox)
    return replay(job, request_arrivals, build_feed_arrivals(data.feed, job.inbox))


STREAM_REQUEST_OUTCOMES_SQL = f"""
    SELECT request_id, event_id, rating, e.ts - r.ts AS wait_seconds
    FROM score_requests r LEFT JOIN {sql.RATED_EVENTS} e
      ON e.user_id = r.user_id AND e.movie_id = r.movie_id AND e.ts - r.ts BETWEEN 0 AND 86400"""
