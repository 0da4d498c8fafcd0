"""Queries that sample and split the ratings and audit the resulting splits."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import holdout, sampling
from ratewright.plans import audits, preparation
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.scratch import resolve_output_dir
from ratewright.sources.dataset import Dataset


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, reproducible 10% sample, stratified by rating quartile."""
    return holdout.stratified_sample(
        Dataset(spark, data_dir).ratings, holdout.SampleSpec("outer")
    )


STRATIFIED_HOLDOUT_SQL = f"SELECT * FROM {sql.draw(sql.NON_NULL_RATINGS, 'outer')}"


def continuous_holdout(spark: SparkSession, data_dir: str, by: str = "ts") -> DataFrame:
    """Hold out a 10% sample stratified by quartile of the numeric column ``by`` (default: timestamp).

    A sampled row is held out only if its user and movie also appear in the training set.
    """
    return holdout.sample_with_coverage(
        Dataset(spark, data_dir).ratings, holdout.SampleSpec("outer", by=by)
    )


CONTINUOUS_HOLDOUT_SQL = f"SELECT *, {sql.HOLDOUT_CONDITION} AS held_out FROM {sql.draw(sql.NON_NULL_RATINGS, 'outer', by='ts')}"


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    by: str = "ts",
    folds: int = holdout.DEFAULT_FOLDS,
) -> DataFrame:
    """Assign ratings to folds (default: five), stratified by quartile of the column ``by`` (default: timestamp)."""
    return holdout.assign_stratified_folds(
        Dataset(spark, data_dir).ratings, holdout.SampleSpec("folds", by=by), folds
    )


STRATIFIED_FOLDS_SQL = f"""
    SELECT * EXCLUDE (picked),
           CAST((row_number() OVER in_order - 1) * 5 // count(*) OVER (PARTITION BY band) + 1 AS INT) AS fold_no
    FROM {sql.draw(sql.NON_NULL_RATINGS, "folds", by="ts")}
    WINDOW in_order AS (PARTITION BY band ORDER BY md5('folds:1:' || user_id || ':' || movie_id), rating, ts)"""


def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish train, test and validation folds in which train covers every held-out user and movie."""
    return preparation.publish_folds(
        Dataset(spark, data_dir).ratings, resolve_output_dir(spark, output)
    )


THREE_WAY_SPLIT_SQL = f"WITH {sql.split()} SELECT * FROM folds"


def repair_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out the feed ratings, reassigning those with an unseen user or movie to the training set."""
    data = Dataset(spark, data_dir)
    return preparation.build_holdout_from_feed(
        data.ratings, data.feed, resolve_output_dir(spark, output)
    )


REPAIR_COVERAGE_SQL = f"""
    SELECT *, if(user_known AND movie_known, 'holdout', 'train') AS subset
    FROM (SELECT event_id, user_id, movie_id, user_id IN (SELECT user_id FROM {sql.NON_NULL_RATINGS}) AS user_known,
                 movie_id IN (SELECT movie_id FROM {sql.NON_NULL_RATINGS}) AS movie_known
          FROM {sql.RATED_EVENTS})"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fold for size, balance, factor coverage and leakage of user-movie pairs from the training set."""
    data = Dataset(spark, data_dir)
    return audits.audit_split(holdout.three_way_split(data.ratings), data.movies)


SPLIT_AUDIT_SQL = f"""
    WITH {sql.split()}
    SELECT fold, count(*) AS n, count(*) / (SELECT count(*) FROM folds) AS row_share, avg(rating) AS mean_rating,
           count(*) FILTER (WHERE NOT has_user) AS n_unseen_user,
           count(*) FILTER (WHERE NOT has_movie) AS n_unseen_movie,
           count(*) FILTER (WHERE NOT has_years) AS n_unseen_years,
           count(*) FILTER (WHERE NOT has_genres) AS n_unseen_genres,
           count(*) FILTER (WHERE has_pair AND fold != 'train') AS n_leaked
    FROM (SELECT *, bool_or(fold = 'train') OVER (PARTITION BY user_id) AS has_user,
                 bool_or(fold = 'train') OVER (PARTITION BY movie_id) AS has_movie,
                 bool_or(fold = 'train') OVER (PARTITION BY years_to_rate) AS has_years,
                 bool_or(fold = 'train') OVER (PARTITION BY genres) AS has_genres,
                 bool_or(fold = 'train') OVER (PARTITION BY user_id, movie_id) AS has_pair
          FROM enriched)
    GROUP BY fold"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings for a random sample of 180 users."""
    return sampling.sample_by_user(Dataset(spark, data_dir).ratings)


_DRAWN_USERS = "(SELECT user_id FROM ratings GROUP BY user_id ORDER BY md5('user_id:1:' || user_id) LIMIT 180)"

SAMPLE_USERS_SQL = f"SELECT * FROM ratings WHERE user_id IN {_DRAWN_USERS}"


def incidence_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an incidence matrix of 180 random users and 180 of the movies they rated, to show sparsity."""
    return sampling.incidence_sample(Dataset(spark, data_dir).ratings)


INCIDENCE_SAMPLE_SQL = f"""
    SELECT movie_id, user_ids, [if(list_contains(raters, id), 1, NULL) FOR id IN user_ids] AS rated,
           CAST(len(raters) AS INT) AS n_raters
    FROM (SELECT movie_id, list(DISTINCT user_id) AS raters FROM ({SAMPLE_USERS_SQL})
          GROUP BY movie_id ORDER BY md5('movie_id:1:' || movie_id) LIMIT 180),
         (SELECT list(user_id ORDER BY user_id) AS user_ids FROM {_DRAWN_USERS})"""
