"""Evaluation and error analysis queries for the additive model."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.additive import fit_additive
from ratewright.operators.holdout import three_way_split
from ratewright.plans import backtest, evaluation, validation
from ratewright.queries import sql_fragments as sql
from ratewright.sources.dataset import Dataset


def kfold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the movie-and-user model over eleven penalty values."""
    return validation.cross_validate(Dataset(spark, data_dir).ratings)


_FOLD_FITS = sql.penalty_settings(
    (11 * fold + lam, [lam, lam]) for fold in range(5) for lam in range(11)
)

KFOLD_CROSS_VALIDATION_SQL = f"""
    WITH folded AS MATERIALIZED (
        SELECT *, CAST(('0x' || md5('cv:1:' || user_id || ':' || movie_id)[:8])::BIGINT % 5 AS INT) AS fold_no
        FROM {sql.NON_NULL_RATINGS}),
    {sql.fit("folded", sql.ID_FACTORS, _FOLD_FITS, where="fold_no != setting // 11")}
    SELECT fold_no, setting % 11 AS lam, count(*) AS n_held, {sql.rmse()} AS rmse,
           sqrt(sum(sum(pow(rating - prediction, 2))) OVER same_lam / sum(count(*)) OVER same_lam) AS pooled_rmse
    FROM {sql.predict("folded", sql.ID_FACTORS)} WHERE fold_no = setting // 11
    GROUP BY fold_no, setting WINDOW same_lam AS (PARTITION BY setting % 11)"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's RMSE for a model trained on all earlier years."""
    return backtest.yearly_backtest(Dataset(spark, data_dir).ratings)


YEARLY_BACKTEST_SQL = f"""
    WITH dated AS (SELECT *, {sql.UTC_YEAR} AS year_rated FROM {sql.NON_NULL_RATINGS} WHERE ts IS NOT NULL),
    years AS (SELECT DISTINCT year_rated AS setting, [5, 5] AS penalties FROM dated),
    {sql.fit("dated", sql.ID_FACTORS, "years", where="year_rated < setting")}
    SELECT year_rated, n_train, count(*) AS n_scored, count(*) FILTER (WHERE n_unseen > 0) AS n_cold,
           {sql.rmse("mu")} AS baseline_rmse, {sql.rmse()} AS rmse
    FROM {sql.predict("dated", sql.ID_FACTORS)} WHERE year_rated = setting GROUP BY ALL"""


def factor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's contribution by refitting the model without it."""
    dataset = Dataset(spark, data_dir)
    return validation.factor_ablation(three_way_split(dataset.ratings), dataset.movies)


_ABLATED_FITS = sql.penalty_settings(
    (
        dropped,
        [
            sql.EXCLUDED_FACTOR_PENALTY if factor == dropped else 5
            for factor in sql.FOUR_FACTORS
        ],
    )
    for dropped in ("none", *sql.FOUR_FACTORS)
)

FACTOR_ABLATION_SQL = f"""
    WITH {sql.split()}, {sql.fit("train", sql.FOUR_FACTORS, _ABLATED_FITS)},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM test),
    errors AS (SELECT *, pow(rating - prediction, 2) AS squared FROM {sql.predict("numbered", sql.FOUR_FACTORS)})
    SELECT setting AS dropped, count(*) AS n_test, {sql.rmse()} AS rmse, avg(increase) AS mse_increase,
           stddev_samp(increase) / sqrt(count(*)) AS se
    FROM (SELECT *, squared - max(squared) FILTER (WHERE setting = 'none') OVER (PARTITION BY row_no) AS increase
          FROM errors)
    GROUP BY setting"""


def rmse_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unpenalised movie-and-user model's RMSE on feed ratings, per genre string."""
    dataset = Dataset(spark, data_dir)
    return evaluation.rmse_by_genres(
        fit_additive(dataset.ratings, lam=0), dataset.feed, dataset.movies
    )


RMSE_BY_GENRES_SQL = f"""
    WITH {sql.fit(sql.NON_NULL_RATINGS, sql.ID_FACTORS, sql.shared_penalty_settings(0))}
    SELECT genres, count(*) AS n, count(*) FILTER (WHERE n_unseen > 0) AS n_unscored,
           if(n_unscored = 0, {sql.rmse()}, NULL) AS rmse, {sql.rmse(where="n_unseen = 0")} AS rmse_scored
    FROM {sql.predict(sql.features(sql.RATED_EVENTS), sql.ID_FACTORS)} GROUP BY genres"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare penalised and unpenalised RMSE on feed ratings by movie and user support."""
    dataset = Dataset(spark, data_dir)
    return evaluation.error_by_support(dataset.ratings, dataset.feed)


ERROR_BY_SUPPORT_SQL = f"""
    WITH {sql.fit(sql.NON_NULL_RATINGS, sql.ID_FACTORS, sql.shared_penalty_settings(0, 5))}
    SELECT coalesce(pow(10, floor(log10(movie_id_n + 0.5))), 0)::BIGINT AS movie_support,
           coalesce(pow(10, floor(log10(user_id_n + 0.5))), 0)::BIGINT AS user_support,
           count(DISTINCT event_id) AS n_events,
           {sql.rmse(where="setting = 0")} AS plain_rmse, {sql.rmse(where="setting = 5")} AS shrunk_rmse
    FROM {sql.predict(sql.RATED_EVENTS, sql.ID_FACTORS)} GROUP BY ALL"""


def _score_with_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return evaluation.score_events(
        fit_additive(dataset.ratings, dataset.movies), dataset.feed, dataset.movies
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star bin, with RMSE before and after clipping."""
    return evaluation.compute_calibration(_score_with_full_model(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n, avg(prediction) AS mean_prediction,
           avg(rating) AS mean_rating, {sql.rmse()} AS rmse,
           {sql.rmse("least(5, greatest(0.5, prediction))")} AS clipped_rmse
    FROM {sql.SCORED_EVENTS} GROUP BY band"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 feed ratings with the largest absolute prediction error."""
    return evaluation.get_largest_errors(_score_with_full_model(spark, data_dir))


LARGEST_ERRORS_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT CAST(row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, event_id) AS INT) AS place,
           event_id, user_id, movie_id, title, rating, prediction, rating - prediction AS residual
    FROM {sql.SCORED_EVENTS} QUALIFY place <= 100"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's NDCG for the predicted ranking of the movies they rated in the feed."""
    return evaluation.compute_ndcg(_score_with_full_model(spark, data_dir))


RANKING_QUALITY_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT user_id, count(*) AS n, sum(rating / log2(predicted + 1)) FILTER (WHERE predicted <= 10) AS dcg,
           sum(rating / log2(ideal + 1)) FILTER (WHERE ideal <= 10) AS ideal_dcg, dcg / nullif(ideal_dcg, 0) AS ndcg
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, event_id) AS predicted,
                 row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
          FROM {sql.SCORED_EVENTS})
    GROUP BY user_id HAVING n > 1"""


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the movie-and-user model's RMSE on feed ratings."""
    dataset = Dataset(spark, data_dir)
    return evaluation.bootstrap_rmse(
        evaluation.score_events(fit_additive(dataset.ratings), dataset.feed)
    )
