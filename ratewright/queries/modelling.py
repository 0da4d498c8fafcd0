"""Queries that fit, tune, compare and apply the additive model."""

from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ratewright.models import content, joint
from ratewright.models.additive import ALL_FACTORS, fit_additive
from ratewright.operators.holdout import three_way_split
from ratewright.plans import experiments, modelling, tuning
from ratewright.plans.settings import RunSettings
from ratewright.queries import sql_fragments as sql
from ratewright.runtime.scratch import resolve_output_dir
from ratewright.sources.dataset import Dataset

# The default run, one with another seed, and one with twice the holdout fraction and a coarser grid.
EXPERIMENTS = (
    RunSettings(),
    RunSettings(seed=2),
    RunSettings(share=Fraction(1, 5), full_grid=tuning.COARSE_GRID),
)

_FINE_GRID = sql.penalty_settings(
    (lam_tenths, [lam_tenths / 10] * 4) for lam_tenths in range(20, 81)
)


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's effect: its mean rating minus the global mean."""
    return modelling.fit_movie_effects(Dataset(spark, data_dir).ratings).drop("lam")


MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, count(*) AS n, mu, sum(rating - mu) AS residual_sum, avg(rating - mu) AS effect
    FROM {sql.NON_NULL_RATINGS}, (SELECT avg(rating) AS mu FROM ratings) GROUP BY movie_id, mu"""


def shrunk_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's regularized effect for penalties from 0 to 10."""
    return modelling.fit_movie_effects(
        Dataset(spark, data_dir).ratings, tuning.COARSE_GRID
    ).drop("mu", "residual_sum")


SHRUNK_MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, CAST(lam AS INT) AS lam, n, residual_sum / (n + lam) AS effect
    FROM ({MOVIE_EFFECTS_SQL}), range(11) AS grid(lam)"""


def _unregularized_effects(
    spark: SparkSession, data_dir: str, factor: str
) -> DataFrame:
    """Fit the unregularized effects of ``factor`` on the residuals of the preceding factors."""
    data = Dataset(spark, data_dir)
    return fit_additive(
        data.ratings, data.movies, ALL_FACTORS[: ALL_FACTORS.index(factor) + 1], lam=0
    ).effects[factor]


def _unregularized_effects_sql(factor: str) -> str:
    model_ctes = sql.fit(
        sql.features(sql.NON_NULL_RATINGS),
        sql.FOUR_FACTORS,
        sql.shared_penalty_settings(0),
    )
    return f"WITH {model_ctes} SELECT {factor}, n, effect FROM {factor}_effects"


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after adjusting for movie effects."""
    return _unregularized_effects(spark, data_dir, "user_id")


USER_EFFECTS_SQL = _unregularized_effects_sql("user_id")


def years_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of years since release after adjusting for movie and user effects."""
    return _unregularized_effects(spark, data_dir, "years_to_rate")


YEARS_EFFECTS_SQL = _unregularized_effects_sql("years_to_rate")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each full genre string after adjusting for the other three factors."""
    return _unregularized_effects(spark, data_dir, "genres")


GENRE_EFFECTS_SQL = _unregularized_effects_sql("genres")


def shrunk_full_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the global mean and all four regularized effects, returning one row per model parameter."""
    data = Dataset(spark, data_dir)
    return modelling.train_model(
        data.ratings, data.movies, resolve_output_dir(spark, output)
    ).as_rows()


SHRUNK_FULL_MODEL_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT 'mu' AS factor, NULL::TEXT AS factor_value, count(rating) AS n, avg(rating) AS effect FROM ratings
""" + "".join(
    f" UNION ALL SELECT '{factor}', {factor}::TEXT, n, effect FROM {factor}_effects"
    for factor in sql.FOUR_FACTORS
)


def predict_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the four-factor model, then score the stored requests and count their unseen factor values."""
    data = Dataset(spark, data_dir)
    output = resolve_output_dir(spark, output)
    model = modelling.train_model(data.ratings, data.movies, output)
    return modelling.score_requests(model, data.requests, data.movies, output)


PREDICT_RATINGS_SQL = f"""
    WITH {sql.FULL_MODEL}
    SELECT request_id, user_id, movie_id, n_unseen, if(n_unseen = 0, s.prediction, NULL) AS prediction,
           s.prediction AS fallback_prediction
    FROM {sql.predict(sql.features("score_requests"), sql.FOUR_FACTORS)} s"""


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings, fit each additive model, tune the penalty and compare RMSE against the target."""
    data = Dataset(spark, data_dir)
    leaderboard_df = modelling.publish_leaderboard(
        three_way_split(data.ratings), data.movies, resolve_output_dir(spark, output)
    )
    return leaderboard_df.select("step", "method", "lam", "rmse")


def leaderboard_sql(ratings: str, movies: str) -> str:
    """Build SQL for the published leaderboard from subqueries of non-null ratings and of movies."""
    trials = [
        (step, candidate, lam)
        for step, candidate in enumerate(modelling.contenders(RunSettings()), 2)
        for lam in candidate.grid or [None]
    ]
    grid = sql.penalty_settings(
        (
            setting_id,
            [lam or 0] * candidate.factors
            + [sql.EXCLUDED_FACTOR_PENALTY] * (4 - candidate.factors),
        )
        for setting_id, (_, candidate, lam) in enumerate(trials)
    )
    trial_values_sql = ", ".join(
        f"({setting_id}, {step}, '{candidate.method}', '{candidate.fold}', {'NULL' if lam is None else lam}::DOUBLE)"
        for setting_id, (step, candidate, lam) in enumerate(trials)
    )
    return f"""
        WITH {sql.split(ratings, movies)}, {sql.fit("train", sql.FOUR_FACTORS, grid)},
        errors AS (SELECT setting, fold, count(*) AS n, {sql.rmse()} AS rmse
                   FROM {sql.predict("(FROM test UNION ALL FROM validation)", sql.FOUR_FACTORS)} GROUP BY ALL)
        SELECT step, method, if(rmse IS NULL, NULL, lam) AS lam, rmse, coalesce(n, 0) AS n_scored,
               rmse <= 0.8649 AS meets_target
        FROM (VALUES {trial_values_sql}) AS fits(setting, step, method, fold, lam) LEFT JOIN errors USING (setting, fold)
        QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(rmse, 12), fits.lam) = 1
        UNION ALL SELECT 1, '{modelling.TARGET_METHOD}', NULL, 0.8649, NULL, NULL"""


MODEL_LEADERBOARD_SQL = f"SELECT step, method, lam, rmse FROM ({leaderboard_sql(sql.NON_NULL_RATINGS, 'movies')})"


def tune_movie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized movie model's test RMSE for 11 penalties, flagging the best."""
    return tuning.tune_movie_model(three_way_split(Dataset(spark, data_dir).ratings))


TUNE_MOVIE_MODEL_SQL = f"""
    WITH {sql.split()}, {sql.fit("train", ["movie_id"], sql.shared_penalty_settings(*range(11)))}
    SELECT *, row_number() OVER (ORDER BY round(rmse, 12), lam) = 1 AS is_best
    FROM (SELECT setting AS lam, {sql.rmse()} AS rmse, count(*) AS n_test
          FROM {sql.predict("test", ["movie_id"])} GROUP BY setting)"""


def tune_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-factor model's test RMSE for 61 penalties, flagging the best."""
    data = Dataset(spark, data_dir)
    return tuning.tune_full_model(three_way_split(data.ratings), data.movies)


TUNE_FULL_MODEL_SQL = f"""
    WITH {sql.split()}, {sql.fit("train", sql.FOUR_FACTORS, _FINE_GRID)}
    SELECT *, row_number() OVER (ORDER BY round(rmse, 12), lam_tenths) = 1 AS is_best
    FROM (SELECT setting AS lam_tenths, {sql.rmse()} AS rmse, count(*) AS n_test,
                 count(*) FILTER (WHERE n_unseen > 0) AS n_unseen
          FROM {sql.predict("test", sql.FOUR_FACTORS)} GROUP BY setting)"""


def validation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test and validation RMSE for all 61 penalties, flagging the best on each fold."""
    data = Dataset(spark, data_dir)
    return tuning.validation_sweep(three_way_split(data.ratings), data.movies)


VALIDATION_SWEEP_SQL = f"""
    WITH {sql.split()}, {sql.fit("train", sql.FOUR_FACTORS, _FINE_GRID)}
    SELECT *,
           test_rmse IS NOT NULL
               AND row_number() OVER (ORDER BY round(test_rmse, 12), lam_tenths) = 1 AS best_on_test,
           validation_rmse IS NOT NULL
               AND row_number() OVER (ORDER BY round(validation_rmse, 12), lam_tenths) = 1 AS best_on_validation
    FROM (SELECT setting AS lam_tenths, {sql.rmse(where="fold = 'test'")} AS test_rmse,
                 {sql.rmse(where="fold = 'validation'")} AS validation_rmse
          FROM {_FINE_GRID} g
          LEFT JOIN {sql.predict("(FROM test UNION ALL FROM validation)", sql.FOUR_FACTORS)} s USING (setting)
          GROUP BY setting)"""


def final_model_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the penalty on the test set, refit on the full dev set and predict every validation rating."""
    data = Dataset(spark, data_dir)
    return modelling.validate_final_model(
        three_way_split(data.ratings), data.movies, resolve_output_dir(spark, output)
    )


_CHOSEN_PENALTY = f"""(
    SELECT setting, [setting, setting, setting, setting] AS penalties
    FROM (SELECT coalesce(max(lam_tenths), 20) / 10 AS setting FROM ({TUNE_FULL_MODEL_SQL}) WHERE is_best))"""

FINAL_MODEL_VALIDATION_SQL = f"""
    WITH chosen AS MATERIALIZED {_CHOSEN_PENALTY},
    {sql.split()}, {sql.fit("(FROM train UNION ALL FROM test)", sql.FOUR_FACTORS, "chosen")}
    SELECT user_id, movie_id, rating, ts, setting AS lam, prediction
    FROM {sql.predict("validation", sql.FOUR_FACTORS)}"""


def holdout_experiments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a sensitivity analysis by splitting, tuning and validating under three configurations."""
    data = Dataset(spark, data_dir)
    results = experiments.run_experiments(
        data.ratings, data.movies, resolve_output_dir(spark, output), EXPERIMENTS
    )
    metric_cols = results.drop("experiment", "seed", "share").columns
    return results.selectExpr(
        "experiment",
        "int(seed)",
        "int(round(100 * share)) AS holdout_percent",
        *metric_cols,
    )


def _experiment_sql(
    experiment_id: int, seed: int, percent: int, grid: list[float]
) -> str:
    return f"""(
        WITH {sql.split(seed=seed, percent=percent)}, {sql.fit("train", sql.FOUR_FACTORS, sql.shared_penalty_settings(*grid))},
        best AS (SELECT setting::DOUBLE AS lam, {sql.rmse(where="fold = 'test'")} AS test_rmse,
                        {sql.rmse(where="fold = 'validation'")} AS validation_rmse
                 FROM {sql.predict("(FROM test UNION ALL FROM validation)", sql.FOUR_FACTORS)} GROUP BY setting
                 HAVING test_rmse IS NOT NULL ORDER BY round(test_rmse, 12), lam LIMIT 1)
        SELECT * FROM (SELECT {experiment_id} AS experiment, {seed} AS seed, {percent} AS holdout_percent,
                              (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
                              (SELECT count(*) FROM validation) AS n_validation) LEFT JOIN best ON true)"""


HOLDOUT_EXPERIMENTS_SQL = f"""
    {_experiment_sql(1, 1, 10, [lam_tenths / 10 for lam_tenths in range(20, 81)])}
    UNION ALL {_experiment_sql(2, 2, 10, [lam_tenths / 10 for lam_tenths in range(20, 81)])}
    UNION ALL {_experiment_sql(3, 1, 20, list(range(11)))}"""


def tune_separate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the movie and user penalties, returning the test RMSE for each combination."""
    return tuning.tune_separate_penalties(
        three_way_split(Dataset(spark, data_dir).ratings)
    )


_PENALTY_PAIRS = sql.penalty_settings(
    (11 * movie_lam + user_lam, [movie_lam, user_lam])
    for movie_lam, user_lam in product(range(11), repeat=2)
)

TUNE_SEPARATE_PENALTIES_SQL = f"""
    WITH {sql.split()}, {sql.fit("train", sql.ID_FACTORS, _PENALTY_PAIRS)}
    SELECT *, row_number() OVER (ORDER BY round(rmse, 12), movie_lam, user_lam) = 1 AS is_best
    FROM (SELECT setting // 11 AS movie_lam, setting % 11 AS user_lam, {sql.rmse()} AS rmse
          FROM {sql.predict("test", sql.ID_FACTORS)} GROUP BY setting)"""


def search_factor_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate penalty for each of the four factors."""
    data = Dataset(spark, data_dir)
    return tuning.search_factor_penalties(three_way_split(data.ratings), data.movies)


def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly by regularized least squares."""
    return joint.fit_joint_effects(Dataset(spark, data_dir).ratings)


def content_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ratings on genre tags and years since release, returning coefficients for cold-start prediction."""
    data = Dataset(spark, data_dir)
    return content.fit_content_coefficients(data.ratings, data.movies)


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict feed ratings of movies with no rating history from genre tags, movie age and the user effect."""
    data = Dataset(spark, data_dir)
    return modelling.predict_cold_start(data.ratings, data.movies, data.feed)
