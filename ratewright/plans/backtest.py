"""Expanding-window backtest: each year is scored by a movie-and-user model fitted on all earlier years.

All years are evaluated in one pass. The ratings are shuffled once, by user, and each task receives the
yearly effects of the movies in its partition. Ratings are only replicated across years within a task.
"""

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.features import utc_year
from ratewright.functions.statistics import merge_moments, sums
from ratewright.models.additive import DEFAULT_PENALTY
from ratewright.operators.enrichment import aggregate_by_movie_year, filter_rated
from ratewright.operators.grids import create_literal_table
from ratewright.operators.routing import ROWS_PER_SLICE, Page, RoutedMatrix
from ratewright.runtime.parallel import register_pickle_by_value
from ratewright.runtime.scratch import collect_at_most, materialize

register_pickle_by_value(__name__)

# Unix seconds of at most ten digits span the years 1970 to 2286.
MAX_YEARS = 317


class _YearlyFit(NamedTuple):
    """The fit used to score the year ``target``. ``slot`` is its index in the movie effects array."""

    target: int
    slot: int
    n_train: int
    mu: float
    baseline_rmse: float


_FIT_SCHEMA = "target int, slot int, n_train bigint, mu double, baseline_rmse double"
# Residual statistics per user and fit: count and sum before the target year, then count,
# cold-start count, sum and sum of squares within it.
_STATS_COLUMNS = ("n_before", "total_before", "n", "n_cold", "total", "squares")
_STATS_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "slot": pa.int64()}
    | dict.fromkeys(_STATS_COLUMNS, pa.float64())
)


def yearly_backtest(
    ratings: DataFrame,
    lam: float = DEFAULT_PENALTY,
    slice_ratings: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``(year_rated, n_train, n_scored, n_cold, baseline_rmse, rmse)`` for every year but the first.

    A row is a cold start if its user or movie has no rating in earlier years. The baseline predicts
    the training mean.
    """
    dated = (
        filter_rated(ratings)
        .where("ts IS NOT NULL")
        .withColumn("year_rated", utc_year(F.col("ts")))
    )
    totals = materialize(aggregate_by_movie_year(dated))
    fits = _build_yearly_fits(totals)
    user_matrix = RoutedMatrix(
        dated,
        "user_id",
        "movie_id",
        max(len(fits), 1),
        slice_ratings,
        ["rating", "year_rated"],
    )
    movie_effects = _compute_movie_effects(totals, fits, lam).where(F.lit(bool(fits)))
    user_stats = user_matrix.apply(
        movie_effects, partial(_aggregate_user_stats, fits, lam), _STATS_SCHEMA
    )
    fits_df = F.broadcast(create_literal_table(ratings.sparkSession, fits, _FIT_SCHEMA))
    errors = _compute_errors_with_user_effects(user_stats, lam).join(fits_df, "slot")
    return errors.selectExpr(
        "target AS year_rated", "n_train", "n_scored", "n_cold", "baseline_rmse", "rmse"
    )


def _build_yearly_fits(totals: DataFrame) -> list[_YearlyFit]:
    fits, n_train, train_total = [], 0, 0.0
    for year in sorted(
        collect_at_most(
            totals.groupBy("year_rated").agg(*merge_moments()), MAX_YEARS, "years"
        )
    ):
        if n_train:
            mu = train_total / n_train
            baseline_sse = max(year.squares - mu * (2 * year.total - year.n * mu), 0)
            fits.append(
                _YearlyFit(
                    year.year_rated,
                    len(fits),
                    n_train,
                    mu,
                    math.sqrt(baseline_sse / year.n),
                )
            )
        n_train += year.n
        train_total += year.total
    return fits


def _compute_movie_effects(
    totals: DataFrame, fits: list[_YearlyFit], lam: float
) -> DataFrame:
    """Return an ``effects`` array per movie with one entry per fit, null where it has no earlier rating."""
    effects_sql = ", ".join(
        f"sum(total - n * {fit.mu!r}D) FILTER (WHERE year_rated < {fit.target})"
        f" / (sum(n) FILTER (WHERE year_rated < {fit.target}) + {lam}D)"
        for fit in fits
    )
    return totals.groupBy("movie_id").agg(
        F.expr(f"CAST(array({effects_sql}) AS array<double>) AS effects")
    )


def _aggregate_user_stats(
    fits: list[_YearlyFit], lam: float, pages: Iterable[Page], movie_effects: np.ndarray
) -> pa.Table:
    """Return partial residual statistics for each user whose ratings are split across slices.

    All other users are summed into one row per fit, with a null ``user_id`` and their user effects applied.
    """
    target_years = np.array([[fit.target] for fit in fits])
    means = np.array([[fit.mu] for fit in fits])
    unsliced_totals = np.zeros((3, len(fits)))
    tables = []
    for page in pages:
        (rating, year), effects = page.values, np.ascontiguousarray(
            movie_effects.take(page.places, axis=0).T
        )
        is_train = year < target_years
        is_test = year == target_years
        is_cold_movie = np.isnan(effects)
        residual = rating - means - np.where(is_cold_movie, 0.0, effects)
        terms = (
            is_train,
            is_train * residual,
            is_test,
            is_test & is_cold_movie,
            is_test * residual,
            is_test * residual**2,
        )
        n_before, total_before, n, n_cold, total, squares = stats = [
            page.sums(1.0 * term) for term in terms
        ]
        user_effect = total_before / (np.maximum(n_before, 1) + lam)
        errors = (
            n,
            np.where(n_before > 0, n_cold, n),
            squares + user_effect * (n * user_effect - 2 * total),
        )
        unsliced_totals += np.sum(errors, axis=-1, where=~page.sliced)
        slot, user = np.nonzero(np.broadcast_to(page.sliced, n.shape))
        tables.append(
            pa.table(
                [page.ids[user], slot, *(stat[slot, user] for stat in stats)],
                schema=_STATS_SCHEMA,
            )
        )
    unsliced_table = pa.table(
        [np.arange(len(fits)), *unsliced_totals], ["slot", "n", "n_cold", "squares"]
    )
    return pa.concat_tables(
        [*tables, unsliced_table], promote_options="default"
    ).combine_chunks()


def _compute_errors_with_user_effects(user_stats: DataFrame, lam: float) -> DataFrame:
    """Compute RMSE per fit from user effects and residual moments, avoiding a join back to the ratings."""
    user_effect = F.when(
        F.col("n_before") > 0, F.try_divide("total_before", F.col("n_before") + lam)
    )
    per_user = (
        user_stats.groupBy("user_id", "slot")
        .agg(*sums(*_STATS_COLUMNS))
        .withColumn("effect", user_effect)
    )
    sse = F.expr("sum(squares + coalesce(effect * (n * effect - 2 * total), 0))")
    return per_user.groupBy("slot").agg(
        F.expr("bigint(sum(n)) AS n_scored"),
        F.expr("bigint(sum(if(n_before = 0, n, n_cold))) AS n_cold"),
        F.sqrt(F.greatest(sse, F.lit(0.0)) / F.sum("n")).alias("rmse"),
    )
