"""Cross-validation and factor ablation for the additive model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.models.additive import (
    ALL_FACTORS,
    DEFAULT_PENALTY,
    ID_FACTORS,
    AdditiveModel,
    fit_variants,
)
from ratewright.models.sweep import Penalties, PenaltySweep
from ratewright.operators.enrichment import filter_rated
from ratewright.operators.holdout import DEFAULT_SEED, SampleSpec, filter_folds
from ratewright.operators.joins import union_by_name
from ratewright.plans.tuning import COARSE_GRID
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import repartition_if_small

CROSS_VALIDATION_FOLDS = 5


def cross_validate(
    ratings: DataFrame,
    k: int = CROSS_VALIDATION_FOLDS,
    grid: Sequence[float] = COARSE_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate the movie-and-user model and return ``(fold_no, lam, n_held, rmse, pooled_rmse)``.

    Folds are assigned by a hash of user and movie, so duplicate pairs are held out together.
    All ``k`` splits and all penalties are fitted in one sweep.
    """
    fold_no = (
        F.expr(f"bigint(conv(left({SampleSpec('cv', seed).digest}, 8), 16, 10))") % k
    )
    folds = materialize(
        repartition_if_small(
            filter_rated(ratings).select("user_id", "movie_id", "rating")
        ).withColumn("fold", fold_no)
    )
    settings = [Penalties.shared(lam, 2) for lam in grid]
    trials = [[fold] for fold in range(k)]
    errors = PenaltySweep(folds, None, settings, trials).errors()
    penalty_window = Window.partitionBy("setting")
    pooled_rmse = F.sqrt(
        F.sum(F.expr("n * rmse * rmse")).over(penalty_window)
        / F.sum("n").over(penalty_window)
    )
    return errors.select(
        F.col("fold").alias("fold_no"),
        F.get(F.lit(list(grid)), "setting").alias("lam"),
        F.col("n").alias("n_held"),
        "rmse",
        pooled_rmse.alias("pooled_rmse"),
    )


def factor_ablation(
    folds: DataFrame, movies: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``(dropped, n_test, rmse, mse_increase, se)`` for the full model and each single-factor ablation.

    Errors are paired row by row with the full model's, so ``se`` shows whether an increase exceeds
    noise. All five fits share their scans of the ratings, and id effects shared with the full model
    are joined to the test rows only once.
    """
    variants = [
        [factor for factor in ALL_FACTORS if factor != dropped]
        for dropped in (None, *ALL_FACTORS)
    ]
    full_model, *ablated_models = fit_variants(
        filter_folds(folds, "train"), movies, variants, lam
    )
    columns = [*ALL_FACTORS, *[f"{factor}_effect" for factor in ID_FACTORS], "rating"]
    scored = full_model.residuals(filter_folds(folds, "test"), movies)
    test = materialize(scored.selectExpr(*columns, "residual * residual AS full_error"))

    def compute_residuals(model: AdditiveModel) -> DataFrame:
        refit_effects = {
            factor: table
            for factor, table in model.effects.items()
            if table is not full_model.effects[factor]
        }
        shared_effect = sum(
            F.zeroifnull(f"{factor}_effect")
            for factor in model.effects
            if factor not in refit_effects
        )
        partial_residuals = test.select(
            "full_error",
            *refit_effects,
            (F.col("rating") - shared_effect).alias("rating"),
        )
        return replace(model, effects=refit_effects).residuals(partial_residuals)

    errors = [
        test.selectExpr("'none' AS dropped", "full_error", "full_error AS error")
    ] + [
        compute_residuals(model).selectExpr(
            f"'{factor}' AS dropped", "full_error", "residual * residual AS error"
        )
        for factor, model in zip(ALL_FACTORS, ablated_models, strict=True)
    ]
    return (
        union_by_name(errors)
        .groupBy("dropped")
        .agg(
            F.count("*").alias("n_test"),
            F.expr("sqrt(avg(error)) AS rmse"),
            F.expr("avg(error - full_error) AS mse_increase"),
            F.expr("stddev_samp(error - full_error) / sqrt(count(*)) AS se"),
        )
    )
