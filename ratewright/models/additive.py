"""Additive model that predicts a rating as the global mean plus one effect per factor.

Factors are fitted sequentially, in a single pass. With penalty ``lam``, the effect of a value is
``sum(rating - mu - earlier effects) / (n + lam)`` over its ``n`` rows, so effects based on few
ratings shrink towards 0. Null is treated as a regular factor value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.features import utc_year
from ratewright.functions.statistics import regularized_bias, sums
from ratewright.operators.colocation import is_salted, colocated_join
from ratewright.operators.enrichment import (
    FEATURE_COLUMNS,
    enrich_totals,
    build_genre_codes,
    compute_global_mean,
    filter_rated,
    with_features,
)
from ratewright.operators.grids import create_literal_table
from ratewright.operators.joins import join_on_keys, lookup_join, union_by_name
from ratewright.operators.net_totals import fit_effects_with_residual_totals
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import broadcast_limit, get_source_bytes
from ratewright.sources.table import Table

ID_FACTORS = ("movie_id", "user_id")
CATALOGUE_FACTORS = ("years_to_rate", "genres")
ALL_FACTORS = ID_FACTORS + CATALOGUE_FACTORS

DEFAULT_PENALTY = 5.0
# The root mean squared error that a model has to reach.
TARGET_RMSE = 0.8649
# Lower and upper bounds for clipped predictions.
RATING_SCALE = (0.5, 5.0)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the global mean ``mu`` of ``n`` ratings and a ``(<factor>, n, effect)`` table per factor.

    ``mu`` is None if the training data had no ratings; every prediction is then null.
    """

    mu: float | None
    n: int
    lam: float
    effects: Mapping[str, DataFrame]

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        attached: Sequence[str] = (),
    ) -> DataFrame:
        """Add an unclipped ``prediction`` column. Factor values unseen in training contribute 0.

        Also adds ``n_unseen``, the number of unseen values, and ``<factor>_effect`` and
        ``<factor>_n``, which are null for unseen values. Pass ``movies`` unless ``df`` already has a
        column for each factor. If ``df`` is bucketed by an ID, that ID's effects are joined first, without
        shuffling ``df``. For factors in ``attached``, ``df`` must already contain ``<factor>_effect``.
        """
        tables = {
            factor: table.withColumnsRenamed(
                {"n": f"{factor}_n", "effect": f"{factor}_effect"}
            )
            for factor, table in self.effects.items()
            if factor not in attached
        }
        joined = df
        for factor in ID_FACTORS:
            if factor in tables and is_salted(df, factor):
                joined = colocated_join(joined, tables.pop(factor), factor)
        combine_joins = (
            movies is not None
            and "movie_id" in tables
            and _all_require_shuffle(df, movies, tables["movie_id"])
        )
        movie_effects = tables.pop("movie_id") if combine_joins else None
        scored = enriched = (
            joined if movies is None else with_features(joined, movies, movie_effects)
        )
        # Join user effects last: they are the most likely to need a shuffle, and text columns are no longer needed by then.
        for factor in sorted(tables, key=lambda factor: factor == "user_id"):
            key_source = df if factor in df.columns else enriched
            scored = lookup_join(
                scored,
                tables[factor],
                factor,
                match_nulls=factor not in ID_FACTORS,
                keys_from=key_source,
            )
        effects = [F.col(f"{factor}_effect") for factor in self.effects]
        return scored.withColumns(
            {
                "prediction": sum(
                    map(F.zeroifnull, effects), F.lit(self.mu).cast("double")
                ),
                "n_unseen": sum(
                    (effect.isNull().cast("int") for effect in effects), F.lit(0)
                ),
            }
        )

    def residuals(
        self, ratings: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Return the rated rows with the ``predict`` columns and ``residual`` (rating minus prediction)."""
        return self.predict(filter_rated(ratings), movies).withColumn(
            "residual", F.expr("rating - prediction")
        )

    def first(self, n_factors: int) -> "AdditiveModel":
        """Return a model with only the first ``n_factors`` factors. Their effects do not depend on later factors."""
        return replace(self, effects=dict(list(self.effects.items())[:n_factors]))

    def extended(
        self, ratings: DataFrame, movies: DataFrame | None, factors: Sequence[str]
    ) -> "AdditiveModel":
        """Fit additional ``factors``, in order, to this model's residuals on ``ratings``."""
        if not factors:
            return self
        # Non-ID factors have low cardinality, so they can share a single scan once no ID factors remain.
        batch = factors[:1] if set(factors) & set(ID_FACTORS) else factors
        groups = self._residual_totals(ratings, movies, batch)
        if len(batch) > 1:
            groups = materialize(groups)
        fitted = replace(
            self,
            effects={
                **self.effects,
                **_fit_effects_from_groups(groups, batch, self.lam),
            },
        )
        return fitted.extended(ratings, movies, factors[len(batch) :])

    def as_rows(self) -> DataFrame:
        """Return the model as ``(factor, factor_value, n, effect)`` rows, with the mean as factor ``mu``."""
        tables = [
            table.selectExpr(
                f"'{factor}' AS factor",
                f"string({factor}) AS factor_value",
                "n",
                "effect",
            )
            for factor, table in self.effects.items()
        ]
        mean = create_literal_table(
            self._spark(),
            [("mu", self.n, self.mu)],
            "factor string, n bigint, effect double",
        )
        return union_by_name([*tables, mean])

    def save(self, path: str) -> None:
        """Save the model to ``path`` atomically. Readers see the previous model until the write completes."""
        tables = union_by_name(
            table.withColumn("factor", F.lit(factor))
            for factor, table in self.effects.items()
        )
        properties = {
            "mu": self.mu,
            "n": self.n,
            "lam": self.lam,
            "factors": list(self.effects),
        }
        Table(self._spark(), path).replace(tables, "factor", **properties)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the latest model saved at ``path``."""
        snapshot = Table(spark, path).snapshot()
        properties = snapshot.properties
        effects = {
            factor: snapshot.partition(factor, factor, "n", "effect")
            for factor in properties["factors"]
        }
        return cls(properties["mu"], properties["n"], properties["lam"], effects)

    def _residual_totals(
        self, ratings: DataFrame, movies: DataFrame | None, factors: Sequence[str]
    ) -> DataFrame:
        """Return the row count ``n`` and residual sum ``total`` for each combination of ``factors``."""
        agg_exprs = F.count("*").alias("n"), F.sum("residual").alias("total")
        catalogue_cols = set(FEATURE_COLUMNS) - set(ratings.columns)
        if movies is None or not set(factors) <= catalogue_cols:
            catalogue = (
                movies if _needs_catalogue(ratings, [*self.effects, *factors]) else None
            )
            return self.residuals(ratings, catalogue).groupBy(*factors).agg(*agg_exprs)

        # Pre-aggregate by movie and year before joining their features, to keep text columns off individual ratings.
        group_factors = [
            factor for factor in self.effects if factor in {"movie_id", *catalogue_cols}
        ]
        row_model = replace(
            self,
            effects={
                name: table
                for name, table in self.effects.items()
                if name not in group_factors
            },
        )
        residuals = row_model.residuals(
            ratings.withColumn("year_rated", utc_year(F.col("ts")))
        )
        groups = enrich_totals(
            residuals.groupBy("movie_id", "year_rated").agg(*agg_exprs), movies
        )
        for factor in group_factors:
            effects = self.effects[factor].select(factor, "effect")
            joined = join_on_keys(
                groups, effects, [factor], match_nulls=factor not in ID_FACTORS
            )
            groups = joined.withColumn(
                "total", F.expr("total - n * coalesce(effect, 0)")
            ).drop("effect")
        return groups.groupBy(*factors).agg(*sums("n", "total"))

    def _spark(self) -> SparkSession:
        return next(iter(self.effects.values())).sparkSession


def fit_additive(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    factors: Sequence[str] | None = None,
    lam: float = DEFAULT_PENALTY,
) -> AdditiveModel:
    """Fit the global mean and the effects of ``factors`` on the rated rows.

    The default factors are movie and user, followed by years-to-rate and genres if ``movies`` is
    given. Any other column of ``ratings`` can also be used as a factor.
    """
    if lam < 0:
        raise ValueError(f"The penalty must not be negative, got {lam}")
    first_factor, *remaining_factors = factors or (
        ID_FACTORS if movies is None else ALL_FACTORS
    )
    if (first_factor, *remaining_factors) == ALL_FACTORS and _should_group_by_user(
        ratings, movies
    ):
        return fit_variants(ratings, movies, [ALL_FACTORS], lam)[0]
    rated = filter_rated(ratings)
    if _needs_catalogue(ratings, [first_factor]):
        rated = with_features(rated, movies)
    totals = materialize(
        rated.groupBy(first_factor).agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    n, mu = compute_global_mean(totals)
    effects = totals.select(
        first_factor, "n", regularized_bias(mu, lam).alias("effect")
    )
    return AdditiveModel(mu, n, float(lam), {first_factor: effects}).extended(
        ratings, movies, remaining_factors
    )


def fit_variants(
    ratings: DataFrame,
    movies: DataFrame | None,
    variants: Sequence[Sequence[str]],
    lam: float = DEFAULT_PENALTY,
) -> list[AdditiveModel]:
    """Fit one model per variant (``ALL_FACTORS`` with at most one omitted). Identical ID effects share a table.

    The ratings are joined to movies once and grouped by user once, regardless of the number of variants.
    """
    if any(
        [name for name in ALL_FACTORS if name in variant] != list(variant)
        or len(variant) < 3
        for variant in variants
    ):
        raise ValueError(
            f"A variant must keep the order of {ALL_FACTORS} and leave out one of them at most"
        )
    movie_model = fit_additive(ratings, factors=["movie_id"], lam=lam)
    rated, movie_lookup, genre_codes = _with_movie_effects(
        ratings, movies, movie_model.effects["movie_id"]
    )
    centred = F.col("rating") - F.lit(movie_model.mu).cast("double")
    rated = rated.withColumns(
        {"centred": centred, "residual": centred - F.zeroifnull("effect")}
    )

    def get_target_col(factors: Sequence[str]) -> str:
        return "residual" if "movie_id" in factors else "centred"

    target_cols = sorted(set(map(get_target_col, variants)))
    gross_cols = sorted(
        {get_target_col(factors) for factors in variants if "user_id" not in factors}
    )
    group_cols = (
        CATALOGUE_FACTORS if genre_codes is None else ("years_to_rate", "genre_code")
    )
    users, groups = fit_effects_with_residual_totals(
        rated,
        "user_id",
        group_cols,
        target_cols,
        lam,
        gross=gross_cols,
        keys_from=ratings,
    )
    groups = (
        groups
        if genre_codes is None
        else lookup_join(groups, genre_codes, "genre_code")
    )
    user_effects = {
        name: users.selectExpr("user_id", "n", f"{name}_effect AS effect")
        for name in target_cols
    }
    discard(movie_lookup)

    def fit_variant(factors: Sequence[str]) -> AdditiveModel:
        id_effects = {
            **movie_model.effects,
            "user_id": user_effects[get_target_col(factors)],
        }
        total = F.col(
            f"{get_target_col(factors)}_net"
            if "user_id" in factors
            else get_target_col(factors)
        ).alias("total")
        remaining_factors = [factor for factor in factors if factor not in id_effects]
        effects = id_effects | _fit_effects_from_groups(
            groups.select(*remaining_factors, "n", total), remaining_factors, lam
        )
        return replace(
            movie_model, effects={factor: effects[factor] for factor in factors}
        )

    return run_in_parallel(
        ratings.sparkSession, *[partial(fit_variant, factors) for factors in variants]
    )


def _should_group_by_user(ratings: DataFrame, movies: DataFrame | None) -> bool:
    """Return whether the ratings are not already bucketed by user, and have either the standard features or none."""
    dtypes = dict(ratings.dtypes)
    has_features = [dtypes.get(factor) for factor in CATALOGUE_FACTORS] == [
        "int",
        "string",
    ]
    can_join_features = movies is not None and dtypes.keys().isdisjoint(FEATURE_COLUMNS)
    return (has_features or can_join_features) and not is_salted(ratings, "user_id")


def _with_movie_effects(
    ratings: DataFrame, movies: DataFrame | None, effects: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the rated rows with ``effect`` and all factors, the movie lookup table, and any codes that replace genres."""
    effects = effects.select("movie_id", "effect")
    if not _needs_catalogue(ratings, CATALOGUE_FACTORS):
        return (
            lookup_join(
                filter_rated(ratings).select(*ALL_FACTORS, "rating"),
                effects,
                "movie_id",
            ),
            effects,
            None,
        )
    genre_codes = materialize(build_genre_codes(movies))
    enriched = lookup_join(
        enrich_totals(effects, movies), genre_codes, "genres", keys_from=movies
    )
    movie_lookup = materialize(
        enriched.select("movie_id", "effect", "year_released", "genre_code")
    )
    rated = filter_rated(ratings).select(
        *ID_FACTORS, "rating", utc_year(F.col("ts")).alias("year_rated")
    )
    rated = lookup_join(rated, movie_lookup, "movie_id", keys_from=ratings)
    return (
        rated.withColumn("years_to_rate", F.expr("year_rated - year_released")),
        movie_lookup,
        genre_codes,
    )


def _all_require_shuffle(*dfs: DataFrame) -> bool:
    """Return whether every DataFrame is non-streaming and too large to broadcast."""
    return all(
        not df.isStreaming and get_source_bytes(df) > broadcast_limit(df.sparkSession)
        for df in dfs
    )


def _needs_catalogue(ratings: DataFrame, factors: Sequence[str]) -> bool:
    return any(factor not in ratings.columns for factor in factors)


def _fit_effects_from_groups(
    groups: DataFrame, factors: Sequence[str], lam: float
) -> dict[str, DataFrame]:
    """Fit the effects of ``factors`` from the row count ``n`` and residual sum ``total`` of each combination."""
    effect = F.sum("total") / (F.sum("n") + lam)
    effects = {}
    for factor in factors:
        effects[factor] = materialize(
            groups.groupBy(factor).agg(F.sum("n").alias("n"), effect.alias("effect"))
        )
        if factor != factors[-1]:
            joined = lookup_join(
                groups, effects[factor].drop("n"), factor, match_nulls=True
            )
            groups = joined.withColumn("total", F.expr("total - n * effect")).drop(
                "effect"
            )
    return effects
