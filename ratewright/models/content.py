"""Ridge regression on movie content features, for cold-start prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.features import MAX_PLAUSIBLE_YEARS, genre_tags
from ratewright.functions.statistics import sums
from ratewright.models.additive import DEFAULT_PENALTY
from ratewright.operators.enrichment import (
    enrich_totals,
    aggregate_by_movie_year,
    filter_rated,
    with_features,
)
from ratewright.operators.joins import lookup_join
from ratewright.operators.linear_systems import ridge_regression

_FEATURES_SQL = """
    map_concat(
        map('intercept', 1D, 'decades', years_to_rate / 10),
        map_from_entries(transform(coalesce(tags, array()), tag -> struct('tag:' || tag, 1D)))
    ) AS features"""


def fit_content_coefficients(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``(term, n, coefficient)`` for the intercept, decades since release and each genre tag.

    All coefficients except the intercept have an L2 penalty of ``lam``. Ratings that share a genre
    string and years-to-rate have the same features, so they are fitted as one weighted example.
    """
    totals = enrich_totals(aggregate_by_movie_year(filter_rated(ratings)), movies)
    examples = (
        totals.where(F.col("years_to_rate") <= MAX_PLAUSIBLE_YEARS)
        .groupBy("genres", "years_to_rate")
        .agg(*sums("n", "total"))
        .withColumn("tags", genre_tags("genres"))
        .selectExpr("n", "total", _FEATURES_SQL)
    )
    penalty = F.when(F.col("key") == "intercept", 0).otherwise(lam)
    return ridge_regression(examples, penalty).toDF("term", "n", "coefficient")


def predict_from_content(
    coefficients: DataFrame, df: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add ``prediction`` to rows with ``movie_id`` and ``ts``; it is null if no coefficients were fitted.

    A tag without a coefficient contributes 0, as does a release year that is missing or outside
    the plausible range.
    """
    base_coefficients = coefficients.where("term IN ('intercept', 'decades')").select(
        "term", "coefficient"
    )
    intercept, decade_slope = map(
        dict(base_coefficients.collect()).get, ("intercept", "decades")
    )
    terms = movies.select("movie_id", F.explode(genre_tags("genres"))).selectExpr(
        "movie_id", "'tag:' || col AS term"
    )
    tag_scores = (
        lookup_join(terms, coefficients, "term")
        .groupBy("movie_id")
        .agg(F.sum("coefficient").alias("from_tags"))
    )
    decades = F.when(
        F.abs("years_to_rate") <= MAX_PLAUSIBLE_YEARS, F.col("years_to_rate") / 10
    )
    prediction = (
        F.zeroifnull("from_tags") + F.zeroifnull(decades * decade_slope) + intercept
    )
    enriched = lookup_join(
        with_features(df, movies), tag_scores, "movie_id", keys_from=df
    )
    return enriched.select(*df.columns, prediction.alias("prediction"))
