"""Exploratory analysis job that publishes the report tables for the dev set (train and test folds)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.statistics import mean, merge_moments, moments, standard_error
from ratewright.operators.distinct_counts import count_distinct_per_value
from ratewright.operators.enrichment import (
    enrich_totals,
    aggregate_by_movie_year,
    with_features,
)
from ratewright.operators.joins import union_by_name
from ratewright.operators.sampling import incidence_sample
from ratewright.plans import distributions, profiling, trends
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.table import Table

SECTIONS = ("rating", "year_released", "years_to_rate", "genres")


def group_profiles(
    ratings: DataFrame,
    movies: DataFrame,
    totals: DataFrame,
    enriched: DataFrame | None = None,
) -> DataFrame:
    """Compute row, user and movie counts, mean and standard error, overall and by each column of ``SECTIONS``.

    ``section`` holds the column name, or ``all``, and ``group_value`` holds its value as a string.
    ``totals`` is the output of ``aggregate_by_movie_year`` for the ratings. Pass the ratings with
    their features as ``enriched`` if they are already materialized.
    """
    enriched_totals = enrich_totals(totals, movies)
    enriched = _materialize_features(ratings, movies) if enriched is None else enriched
    totals_by_section = {
        "all": totals,
        "rating": enriched.groupBy("rating", "movie_id").agg(*moments()),
    }
    user_counts = count_distinct_per_value(enriched, "user_id", SECTIONS)
    partial_stats = [
        user_counts.toDF("section", "group_value", "n_users").fillna("all", ["section"])
    ]
    for section in ("all", *SECTIONS):
        per_movie = totals_by_section.get(section, enriched_totals)
        group_cols = [] if section == "all" else [section]
        label_exprs = [
            f"'{section}' AS section",
            f"string({section if group_cols else 'NULL'}) AS group_value",
        ]
        stats = per_movie.groupBy(*group_cols).agg(
            *merge_moments(), F.count_distinct("movie_id").alias("n_movies")
        )
        partial_stats.append(
            stats.selectExpr(*label_exprs, "n", "total", "squares", "n_movies")
        )
    distinct_counts = [
        F.zeroifnull(F.max(name)).alias(name) for name in ("n_users", "n_movies")
    ]
    group_stats = (
        union_by_name(partial_stats)
        .groupBy("section", "group_value")
        .agg(*merge_moments(), *distinct_counts)
    )
    return group_stats.where("n > 0").select(
        "section",
        "group_value",
        "n",
        "n_users",
        "n_movies",
        mean().alias("mean_rating"),
        standard_error().alias("se"),
    )


@transient_scratch()
def publish_report(working: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Publish the report tables under ``report`` and return the ``group_profiles`` table, which is written last.

    ``working`` should be the stored train and test rows, so that validation data cannot leak into
    the models. The year and genre tables share one aggregation of these ratings, and the tables
    that need row-level data share one join to the catalogue.
    """
    spark = working.sparkSession
    enriched = _materialize_features(working, movies)
    totals = materialize(aggregate_by_movie_year(enriched))
    table_builders = {
        "column_profile": partial(profiling.column_profile, working, movies, totals),
        "correlation_matrix": partial(
            profiling.feature_correlations, working, movies, enriched=enriched
        ),
        "preview_rows": partial(profiling.preview_rows, working, movies),
        "incidence_sample": partial(incidence_sample, working),
        "movie_popularity_histogram": partial(
            distributions.movie_popularity_histogram, working
        ),
        "user_activity_histogram": partial(
            distributions.user_activity_histogram, working
        ),
        "rating_histogram": partial(distributions.rating_histogram, working),
        "genre_intervals": partial(trends.genre_intervals, totals, movies),
        "release_year_histogram": partial(
            distributions.release_year_histogram, totals, movies
        ),
        "years_trend_smooth": partial(trends.years_trend, totals, movies),
        "supported_years_trend_band": partial(
            trends.supported_years_trend, totals, movies
        ),
    }

    def publish_table(name: str) -> None:
        Table(spark, f"{output}/report/{name}").replace(table_builders[name]())

    def build_profiles() -> DataFrame:
        return materialize(group_profiles(working, movies, totals, enriched))

    profiles, *_ = run_in_parallel(
        spark,
        build_profiles,
        *[partial(publish_table, name) for name in table_builders],
    )
    return Table(spark, f"{output}/report/group_profiles").replace(profiles)


def _materialize_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return materialize(
        with_features(ratings, movies).select(*profiling.CORRELATED_COLUMNS, "genres")
    )
