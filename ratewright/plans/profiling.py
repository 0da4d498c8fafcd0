"""Data profiling for a ratings table: table, column, movie and user statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.statistics import (
    any_missing,
    mean,
    merge_moments,
    moments,
    standard_deviation,
)
from ratewright.operators.correlation import correlation_matrix
from ratewright.operators.enrichment import (
    FEATURE_COLUMNS,
    enrich_totals,
    aggregate_by_movie_year,
    filter_rated,
    with_features,
)
from ratewright.operators.joins import union_by_name
from ratewright.operators.ranking import top_k_rows
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import repartition_if_small
from ratewright.sources.dataset import RATING_COLUMNS

PREVIEW_ROWS = 6
CORRELATED_COLUMNS = (
    "rating",
    "movie_id",
    "user_id",
    "year_released",
    "year_rated",
    "years_to_rate",
)


def summarize_table(ratings: DataFrame) -> DataFrame:
    """Return one row with the table's shape, distinct user, movie and pair counts, and a missing-value flag."""
    metrics = union_by_name(
        [
            ratings.agg(
                F.count("*").alias("n_rows"),
                F.avg("rating").alias("mean_rating"),
                any_missing(ratings).alias("any_missing"),
            ),
            # Separate column-pruned scans are cheaper than expanding every row once per distinct count.
            ratings.agg(F.count_distinct("user_id").alias("n_users")),
            ratings.agg(F.count_distinct("movie_id").alias("n_movies")),
            ratings.agg(F.count_distinct("user_id", "movie_id").alias("n_pairs")),
        ]
    )
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns]).select(
        "n_rows",
        F.lit(len(ratings.columns)).alias("n_columns"),
        "n_users",
        "n_movies",
        "n_pairs",
        F.expr("try_divide(n_pairs, double(n_users) * n_movies) AS density"),
        "mean_rating",
        "any_missing",
    )


def column_profile(
    ratings: DataFrame, movies: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return the type, null count, distinct count and range of each column of the enriched ratings.

    Null counts as one distinct value. Columns that depend only on the movie and the year are
    profiled from the output of ``aggregate_by_movie_year``, which avoids joining titles to individual
    ratings. Pass that output as ``totals`` if it is already materialized.
    """
    per_movie_year = enrich_totals(
        materialize(aggregate_by_movie_year(ratings)) if totals is None else totals,
        movies,
    )
    return union_by_name(
        (
            _profile_column(per_movie_year, name, position, F.col("n_rows"))
            if name in per_movie_year.columns
            else _profile_column(ratings, name, position, F.lit(1))
        )
        for position, name in enumerate((*RATING_COLUMNS, *FEATURE_COLUMNS), 1)
    )


def preview_rows(
    ratings: DataFrame, movies: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` enriched ratings by user, movie, timestamp and rating, numbered as ``row_no``."""
    first_rows = top_k_rows(
        ratings, ["user_id", "movie_id", "ts", "rating"], count, "row_no"
    )
    return with_features(materialize(first_rows), movies).orderBy("row_no")


def feature_correlations(
    ratings: DataFrame,
    movies: DataFrame,
    columns=CORRELATED_COLUMNS,
    enriched: DataFrame | None = None,
) -> DataFrame:
    """Compute pairwise correlations among ``columns`` of the enriched ratings.

    Unknown columns only trigger a warning. Pass the enriched ratings as ``enriched`` if already materialized.
    """
    return correlation_matrix(
        (
            with_features(repartition_if_small(ratings), movies)
            if enriched is None
            else repartition_if_small(enriched)
        ),
        columns,
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, distinct users, mean, exact median and standard deviation per movie.

    Covers every movie that is rated or in the catalogue. The median is computed from the movie's
    rating histogram, which has at most eleven bins.
    """
    rated = filter_rated(ratings)
    movie_window = Window.partitionBy("movie_id")
    cumulative_n = F.sum("n").over(movie_window.orderBy("rating"))
    half_n = F.sum("n").over(movie_window) / 2
    stats = (
        rated.groupBy("movie_id", "rating")
        .agg(*moments())
        .withColumn("lower", F.when(cumulative_n >= half_n, F.col("rating")))
        .withColumn("upper", F.when(cumulative_n > half_n, F.col("rating")))
        .groupBy("movie_id")
        .agg(
            *merge_moments(),
            ((F.min("lower") + F.min("upper")) / 2).alias("median_rating"),
        )
    )
    user_counts = rated.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return (
        stats.join(user_counts, "movie_id")
        .join(movies.select("movie_id", "title"), "movie_id", "full")
        .select(
            "movie_id",
            "title",
            F.zeroifnull("n").alias("n"),
            F.zeroifnull("n_users").alias("n_users"),
            mean().alias("mean_rating"),
            "median_rating",
            standard_deviation().alias("sd_rating"),
        )
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct movies, mean, standard deviation and first and last timestamp per user."""
    stats = (
        filter_rated(ratings)
        .groupBy("user_id")
        .agg(
            *moments(),
            F.count_distinct("movie_id").alias("n_movies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return stats.select(
        "user_id",
        "n",
        "n_movies",
        mean().alias("mean_rating"),
        standard_deviation().alias("sd_rating"),
        "first_ts",
        "last_ts",
    )


def _profile_column(
    df: DataFrame, name: str, position: int, weight: Column
) -> DataFrame:
    sql_type = dict(df.dtypes)[name]
    numeric_expr, text_expr = (
        ("NULL", "value") if sql_type == "string" else ("value", "NULL")
    )
    value_counts = df.groupBy(F.col(name).alias("value")).agg(F.sum(weight).alias("n"))
    return value_counts.selectExpr(
        f"'{name}' AS column_name",
        f"{position} AS column_no",
        f"'{sql_type}' AS type_name",
        "zeroifnull(sum(n) FILTER (WHERE value IS NULL)) AS n_missing",
        "count(*) AS n_distinct",
        f"double(min({numeric_expr})) AS min_number",
        f"double(max({numeric_expr})) AS max_number",
        f"string(min({text_expr})) AS min_text",
        f"string(max({text_expr})) AS max_text",
    )
