"""Enrich raw or aggregated ratings with movie catalogue columns and year features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.features import release_year, utc_year
from ratewright.functions.statistics import merge_moments, moments
from ratewright.operators.joins import lookup_join

FEATURE_COLUMNS = ("title", "genres", "year_released", "year_rated", "years_to_rate")


def filter_rated(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null rating."""
    return df.where(F.col("rating").isNotNull())


def deduplicate_rated_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null rating, deduplicated by ``event_id`` to drop redeliveries."""
    return filter_rated(events).dropDuplicates(["event_id"])


def with_release_year(movies: DataFrame) -> DataFrame:
    """Return the catalogue with ``year_released``, parsed once per movie rather than once per rating."""
    return movies.select(
        "movie_id", "title", "genres", release_year("title").alias("year_released")
    )


def build_genre_codes(movies: DataFrame) -> DataFrame:
    """Build a ``(genres, genre_code)`` lookup table. Numeric codes are cheaper to shuffle than strings."""
    return movies.groupBy("genres").agg(F.min("movie_id").alias("genre_code"))


def with_features(
    df: DataFrame, movies: DataFrame, movie_features: DataFrame | None = None
) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` to rows with ``movie_id`` and ``ts``. Unmatched movies get null catalogue features.

    Columns from the optional ``movie_features`` table are appended last, without a second shuffle of ``df``.
    """
    catalogue = with_release_year(movies)
    extra_cols = []
    if movie_features is not None:
        catalogue = catalogue.join(movie_features, "movie_id", "full")
        extra_cols = movie_features.drop("movie_id").columns
    enriched = _with_years_to_rate(
        lookup_join(df, catalogue, "movie_id").withColumn(
            "year_rated", utc_year(F.col("ts"))
        )
    )
    return (
        enriched.select(*enriched.drop(*extra_cols).columns, *extra_cols)
        if extra_cols
        else enriched
    )


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating moments and row count ``n_rows``, which includes null ratings.

    Also accepts finer-grained aggregates as input, so that several analyses can share one scan.
    """
    return ratings.groupBy("movie_id").agg(*_totals(ratings))


def aggregate_by_movie_year(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate like ``movie_totals``, grouping by movie, ``year_rated`` and any ``group_cols``."""
    year = (
        "year_rated"
        if "year_rated" in ratings.columns
        else utc_year(F.col("ts")).alias("year_rated")
    )
    return ratings.groupBy(*group_cols, "movie_id", year).agg(*_totals(ratings))


def enrich_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the catalogue to per-movie totals, adding ``years_to_rate`` if ``year_rated`` is present.

    Even the most rated movie has only one row per year here, so this join cannot be skewed.
    """
    enriched = totals.join(with_release_year(movies), "movie_id", "left")
    return _with_years_to_rate(enriched) if "year_rated" in totals.columns else enriched


def compute_global_mean(
    totals: DataFrame, sum_col: str = "total", count_col: str = "n"
) -> tuple[int, float | None]:
    """Return the overall rating count and mean from ``totals``, or ``(0, None)`` if there are no ratings."""
    count, rating_sum = totals.agg(F.sum(count_col), F.sum(sum_col)).first()
    return (count, rating_sum / count) if count else (0, None)


def _totals(df: DataFrame) -> list[Column]:
    if "n_rows" in df.columns:
        return [F.sum("n_rows").alias("n_rows"), *merge_moments()]
    return [F.count("*").alias("n_rows"), *moments()]


def _with_years_to_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("years_to_rate", F.col("year_rated") - F.col("year_released"))
