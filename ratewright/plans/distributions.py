"""Distributions of ratings by value, release year, movie and user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.operators.enrichment import enrich_totals, movie_totals
from ratewright.operators.histograms import LOG_BINS, group_size_histogram, histogram

# Bin widths, in stars and in years.
RATING_BIN_WIDTH = 0.25
YEAR_BIN_WIDTH = 2


def rating_histogram(ratings: DataFrame, width: float = RATING_BIN_WIDTH) -> DataFrame:
    """Return ``(centre, n, row_share)`` per rating bin. At the default width each half star has its own bin."""
    frequencies = ratings.groupBy("rating").agg(F.count("*").alias("n"))
    return histogram(frequencies, F.col("rating"), width).select(
        (F.col("bin_no") * width).alias("centre"),
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("row_share"),
    )


def release_year_histogram(
    ratings: DataFrame, movies: DataFrame, width: int = YEAR_BIN_WIDTH
) -> DataFrame:
    """Return row counts per release year bin as ``(centre, n)``, excluding movies without a release year."""
    frequencies = enrich_totals(movie_totals(ratings), movies).selectExpr(
        "year_released", "n_rows AS n"
    )
    bins = histogram(frequencies, F.col("year_released"), width)
    return bins.select((F.col("bin_no") * width).cast("int").alias("centre"), "n")


def movie_popularity_histogram(ratings: DataFrame, bins: int = LOG_BINS) -> DataFrame:
    """Return a log-scale histogram of row counts per movie."""
    return group_size_histogram(ratings, "movie_id", bins).withColumnRenamed(
        "n", "n_movies"
    )


def user_activity_histogram(ratings: DataFrame, bins: int = LOG_BINS) -> DataFrame:
    """Return a log-scale histogram of row counts per user."""
    return group_size_histogram(ratings, "user_id", bins).withColumnRenamed(
        "n", "n_users"
    )
