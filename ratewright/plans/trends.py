"""Mean rating trends by time, genre and popularity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.features import (
    MAX_PLAUSIBLE_YEARS,
    genre_tags,
    tag_count,
    utc_year,
)
from ratewright.functions.statistics import (
    mean,
    merge_moments,
    moments,
    standard_error,
    sums,
)
from ratewright.operators.audiences import count_users_per_label
from ratewright.operators.curves import with_interpolated_curve
from ratewright.operators.enrichment import (
    enrich_totals,
    movie_totals,
    aggregate_by_movie_year,
    compute_global_mean,
    filter_rated,
    with_features,
)
from ratewright.operators.joins import join_on_keys
from ratewright.operators.ranking import with_row_number
from ratewright.operators.row_smoothing import smooth_rows
from ratewright.operators.smoothing import smooth
from ratewright.runtime.scratch import materialize


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support for a group: at least ``rows`` ratings, or at least ``1 / one_in`` of all ratings."""

    rows: int
    one_in: int

    def is_met(self, n: Column, n_total: Column | int) -> Column:
        return (n >= self.rows) | (n * self.one_in >= n_total)


# Support required for a group's mean to be reliable, and for a genre string to count as major.
MIN_SUPPORT = SupportThreshold(rows=10_000, one_in=900)
HIGH_SUPPORT = SupportThreshold(rows=100_000, one_in=90)

MAX_TAGS_IN_RANKING = 2
# Half-width of an error bar, in standard errors.
ERROR_BAR_SE_MULTIPLIER = 2


def yearly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating count, active and new users, mean rating and half-star fraction per UTC year."""
    first_year = F.min("year_rated").over(Window.partitionBy("user_id"))
    return (
        filter_rated(ratings)
        .groupBy("user_id", utc_year(F.col("ts")).alias("year_rated"))
        .agg(
            *moments(), F.count_if(F.col("rating") != F.floor("rating")).alias("halves")
        )
        .withColumn("is_new", F.col("year_rated") == first_year)
        .groupBy("year_rated")
        .agg(
            *sums("n", "total", "halves"),
            F.count("*").alias("n_users"),
            F.count_if("is_new").alias("n_new_users"),
        )
        .withColumns(
            {"mean_rating": mean(), "half_star_share": F.col("halves") / F.col("n")}
        )
        .drop("total", "halves")
    )


def years_to_rate_means(
    ratings: DataFrame, movies: DataFrame, support: SupportThreshold = MIN_SUPPORT
) -> DataFrame:
    """Return ``(years_to_rate, n, mean_rating, supported)``. Four-digit years limit this to about 10,000 rows."""
    groups = _aggregate_rated_groups(
        aggregate_by_movie_year(ratings), movies, "years_to_rate"
    )
    is_supported = support.is_met(F.col("n"), F.sum("n").over(Window.partitionBy()))
    return groups.select(
        "years_to_rate",
        "n",
        mean().alias("mean_rating"),
        is_supported.alias("supported"),
    )


def filter_supported_years(
    ratings: DataFrame, movies: DataFrame, support: SupportThreshold = MIN_SUPPORT
) -> DataFrame:
    """Return the rated rows whose years-to-rate group meets the support threshold, with the group size."""
    groups = years_to_rate_means(ratings, movies, support).where("supported")
    group_sizes = F.broadcast(groups.selectExpr("years_to_rate", "n AS group_size"))
    enriched = with_features(filter_rated(ratings), movies).select(
        *ratings.columns, "years_to_rate"
    )
    return join_on_keys(
        enriched, group_sizes, ["years_to_rate"], "inner", match_nulls=True
    )


def years_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit a smooth curve to the mean ratings of all years-to-rate groups up to ``MAX_PLAUSIBLE_YEARS``."""
    points = years_to_rate_means(ratings, movies).where(
        F.col("years_to_rate") <= MAX_PLAUSIBLE_YEARS
    )
    return smooth(points, "years_to_rate", "mean_rating", confidence=None)


def supported_years_trend(
    ratings: DataFrame, movies: DataFrame, support: SupportThreshold = MIN_SUPPORT
) -> DataFrame:
    """Fit the ``years_trend`` curve to groups that meet the support threshold, with a 95% confidence band."""
    points = years_to_rate_means(ratings, movies, support).where(
        F.col("years_to_rate") <= MAX_PLAUSIBLE_YEARS
    )
    return smooth(points.where("supported"), "years_to_rate", "mean_rating")


def tag_years_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit one ``years_trend`` curve per genre tag, to show how each genre's ratings vary with movie age."""
    points = (
        _aggregate_rated_groups(
            aggregate_by_movie_year(ratings), movies, "genres", "years_to_rate"
        )
        .where(F.col("years_to_rate") <= MAX_PLAUSIBLE_YEARS)
        .withColumn("tag", F.explode(genre_tags("genres")))
        .groupBy("tag", "years_to_rate")
        .agg(*merge_moments())
    )
    return smooth(
        points.withColumn("mean_rating", mean()),
        "years_to_rate",
        "mean_rating",
        ["tag"],
        confidence=None,
    )


def detrended_means(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n, mean_rating, usual_rating, excess)`` for comparing ids rated in different years.

    ``usual_rating`` is the global smoothed trend averaged over the id's rating timestamps, or null if there
    are too few ratings to fit a trend. Rows with a null rating or a null or zero timestamp are excluded.
    """
    timestamped = filter_rated(ratings).where("ts > 0")
    means = F.avg("rating").alias("mean_rating"), F.avg("fit").alias("usual_rating")
    groups = with_interpolated_curve(
        timestamped, smooth_rows(timestamped, "ts", "rating"), "ts"
    ).groupBy(key)
    return groups.agg(F.count("*").alias("n"), *means).withColumn(
        "excess", F.expr("mean_rating - usual_rating")
    )


def genre_string_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows and movies per exact genre string, numbered as ``place`` in code point order, nulls last."""
    groups = enrich_totals(movie_totals(ratings), movies).groupBy("genres")
    counts = groups.agg(F.sum("n_rows").alias("n"), F.count("*").alias("n_movies"))
    return with_row_number(
        counts.withColumn("n_tags", tag_count("genres")), [F.asc_nulls_last("genres")]
    )


def genre_tag_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return distinct users and rating statistics per genre tag. A rating counts once for each tag of its movie."""
    rated = filter_rated(ratings)
    tag = F.explode("tags").alias("tag")
    movie_tags = movies.select("movie_id", genre_tags("genres").alias("tags"))
    per_movie = movie_totals(rated).join(movie_tags, "movie_id").select("*", tag)
    stats = per_movie.groupBy("tag").agg(
        *merge_moments(), F.count("*").alias("n_movies")
    )
    user_counts = count_users_per_label(
        rated, movie_tags.toDF("movie_id", "labels")
    ).withColumnRenamed("label", "tag")
    return stats.join(user_counts, "tag").select(
        "tag",
        "n",
        "n_movies",
        "n_users",
        mean().alias("mean_rating"),
        standard_error().alias("se"),
    )


def genre_intervals(
    ratings: DataFrame,
    movies: DataFrame,
    support: SupportThreshold = MIN_SUPPORT,
    major: SupportThreshold = HIGH_SUPPORT,
    max_tags: int = MAX_TAGS_IN_RANKING,
) -> DataFrame:
    """Return the mean rating and confidence interval per genre string, ranked as ``place`` by ascending mean.

    Only genre strings that meet ``support`` and have at most ``max_tags`` tags are included.
    """
    groups = materialize(
        _aggregate_rated_groups(movie_totals(ratings), movies, "genres")
    )
    n_total, _ = compute_global_mean(groups)
    intervals = groups.where(
        support.is_met(F.col("n"), n_total) & (tag_count("genres") <= max_tags)
    ).select(
        "genres",
        "n",
        mean().alias("mean_rating"),
        standard_error().alias("se"),
        (mean() - ERROR_BAR_SE_MULTIPLIER * standard_error()).alias("ci_low"),
        (mean() + ERROR_BAR_SE_MULTIPLIER * standard_error()).alias("ci_high"),
        major.is_met(F.col("n"), n_total).alias("is_major"),
    )
    return with_row_number(intervals, ["mean_rating", "genres"]).withColumn(
        "place", F.col("place").cast("int")
    )


def popularity_rating_profile(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean rating per movie popularity decile, from least to most rated."""
    totals = materialize(movie_totals(filter_rated(ratings)))
    n_movies, n_ratings = totals.agg(F.count("*"), F.sum("n")).first()
    decile = F.expr(f"int(10 * (place - 1) DIV {max(n_movies, 1)}) + 1 AS decile")
    return (
        with_row_number(totals, ["n", "movie_id"])
        .groupBy(decile)
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("n").alias("n_ratings"),
            F.min("n").alias("min_count"),
            F.max("n").alias("max_count"),
            (F.sum("n") / n_ratings).alias("row_share"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            F.avg(mean()).alias("mean_of_means"),
        )
    )


def _aggregate_rated_groups(
    totals: DataFrame, movies: DataFrame, *features: str
) -> DataFrame:
    """Aggregate the moments for each combination of ``features`` with at least one rating."""
    return (
        enrich_totals(totals.where("n > 0"), movies)
        .groupBy(*features)
        .agg(*merge_moments())
    )
