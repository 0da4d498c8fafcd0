"""Data quality checks for the assumptions the analysis makes about the data and its split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.statistics import sums
from ratewright.operators.enrichment import (
    with_release_year,
    enrich_totals,
    aggregate_by_movie_year,
)
from ratewright.operators.joins import union_by_name
from ratewright.runtime.scratch import materialize
from ratewright.sources.dataset import RATING_COLUMNS

BRACKETED_YEAR_PATTERN = r"\([0-9]{4}\)\z"


def audit_integrity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the violations of eight integrity checks and return ``(check_name, n, passed)``."""
    per_pair = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("user_id", "movie_id")
        .agg(
            F.expr("sum(count - 1) AS repeats"),
            F.expr("min(rating) < max(rating) AS conflicting"),
        )
    )
    checks = [
        ratings.selectExpr(
            "count_if(rating IS NULL) AS null_rating", "count_if(ts IS NULL) AS null_ts"
        ),
        per_pair.selectExpr(
            "sum(repeats) AS repeated_row", "count_if(conflicting) AS conflicting_pair"
        ),
        _summarize_movie_usage(ratings, movies).selectExpr(
            "sum(n_rows) FILTER (WHERE NOT listed) AS unlisted_movie",
            "count_if(n_rows = 0) AS unrated_movie",
            "count_if(listed AND year_released IS NULL) AS no_release_year",
            "sum(n_early) AS rated_before_release",
        ),
    ]
    counts = union_by_name(
        check.unpivot([], check.columns, "check_name", "n") for check in checks
    )
    return counts.fillna(0).withColumn("passed", F.col("n") == 0)


def audit_title_years(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the catalogue movies with a missing or suspect release year, and the first ``problem`` found for each."""
    problem = (
        F.when(F.isnull("year_released"), "no_year")
        .when(~F.col("title").rlike(BRACKETED_YEAR_PATTERN), "not_bracketed")
        .when(F.col("n_early") > 0, "rated_early")
    )
    movie_usage = movies.select("movie_id", "title").join(
        _summarize_movie_usage(ratings, movies), "movie_id"
    )
    audited = movie_usage.select(
        "movie_id",
        "title",
        "year_released",
        problem.alias("problem"),
        "n_rows",
        "n_early",
    )
    return audited.where("problem IS NOT NULL")


def audit_split(folds: DataFrame, movies: DataFrame) -> DataFrame:
    """Report each fold's size, mean rating, rows with values unseen in train, and leaked user-movie pairs."""
    enriched_totals = enrich_totals(
        materialize(aggregate_by_movie_year(folds, "fold")), movies
    )
    rating_rows = folds.withColumn("n_rows", F.lit(1))
    checks = {
        "n_unseen_user": (rating_rows, ["user_id"], "NOT in_train"),
        "n_unseen_movie": (enriched_totals, ["movie_id"], "NOT in_train"),
        "n_unseen_years": (enriched_totals, ["years_to_rate"], "NOT in_train"),
        "n_unseen_genres": (enriched_totals, ["genres"], "NOT in_train"),
        "n_leaked": (rating_rows, ["user_id", "movie_id"], "in_train"),
    }
    counts = [
        _count_holdout_rows(*args).toDF("fold", name) for name, args in checks.items()
    ]
    sizes = folds.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    per_fold = (
        union_by_name([sizes, *counts])
        .groupBy("fold")
        .agg(*sums("n", "total", *checks))
        .where("n > 0")
        .fillna(0)
    )
    return per_fold.select(
        "fold",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("row_share"),
        (F.col("total") / F.col("n")).alias("mean_rating"),
        *checks,
    )


def _count_holdout_rows(df: DataFrame, keys: list[str], condition: str) -> DataFrame:
    """Count the rows in each holdout fold whose key satisfies a ``condition`` on ``in_train``."""
    holdout_folds = ["test", "validation"]
    per_key = df.groupBy(*keys).agg(
        F.expr("any(fold = 'train') AS in_train"),
        *[
            F.expr(f"sum(n_rows) FILTER (WHERE fold = '{fold}') AS {fold}")
            for fold in holdout_folds
        ],
    )
    return (
        per_key.where(condition)
        .agg(*sums(*holdout_folds))
        .unpivot([], holdout_folds, "fold", "n")
    )


def _summarize_movie_usage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rating rows of each rated or ``listed`` movie, in total and dated before its release year."""
    catalogue = with_release_year(movies).select(
        "movie_id", "year_released", F.lit(True).alias("listed")
    )
    return (
        aggregate_by_movie_year(ratings)
        .join(catalogue, "movie_id", "full")
        .groupBy("movie_id", "year_released", F.isnotnull("listed").alias("listed"))
        .agg(
            F.expr("zeroifnull(sum(n_rows)) AS n_rows"),
            F.expr(
                "zeroifnull(sum(n_rows) FILTER (WHERE year_rated < year_released)) AS n_early"
            ),
        )
    )
