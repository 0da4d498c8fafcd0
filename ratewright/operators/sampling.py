"""Seeded samples of users and movies that are independent of row order and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.vectors import array_literal

# Number of users, and of movies, in the sparsity plot of the rating matrix.
SAMPLE_SIZE = 180
DEFAULT_SEED = 1


def sample_keys(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` distinct values of ``key``, or return all if there are fewer."""
    return _take_lowest_hashes(df.select(key).distinct(), key, size, seed)


def sample_by_user(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for ``size`` randomly sampled users."""
    return ratings.join(
        F.broadcast(sample_keys(ratings, "user_id", size, seed)), "user_id", "left_semi"
    )


def incidence_sample(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the incidence matrix for ``size`` random users and ``size`` random movies that they rated.

    One row per movie. ``rated`` holds 1 or null for each entry of ``user_ids``.
    """
    users = sorted(
        row.user_id for row in sample_keys(ratings, "user_id", size, seed).collect()
    )
    user_ids = array_literal(users, "bigint")
    sampled_ratings = ratings.where(F.col("user_id").isin(users))
    raters = sampled_ratings.groupBy("movie_id").agg(
        F.collect_set("user_id").alias("raters")
    )
    return _take_lowest_hashes(raters, "movie_id", size, seed).select(
        "movie_id",
        user_ids.alias("user_ids"),
        F.transform(
            user_ids, lambda user: F.when(F.array_contains("raters", user), 1)
        ).alias("rated"),
        F.size("raters").alias("n_raters"),
    )


def _take_lowest_hashes(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    key_hash = F.md5(F.concat_ws(":", F.lit(f"{key}:{seed}"), key))
    return df.withColumn("_lot", key_hash).orderBy("_lot", key).limit(size).drop("_lot")
