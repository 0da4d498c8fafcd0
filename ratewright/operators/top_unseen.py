"""Exact top-k unseen movies per user, from a global ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.ranking import (
    Ordering,
    top_k_per_group,
    top_k_rows,
    with_row_number,
)
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import get_shuffle_partitions

_MASK_BITS = 64
_RANKS_PER_PAGE = 10_000


def top_k_unseen(
    users: DataFrame, seen: DataFrame, movies: DataFrame, order: Ordering, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen movies under a global ``order``, numbered in ``place``.

    The result has the columns of ``users`` and ``movies``. Nearly all users take a fast path that
    uses a bitmask of which top 64 movies they have seen. For the rest, a user with ``n`` rows in
    ``seen`` needs only the top ``n + k`` movies as candidates, so the work stays proportional to
    the input size.
    """
    top_movies = F.broadcast(materialize(top_k_rows(movies, order, _MASK_BITS, "rank")))
    history = (
        seen.join(top_movies.select("movie_id", "rank"), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.expr("bit_or(shiftleft(1L, rank - 1)) AS mask"),
            F.count("*").alias("n_seen"),
        )
    )
    profiles = materialize(
        users.join(history, "user_id", "left").fillna(0, ["mask", "n_seen"])
    )
    search_depth = F.bit_count("mask") + k
    unseen_ranks = F.slice(
        F.filter(
            F.sequence(F.lit(1), search_depth),
            lambda rank: F.getbit("mask", rank - 1) == 0,
        ),
        1,
        k,
    )
    fast_path_ranks = profiles.where(search_depth <= _MASK_BITS).select(
        "*", F.posexplode(unseen_ranks).alias("position", "rank")
    )
    results = [
        fast_path_ranks.withColumn("place", F.col("position") + 1).join(
            top_movies, "rank"
        )
    ]

    if not (fallback_users := profiles.where(search_depth > _MASK_BITS)).isEmpty():
        ranking = materialize(with_row_number(movies, order, "rank"))
        max_rank = F.least(F.col("n_seen") + k, F.lit(ranking.count() + 1))
        pages = fallback_users.withColumn(
            "page", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_PAGE)))
        )
        ranks = F.sequence(
            "page", F.least(F.col("page") + _RANKS_PER_PAGE - 1, max_rank)
        )
        # Pages are tiny until exploded, so without an explicit partition count they would all go to one task.
        pages = pages.repartition(
            get_shuffle_partitions(users.sparkSession), "user_id", "page"
        )
        candidates = pages.withColumn("rank", F.explode(ranks)).join(ranking, "rank")
        results.append(
            top_k_per_group(
                _exclude_seen(candidates, seen, fallback_users),
                ["user_id"],
                ["rank"],
                k,
            )
        )
    return union_by_name(
        df.select(*users.columns, "place", *movies.columns) for df in results
    )


def _exclude_seen(
    candidates: DataFrame, seen: DataFrame, users: DataFrame
) -> DataFrame:
    """Anti-join the candidate pairs against ``seen``. Only the history of the given ``users`` is shuffled."""
    user_history = lookup_join(
        seen, materialize(users.select("user_id")), "user_id", "left_semi"
    )
    return candidates.join(
        user_history.select("user_id", "movie_id").distinct(),
        ["user_id", "movie_id"],
        "left_anti",
    )
