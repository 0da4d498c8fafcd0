"""Reshape ratings into a sparse or wide user-by-movie matrix. Each cell holds the pair's latest rating."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.features import decode_recency_key, recency_key
from ratewright.operators.enrichment import filter_rated
from ratewright.operators.matrix import CELLS_PER_CHUNK, SparseMatrix
from ratewright.runtime.scratch import materialize

DEFAULT_PIVOT_COLUMNS = 20


def to_sparse_rows(ratings: DataFrame) -> DataFrame:
    """Return one row per user, with ascending ``movie_ids`` and ``cell_ratings`` in the same order.

    User-movie pairs are deduplicated first, so the array length is bounded by the number of movies.
    """
    return (
        get_latest_ratings(ratings)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("cells")
        )
        .selectExpr(
            "user_id",
            "cells.movie_id AS movie_ids",
            "cells.rating AS cell_ratings",
            "size(cells) AS n_movies",
        )
    )


def to_movie_chunks(ratings: DataFrame, length: int = CELLS_PER_CHUNK) -> DataFrame:
    """Transpose the matrix and return each movie's ascending ``user_ids`` and their ``cell_ratings`` in chunks."""
    user_matrix = SparseMatrix.from_cells(
        materialize(get_latest_ratings(ratings)), "user_id", "movie_id", "rating"
    )
    return (
        user_matrix.transposed()
        .pieces(length)
        .toDF("movie_id", "piece_no", "user_ids", "cell_ratings", "n_users")
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest ``(user_id, movie_id, rating)`` for each rated pair.

    Null timestamps sort as oldest, and ties are broken by the higher rating.
    """
    latest_key = F.max(recency_key(F.col("ts"), F.col("rating")))
    return (
        filter_rated(ratings)
        .groupBy("user_id", "movie_id")
        .agg(decode_recency_key(latest_key)[0])
    )


def pivot_ratings(
    ratings: DataFrame, index: str, pivot_col: str, columns: Mapping[str, int]
) -> DataFrame:
    """Pivot the ratings into one named column per selected value of ``pivot_col``.

    Returns one row per ``index`` value with at least one matching rating; missing cells are null.
    Swapping ``index`` and ``pivot_col`` transposes the matrix.
    """
    recency = recency_key(F.col("ts"), F.col("rating"))
    latest_keys = [
        F.max(F.when(F.col(pivot_col) == value, recency)).alias(name)
        for name, value in columns.items()
    ]
    cells = [decode_recency_key(F.col(name))[0].alias(name) for name in columns]
    filtered = filter_rated(ratings).where(
        F.col(pivot_col).isin(list(columns.values()))
    )
    return (
        filtered.groupBy(index).agg(*latest_keys).select(index, *cells)
        if columns
        else filtered.select(index)
    )


def pivot_by_movie(
    ratings: DataFrame, movie_ids: Sequence[int] | None = None
) -> DataFrame:
    """Pivot each user's ratings of the given movies into ``movie_<id>`` columns.

    Defaults to the twenty most rated movies, with the columns sorted by name.
    """
    if movie_ids is None:
        top_movies = (
            filter_rated(ratings)
            .groupBy("movie_id")
            .count()
            .orderBy(F.desc("count"), "movie_id")
            .limit(DEFAULT_PIVOT_COLUMNS)
        )
        movie_ids = sorted((movie.movie_id for movie in top_movies.collect()), key=str)
    return pivot_ratings(
        ratings,
        "user_id",
        "movie_id",
        {f"movie_{movie_id}": movie_id for movie_id in movie_ids},
    )
