"""Tiled storage for the full rating matrix, with the most active users and most rated movies first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.matrix import SparseMatrix
from ratewright.operators.ranking import with_exclusive_cumsum
from ratewright.operators.tiles import TILE_SIZE, TiledMatrix
from ratewright.plans.reshaping import get_latest_ratings
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.table import Table

_AXIS_BY_KEY = {"user_id": "row", "movie_id": "column"}


class TiledRatings:
    """A published matrix of the latest rating per user-movie pair, readable by user or by movie.

    Users and movies get zero-based indices, ordered by descending cell count and then by id. The index
    mappings and the tiles are partitions of one table, so they are updated atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._snapshot = Table(spark, path).snapshot()

    @classmethod
    @transient_scratch()
    def publish(
        cls, ratings: DataFrame, path: str, side: int = TILE_SIZE
    ) -> "TiledRatings":
        """Build the matrix from the rated rows, overwrite the table at ``path`` and return the published matrix."""
        spark = ratings.sparkSession
        cells = materialize(get_latest_ratings(ratings))
        users, movies = run_in_parallel(
            spark, *[partial(_build_axis_index, cells, key) for key in _AXIS_BY_KEY]
        )
        indexed = lookup_join(
            lookup_join(cells, movies, "movie_id"), users, "user_id", keys_from=cells
        )
        tiles = TiledMatrix.of(
            SparseMatrix.from_cells(indexed, "row", "column", "rating"), side
        ).tiles
        partitions = {"tiles": tiles, "user_id": users, "movie_id": movies}
        combined = union_by_name(
            df.withColumn("part", F.lit(name)) for name, df in partitions.items()
        )
        sorted_rows = combined.sortWithinPartitions(
            "part", "row_block", "column_block", "row", "column"
        )
        Table(spark, path).replace(
            sorted_rows,
            "part",
            side=side,
            n_users=users.count(),
            n_movies=movies.count(),
        )
        return cls(spark, path)

    def by_user(self) -> TiledMatrix:
        """Return the matrix with user indices as rows and movie indices as columns."""
        tiles = self._snapshot.partition("tiles", "row_block", "column_block", "cells")
        return TiledMatrix(tiles, self._snapshot.properties["side"])

    def corner(self, n_users: int, n_movies: int) -> DataFrame:
        """Return ``(user_id, movie_id, rating)`` for the top ``n_users`` users and ``n_movies`` movies by activity."""
        result = cells = self.by_user().window(range(n_users), range(n_movies)).cells
        for (key, axis), size in zip(
            _AXIS_BY_KEY.items(), (n_users, n_movies), strict=True
        ):
            axis_index = self._snapshot.partition(key, key, axis).where(
                F.col(axis) < size
            )
            result = lookup_join(result, axis_index, axis, keys_from=cells)
        return result.select(*_AXIS_BY_KEY, F.col("value").alias("rating"))

    def movie_tiles(self) -> DataFrame:
        """Return every tile of the movie-by-user matrix, with its ``density`` and cells as three parallel arrays."""
        transposed = self.by_user().transposed()
        properties = self._snapshot.properties
        return transposed.tiles.select(
            F.col("row_block").alias("movie_block"),
            F.col("column_block").alias("user_block"),
            F.size("cells").alias("n_cells"),
            transposed.density(properties["n_movies"], properties["n_users"]).alias(
                "density"
            ),
            F.col("cells.row").alias("movie_offsets"),
            F.col("cells.column").alias("user_offsets"),
            F.col("cells.value").alias("cell_ratings"),
        )


def _build_axis_index(cells: DataFrame, key: str) -> DataFrame:
    indexed = with_exclusive_cumsum(
        cells.groupBy(key).count(),
        [F.desc("count"), key],
        {_AXIS_BY_KEY[key]: F.lit(1)},
    )
    return materialize(indexed.drop("count"))
