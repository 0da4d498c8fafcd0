"""Salted stream-stream joins that spread the state of a skewed key across tasks.

Each skewed key gets a two-dimensional salt grid. A row is hashed by ID to one salt on its own side and
replicated across the other side's salts, so each matching pair joins exactly once. Other keys are not replicated.
Streaming state cannot be repartitioned, so the grid is planned before the first start and must not change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.operators.joins import (
    HOT_KEY_ROWS,
    MAX_SALTED_KEYS,
    find_skewed_keys,
    join_on_keys,
    union_by_name,
)
from ratewright.sources.table import Table

MAX_SALTS_PER_SIDE = 1_024

_JOIN_SIDES = ("left", "right")


class SaltGrid:
    """Salt counts for each skewed join key, stored at ``path``. They affect partitioning only, not join results."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._table = Table(spark, path)
        self._keys = list(keys)

    def plan(
        self, left: DataFrame, right: DataFrame, rows_per_lane: int = HOT_KEY_ROWS
    ) -> None:
        """Save salt counts for the most skewed keys in stored data of both streams, e.g. a backlog or recent days."""
        skewed_df = union_by_name(
            find_skewed_keys(
                df.dropna(subset=self._keys), self._keys, rows_per_lane
            ).withColumnRenamed("slices", side)
            for side, df in zip(_JOIN_SIDES, (left, right), strict=True)
        )
        salt_counts = [
            F.least(F.coalesce(F.max(side), F.lit(1)), F.lit(MAX_SALTS_PER_SIDE)).alias(
                side
            )
            for side in _JOIN_SIDES
        ]
        top_keys_df = (
            skewed_df.groupBy(*self._keys)
            .agg(*salt_counts)
            .orderBy(F.greatest(*_JOIN_SIDES).desc())
            .limit(MAX_SALTED_KEYS)
        )
        self._table.replace(
            top_keys_df.select(*self._keys, F.struct(*_JOIN_SIDES).alias("_lanes"))
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        id_cols: tuple[str, str],
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner join on the keys and ``also_on``. ``id_cols`` names the unique row ID column of each side."""
        join_keys = [*self._keys, *also_on]
        if not self._table.exists() or (salt_counts_df := self._table.read()).isEmpty():
            return left.join(right, join_keys)
        salt_cols = [f"_{side}_lane" for side in _JOIN_SIDES]

        def add_salts(df: DataFrame, own_side: str, id_col: str) -> DataFrame:
            df = join_on_keys(df, F.broadcast(salt_counts_df), self._keys)
            for side, salt_col in zip(_JOIN_SIDES, salt_cols, strict=True):
                n_salts = F.coalesce(F.col("_lanes")[side], F.lit(1))
                row_salt = F.pmod(F.xxhash64(id_col), n_salts).cast("int")
                all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
                df = df.withColumn(
                    salt_col, row_salt if side == own_side else all_salts
                )
            return df.drop("_lanes")

        left, right = map(add_salts, (left, right), _JOIN_SIDES, id_cols)
        return left.join(right, [*join_keys, *salt_cols]).drop(*salt_cols)
