"""Ranking, cumulative sums and top-k selection that never sort a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.statistics import SCORE_DECIMALS
from ratewright.operators.joins import join_on_keys
from ratewright.runtime.scratch import materialize

Ordering = Sequence[Column | str]

_RANGE_COL = "_range"


def order_by_score_desc(score: Column | str, tie_breaker: str) -> Ordering:
    """Order by descending score, ignoring floating-point noise, and then by ascending id."""
    return [F.round(score, SCORE_DECIMALS).desc(), tie_breaker]


def top_k_rows(
    df: DataFrame, order: Ordering, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps only its local top ``k``."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order)).alias(output_col), "*"
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group is reduced on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_exclusive_cumsum(
    df: DataFrame, order: Ordering, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add, for each of ``values``, its sum over the preceding rows in the same group (0 if none).

    ``order`` must have no ties within a group. Rows are range-partitioned into similar sizes, so a skewed
    group spans many tasks. Each partition sums its own rows and adds an offset from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            _RANGE_COL, F.spark_partition_id()
        )
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*by).orderBy(_RANGE_COL).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*by, _RANGE_COL).orderBy(*order).rowsBetween(*frame_bounds)
    )
    offset_cols = {name: f"_carried_{name}" for name in values}

    # Only the first group in a partition can have an offset, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy(*by, _RANGE_COL)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *by,
            _RANGE_COL,
            *[
                F.sum(name).over(preceding_ranges).alias(offset_cols[name])
                for name in values
            ],
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    cumulative_sums = {
        name: F.zeroifnull(offset_cols[name])
        + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    joined = join_on_keys(
        partitioned, F.broadcast(offsets), [*by, _RANGE_COL], match_nulls=True
    )
    return joined.withColumns(cumulative_sums).drop(_RANGE_COL, *offset_cols.values())


def with_row_number(
    df: DataFrame, order: Ordering, output_col: str = "place", by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, globally or per group, following ``order``, which must have no ties."""
    return with_exclusive_cumsum(df, order, {output_col: F.lit(1)}, by).withColumn(
        output_col, F.col(output_col) + 1
    )
