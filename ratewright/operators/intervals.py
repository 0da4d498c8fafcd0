"""Approximate equal-frequency binning of numeric columns."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INTERVALS = 1 << 15

_SAMPLES_PER_INTERVAL = 32


def approx_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_intervals: int, n_rows: int
) -> list[list[float]]:
    """Return distinct ascending edges per column that split the ``n_rows`` rows into at most ``n_intervals`` bins.

    A value that spans several bins appears as a single edge. The edges come from a bounded sample, so they
    must only affect where rows are processed or stored, never a result.
    """
    n_intervals = min(n_intervals, MAX_INTERVALS)
    fraction = min(1.0, _SAMPLES_PER_INTERVAL * n_intervals / max(n_rows, 1))
    sample = (
        df.select(*[F.col(name).cast("double") for name in columns])
        .sample(fraction, seed=1)
        .toArrow()
    )
    edges = []
    for column in sample.columns:
        values = np.sort(column.to_numpy())
        values = values[np.isfinite(values)]
        edge_indices = (
            np.arange(1, n_intervals if len(values) else 0) * len(values) // n_intervals
        )
        edges.append(np.unique(values[edge_indices]).tolist())
    return edges


def with_interval(
    df: DataFrame, input_col: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add the bin index: the number of ascending ``edges`` <= the value, by binary search; 0 for null and NaN."""
    if not len(edges):
        return df.withColumn(output_col, F.lit(0))
    temp_col = f"{output_col}_of"
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
    normalized = F.coalesce(
        F.nanvl(F.col(input_col).cast("double"), F.lit(None)) + 0.0, F.lit(-math.inf)
    )
    splits = [-math.inf, *(edge + 0.0 for edge in edges), math.inf]
    binned = Bucketizer(
        splits=splits, inputCol=temp_col, outputCol=output_col
    ).transform(df.withColumn(temp_col, normalized))
    return binned.withColumn(output_col, F.col(output_col).cast("int")).drop(temp_col)
