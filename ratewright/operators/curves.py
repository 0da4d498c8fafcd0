"""Evaluate a fitted curve at each row's ``x``, for prediction or detrending."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.vectors import array_literal
from ratewright.operators.intervals import MAX_INTERVALS, with_interval
from ratewright.runtime.scratch import collect_at_most

_SEGMENT_COL = "_stretch"


def with_interpolated_curve(
    df: DataFrame, curve: DataFrame, x_col: str, output_col: str = "fit"
) -> DataFrame:
    """Add ``output_col`` by linearly interpolating a single curve ``(x0, fit)`` from either smoother at ``x_col``.

    Points without a fit are skipped, and inputs outside the curve's range are clamped to its endpoints.
    The result is null where ``x_col`` is null or NaN, and for all rows if no point has a fit.
    The curve is embedded in the query plan as literals, which avoids a join or shuffle.
    """
    fits = dict(
        collect_at_most(
            curve.select("x0", "fit").dropna(), MAX_INTERVALS, "positions on a curve"
        )
    )
    if not fits:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    knots, fitted_values = np.array(sorted(fits.items()), float).T
    slopes = np.append(np.diff(fitted_values) / np.diff(knots), 0)

    def lookup(values: np.ndarray) -> Column:
        return array_literal(values.tolist())[F.col(_SEGMENT_COL)]

    x = F.col(x_col).cast("double")
    clipped = F.least(F.greatest(x, F.lit(float(knots[0]))), F.lit(float(knots[-1])))
    value = F.when(
        x.isNotNull() & ~F.isnan(x),
        lookup(fitted_values) + lookup(slopes) * (clipped - lookup(knots)),
    )
    return (
        with_interval(df, x_col, knots[1:].tolist(), _SEGMENT_COL)
        .withColumn(output_col, value)
        .drop(_SEGMENT_COL)
    )
