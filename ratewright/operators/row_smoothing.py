"""Local quadratic regression (LOESS) over the individual rows of a table of any size.

Produces the same curve as ``smoothing`` without collecting the points into a single task:

1. *Bandwidths.* The nearest neighbours of a grid position are contiguous in sorted order. A histogram of
   ``x`` bounds their distance, and only the bins on a neighbourhood boundary are refined, until every
   bandwidth is exact.
2. *Moments.* The boundaries and grid positions split the axis into a few hundred segments. Within a segment,
   every tricube weight is a polynomial in ``x``. One aggregation of power sums per segment therefore covers
   all positions, without replicating rows per position.
3. *Fits.* The sums are combined and solved in rational arithmetic, which avoids precision loss when a
   neighbourhood is far from its position or much narrower than the data range.
4. *Confidence band.* Squared weights are also polynomials. With higher powers, the same aggregation gives the
   variance of every fit, the residual sum of squares and its degrees of freedom, without an n-by-n matrix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.vectors import array_literal
from ratewright.operators.grids import create_literal_table
from ratewright.operators.intervals import with_interval
from ratewright.operators.selection import BINS_PER_PASS, Bins, build_adaptive_histogram
from ratewright.operators.smoothing import (
    CURVE_POINTS,
    MIN_POINTS,
    SPAN,
    student_t_quantile,
)

_CURVE_SCHEMA = "point_no int, x0 double, bandwidth double, fit double"
_CONFIDENCE_BAND_SCHEMA = "se double, ci_low double, ci_high double"
_WEIGHT_DEGREE = 9
# Number of power sums per expression: five moments for the design matrix or three for y, plus the weight's degree.
_FIT_POWERS = {"1D": 5 + _WEIGHT_DEGREE, "y": 3 + _WEIGHT_DEGREE}
_BAND_POWERS = {**_FIT_POWERS, "1D": 5 + 2 * _WEIGHT_DEGREE, "y * y": 1}
# Neighbourhoods with fewer bins than this use one segment per bin, so low-weight points are not lost to rounding.
_SMALL_BIN_COUNT = 8

_to_fraction = np.frompyfunc(Fraction, 1, 1)


class _Neighbourhood(NamedTuple):
    """Histogram-based summary of the points with non-zero weight at one grid position."""

    position: Fraction
    bandwidth: float
    inside: slice
    is_solvable: bool
    unsettled: np.ndarray


class _QuadraticFit(NamedTuple):
    """Weighted least-squares quadratic in ``u``, the signed distance from a grid position divided by the bandwidth."""

    moments: Callable[..., np.ndarray]
    rims: np.ndarray
    inverse: np.ndarray
    coefficients: np.ndarray

    def errors(self, interval: np.ndarray) -> tuple[Fraction, Fraction, Fraction]:
        """Return the fit's unscaled variance, and the residual sum of squares and degrees of freedom in ``interval``.

        For the smoother matrix ``L``, the degrees of freedom are the interval's share of ``n - 2 tr L + tr L'L``.
        """
        covariance = (
            self.inverse @ _gram_matrix(self.moments, self.rims, 2) @ self.inverse
        )
        unweighted = _gram_matrix(self.moments, interval, 0)
        weighted = _gram_matrix(self.moments, interval.clip(*self.rims), 1)
        explained = self.coefficients @ (
            2 * self.moments("y", 3, interval, 0) - unweighted @ self.coefficients
        )
        dof = (
            unweighted[0, 0]
            - 2 * (self.inverse * weighted).sum()
            + (covariance * unweighted).sum()
        )
        return (
            covariance[0, 0],
            self.moments("y * y", 1, interval, 0)[0] - explained,
            dof,
        )


class _SegmentPowerSums:
    """Power sums between any two neighbourhood boundaries, grid positions or ``extra_splits``, from one aggregation."""

    def __init__(
        self,
        points: DataFrame,
        bins: Bins,
        neighbourhoods: Sequence[_Neighbourhood],
        powers: Mapping[str, int],
        extra_splits: Sequence[float] = (),
    ):
        self._starts = np.append(bins.low, np.nextafter(bins.high[-1], math.inf))
        self.ends = self._starts[[0, -1]]
        splits = [
            self.ends,
            np.clip(
                [*(float(nbhd.position) for nbhd in neighbourhoods), *extra_splits],
                *self.ends,
            ),
        ]
        for nbhd in neighbourhoods:
            bin_edges = self._starts[nbhd.inside.start : nbhd.inside.stop + 1]
            splits.append(
                bin_edges if len(bin_edges) <= _SMALL_BIN_COUNT else bin_edges[[0, -1]]
            )
        self._edges = np.unique(np.concatenate(splits))
        self._below = {
            expr: sums.cumsum(axis=1)
            for expr, sums in _compute_power_sums(
                points, bins, self._edges, powers
            ).items()
        }

    def quadratic(self, nbhd: _Neighbourhood) -> _QuadraticFit | None:
        """Fit a quadratic to a neighbourhood, or return None if the fit is underdetermined."""
        moments = partial(self._moments, nbhd)
        bounds = self._starts[[nbhd.inside.start, nbhd.inside.stop]]
        if (
            not nbhd.is_solvable
            or (inverse := _invert_symmetric_3x3(_gram_matrix(moments, bounds, 1)))
            is None
        ):
            return None
        return _QuadraticFit(
            moments, bounds, inverse, inverse @ moments("y", 3, bounds, 1)
        )

    def _moments(
        self,
        nbhd: _Neighbourhood,
        expr: str,
        count: int,
        interval: np.ndarray,
        weight_power: int,
    ) -> np.ndarray:
        """Sum ``expr * weight^weight_power * u^k`` over an interval of x, for each k in ``range(count)``."""
        edge_indices = np.searchsorted(
            self._edges,
            [interval[0], np.clip(float(nbhd.position), *interval), interval[1]],
        )
        side_sums = np.diff(
            self._below[expr][: count + _WEIGHT_DEGREE * weight_power, edge_indices]
        )
        scale = 1 / Fraction(nbhd.bandwidth)
        degree = 3 * weight_power
        left, right = _transform_power_sums(side_sums, -nbhd.position * scale, scale).T
        # The tricube weight is (1 + u^3)^3 left of the position, and (1 - u^3)^3 right of it.
        return sum(
            math.comb(degree, n) * (left + (-1) ** n * right)[3 * n : 3 * n + count]
            for n in range(degree + 1)
        )


def smooth_rows(
    df: DataFrame,
    x: str,
    y: str,
    span: float = SPAN,
    curve_points: int = CURVE_POINTS,
    bins_per_pass: int = BINS_PER_PASS,
    confidence: float | None = None,
) -> DataFrame:
    """Return a LOESS curve as ``(point_no, x0, bandwidth, fit)`` at evenly spaced ``x0`` over the range of ``x``.

    Uses every row whose ``x`` and ``y`` are finite when cast to double, including duplicates. The
    bandwidth is the distance that covers the nearest ``span`` fraction of the points. ``fit`` is null where
    fewer than three distinct ``x`` lie within it. The result is empty for fewer than eight points.

    A ``confidence`` such as 0.95 adds the pointwise band ``se``, ``ci_low`` and ``ci_high``, assuming independent
    errors of equal variance. That variance is estimated from each point's residual under the quadratic at its
    nearest grid position. The band is null where ``fit`` is null, and everywhere if no degree of freedom remains.
    """
    if not 0 < span <= 1 or curve_points < 2:
        raise ValueError(
            "The span must lie in (0, 1], and a curve needs two positions at least"
        )
    if confidence is not None and not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}")
    schema = (
        _CURVE_SCHEMA
        if confidence is None
        else f"{_CURVE_SCHEMA}, {_CONFIDENCE_BAND_SCHEMA}"
    )
    points = df.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    points = points.where((F.abs("x") < math.inf) & (F.abs("y") < math.inf))
    get_neighbourhoods = partial(
        _find_neighbourhoods, span=span, curve_points=curve_points
    )

    def needs_refinement(bins: Bins) -> np.ndarray:
        return np.isin(
            np.arange(len(bins.size)),
            np.concatenate([nbhd.unsettled for nbhd in get_neighbourhoods(bins)]),
        )

    bins = build_adaptive_histogram(points, F.col("x"), needs_refinement, bins_per_pass)
    if bins.total < MIN_POINTS:
        return create_literal_table(df.sparkSession, [], schema)
    neighbourhoods = get_neighbourhoods(bins)
    if confidence is None:
        fits = _fit_curve(points, bins, neighbourhoods)
    else:
        fits = _fit_curve_with_confidence_band(points, bins, neighbourhoods, confidence)
    curve_rows = [
        (float(nbhd.position), nbhd.bandwidth, *fit)
        for nbhd, fit in zip(neighbourhoods, fits, strict=True)
    ]
    return create_literal_table(
        df.sparkSession,
        [(point_no, *row) for point_no, row in enumerate(curve_rows, 1)],
        schema,
    )


def _compute_grid_offsets(bins: Bins, curve_points: int) -> np.ndarray:
    """Return the grid positions as offsets from the minimum ``x``, so that distances are translation invariant."""
    return (bins.high[-1] - bins.low[0]) * np.arange(curve_points) / (curve_points - 1)


def _find_neighbourhoods(
    bins: Bins, span: float, curve_points: int
) -> list[_Neighbourhood]:
    n_neighbours = max(1, math.floor(Fraction(str(span)) * bins.total))
    low = bins.low - bins.low[0]
    high = bins.high - bins.low[0]
    cum_counts = np.cumsum(bins.size)
    # A window of n_neighbours points that starts at bin i ends in bin end_bins[i].
    end_bins = np.searchsorted(cum_counts, cum_counts - bins.size + n_neighbours)
    start_bins = np.flatnonzero(end_bins < len(cum_counts))
    outer = (low[start_bins], high[end_bins[start_bins]])
    inner = (high[start_bins], low[end_bins[start_bins]])

    neighbourhoods = []
    for offset in _compute_grid_offsets(bins, curve_points):
        max_bandwidth, min_bandwidth = (
            max(0.0, np.maximum(offset - start, end - offset).min())
            for start, end in (outer, inner)
        )
        rel_low, rel_high = low - offset, high - offset
        overlap = np.searchsorted(rel_high, -max_bandwidth), np.searchsorted(
            rel_low, max_bandwidth, "right"
        )
        interior_start = np.searchsorted(rel_low, -min_bandwidth, "right")
        interior = slice(
            interior_start,
            max(interior_start, np.searchsorted(rel_high, min_bandwidth)),
        )
        is_solvable = len({*bins.low[interior][:3], *bins.high[interior][:3]}) >= 3
        boundary_bins = np.r_[overlap[0] : interior.start, interior.stop : overlap[1]]
        bins_to_refine = boundary_bins if is_solvable else np.arange(*overlap)
        position = Fraction(bins.low[0]) + Fraction(offset)
        neighbourhoods.append(
            _Neighbourhood(
                position, float(max_bandwidth), interior, is_solvable, bins_to_refine
            )
        )
    return neighbourhoods


def _fit_curve(
    points: DataFrame, bins: Bins, neighbourhoods: Sequence[_Neighbourhood]
) -> list[tuple]:
    quadratics = map(
        _SegmentPowerSums(points, bins, neighbourhoods, _FIT_POWERS).quadratic,
        neighbourhoods,
    )
    return [
        (quadratic and float(quadratic.coefficients[0]),) for quadratic in quadratics
    ]


def _fit_curve_with_confidence_band(
    points: DataFrame,
    bins: Bins,
    neighbourhoods: Sequence[_Neighbourhood],
    confidence: float,
) -> list[tuple]:
    # Centre y before summing squares to avoid catastrophic cancellation when its mean is large relative to the noise.
    y_mean = points.agg(F.avg("y")).first()[0]
    midpoints = [
        float((left.position + right.position) / 2)
        for left, right in pairwise(neighbourhoods)
    ]
    segments = _SegmentPowerSums(
        points.withColumn("y", F.col("y") - y_mean),
        bins,
        neighbourhoods,
        _BAND_POWERS,
        midpoints,
    )
    edges = np.clip([-math.inf, *midpoints, math.inf], *segments.ends)

    fit_stats = np.full((4, len(neighbourhoods)), math.nan)
    for i, quadratic in enumerate(map(segments.quadratic, neighbourhoods)):
        if quadratic:
            fit_stats[:, i] = y_mean + quadratic.coefficients[0], *quadratic.errors(
                edges[i : i + 2]
            )
    (fit, variance), (rss, dof) = fit_stats[:2], np.nansum(fit_stats[2:], axis=1)
    se = margin = np.full(len(neighbourhoods), math.nan)
    if dof >= 1:
        se = np.sqrt(np.maximum(variance * rss / dof, 0))
        margin = se * student_t_quantile((1 + confidence) / 2, dof)
    band = np.column_stack([fit, se, fit - margin, fit + margin])
    return list(map(tuple, np.where(np.isnan(band), None, band)))


def _compute_power_sums(
    points: DataFrame, bins: Bins, edges: np.ndarray, powers: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Return exact sums of each expression times ``x^k`` over the segment ending at each edge, indexed ``[k, edge]``.

    Spark sums powers of ``x`` rescaled to [-1, 1] within each segment, to preserve floating-point precision.
    """
    starts = np.append(edges[0], edges[:-1])
    x_min = np.maximum(starts, bins.low[np.searchsorted(bins.high, starts)])
    x_max = np.minimum(edges, bins.high[np.searchsorted(bins.low, edges) - 1])
    centres = x_min / 2 + x_max / 2
    radii = np.where(x_max > x_min, (x_max - x_min) / 2, 1)

    def lookup_by_segment(values: np.ndarray) -> Column:
        return array_literal(values.tolist())[F.col("segment")]

    scaled = with_interval(points, "x", edges, "segment").withColumn(
        "t", (F.col("x") - lookup_by_segment(centres)) / lookup_by_segment(radii)
    )
    agg_exprs = [
        F.expr(f"sum({expr} * (1D{' * t' * power}))")
        for expr, count in powers.items()
        for power in range(count)
    ]
    sums = np.zeros((len(edges), len(agg_exprs)))
    for segment, *values in scaled.groupBy("segment").agg(*agg_exprs).collect():
        sums[segment] = values
    parts = np.split(_to_fraction(sums.T), list(accumulate(powers.values()))[:-1])
    return {
        expr: _transform_power_sums(part, _to_fraction(centres), _to_fraction(radii))
        for expr, part in zip(powers, parts, strict=True)
    }


def _transform_power_sums(
    sums: np.ndarray, shift: np.ndarray | Fraction, scale: np.ndarray | Fraction
) -> np.ndarray:
    """Convert the power sums of ``t`` to those of ``shift + scale * t`` by binomial expansion."""
    sums = np.stack([power_sum * scale**power for power, power_sum in enumerate(sums)])
    for power in range(1, len(sums)):
        sums[power:] = sums[power:] + shift * sums[power - 1 : -1]
    return sums


def _gram_matrix(
    moments: Callable[..., np.ndarray], interval: np.ndarray, weight_power: int
) -> np.ndarray:
    """Return the weighted Gram matrix of the basis ``(1, u, u^2)`` over ``interval``."""
    return moments("1D", 5, interval, weight_power)[np.add.outer(range(3), range(3))]


def _invert_symmetric_3x3(matrix: np.ndarray) -> np.ndarray | None:
    """Return the exact inverse of a symmetric 3-by-3 matrix, or None if it is singular."""
    cofactors = np.cross(matrix[[1, 2, 0]], matrix[[2, 0, 1]])
    determinant = cofactors[0] @ matrix[0]
    return cofactors / determinant if determinant else None
