"""Local quadratic regression (LOESS) with a confidence band (Cleveland and Devlin, 1988).

Curves are fitted to group means, so Spark has already aggregated the ratings to a few hundred
points. The fit is solved exactly at every grid position, without interpolation.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ratewright.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Defaults: fraction of the points used in each local fit, grid positions per curve, and confidence level.
SPAN = 0.75
CURVE_POINTS = 80
CONFIDENCE = 0.95

MIN_POINTS = 8
# The confidence band needs an n-by-n matrix, which takes 800 MB at this size.
MAX_POINTS = 10_000

_CURVE_COLUMNS = ("x0", "fit", "se", "ci_low", "ci_high")
# Beyond this many degrees of freedom, a corrected normal quantile is more precise than quadrature.
_NORMAL_APPROX_DEGREES = 100_000


def smooth(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    span: float = SPAN,
    curve_points: int = CURVE_POINTS,
    confidence: float | None = CONFIDENCE,
) -> DataFrame:
    """Fit one LOESS curve per ``by`` group, at evenly spaced ``x0`` over the range of ``x``.

    Returns ``point_no``, ``x0`` and ``fit``, plus ``se``, ``ci_low`` and ``ci_high`` unless
    ``confidence`` is None. Points with a null coordinate and groups with too few points are dropped.
    """
    output_cols = _CURVE_COLUMNS[:2] if confidence is None else _CURVE_COLUMNS

    def fit_group(group: pa.Table) -> pa.Table:
        if group.num_rows > MAX_POINTS:
            raise ValueError(
                f"A curve takes at most {MAX_POINTS} points; smooth_rows takes any number"
            )
        values = [np.empty(0)] * len(output_cols)
        if group.num_rows >= MIN_POINTS:
            ordered = group.sort_by("x")
            values = _fit_loess_curve(
                ordered["x"].to_numpy(),
                ordered["y"].to_numpy(),
                span,
                curve_points,
                confidence,
            )
        point_numbers = np.arange(1, len(values[0]) + 1, dtype=np.int32)
        keys = {key: pa.repeat(group[key][0], len(point_numbers)) for key in by}
        return pa.table(
            {
                **keys,
                "point_no": point_numbers,
                **dict(zip(output_cols, values, strict=True)),
            }
        )

    fields = [points.schema[key] for key in by] + [
        StructField("point_no", IntegerType())
    ]
    schema = StructType(
        fields + [StructField(name, DoubleType()) for name in output_cols]
    )
    numeric_points = points.select(
        *by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    return (
        numeric_points.dropna(subset=["x", "y"])
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )


def student_t_quantile(probability: float, dof: float) -> float:
    """Return the quantile of Student's t, for ``probability > 0.5`` and at least one degree of freedom.

    With ``t = sqrt(dof) * tan(angle)`` the density is a power of ``cos(angle)``, which is
    integrated by Gauss-Legendre quadrature. The resulting CDF is inverted by Newton's method.
    """
    if dof > _NORMAL_APPROX_DEGREES:
        z = NormalDist().inv_cdf(probability)
        return z + (z**3 + z) / (4 * dof)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    nodes, weights = np.polynomial.legendre.leggauss(96)
    angle = 0.0
    for _ in range(50):
        mass = (
            scale * angle / 2 * weights @ np.cos((nodes + 1) * angle / 2) ** (dof - 1)
        )
        angle += (probability - 0.5 - mass) / (scale * math.cos(angle) ** (dof - 1))
    return math.sqrt(dof) * math.tan(angle)


def _fit_loess_curve(
    x: np.ndarray,
    y: np.ndarray,
    span: float,
    curve_points: int,
    confidence: float | None,
) -> list[np.ndarray]:
    x0 = x[0] + (x[-1] - x[0]) * np.arange(curve_points) / (curve_points - 1)
    kernels = _compute_equivalent_kernels(x, x0, span)
    fit = kernels @ y
    if confidence is None:
        return [x0, fit]
    residual_matrix = np.eye(len(x)) - _compute_equivalent_kernels(x, x, span)
    gram = residual_matrix.T @ residual_matrix
    sigma = np.linalg.norm(residual_matrix @ y) / math.sqrt(gram.trace())
    se = sigma * np.linalg.norm(kernels, axis=1)
    margin = se * student_t_quantile(
        (1 + confidence) / 2, gram.trace() ** 2 / np.vdot(gram, gram)
    )
    return [x0, fit, se, fit - margin, fit + margin]


def _compute_equivalent_kernels(
    x: np.ndarray, positions: np.ndarray, span: float
) -> np.ndarray:
    """Return the smoother matrix, whose rows map the y values to the local fit at each position."""
    kth = math.floor(span * len(x)) - 1
    kernels = np.empty((len(positions), len(x)))
    for row, position in enumerate(positions):
        offset = x - position
        scaled = offset / np.partition(np.abs(offset), kth)[kth]
        sqrt_weight = np.clip(1 - np.abs(scaled) ** 3, 0, None) ** 1.5
        design = np.vander(scaled, 3, increasing=True) * sqrt_weight[:, None]
        kernels[row] = np.linalg.pinv(design)[0] * sqrt_weight
    return kernels
