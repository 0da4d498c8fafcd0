"""Brute-force reference implementations of the library's computations, on lists of tuples."""

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def rmse(errors):
    errors = list(errors)
    return math.sqrt(sum(error * error for error in errors) / len(errors))


def draw(ratings, salt, one_in=10, by=2, bands=4):
    """Return each rated row with its quantile band on column index ``by`` and a stratified sample flag."""
    rows = [tuple(row) for row in ratings if row[2] is not None]
    edges = set(
        quantiles(
            [row[by] for row in rows],
            [Fraction(edge, bands) for edge in range(bands + 1)],
        )
    )

    def get_band(row):
        return (
            max(1, sum(edge < row[by] for edge in edges)) if is_number(row[by]) else 0
        )

    def sort_key(row):
        digest = hashlib.md5(f"{salt}:1:{row[0]}:{row[1]}".encode()).hexdigest()
        return (
            digest,
            row[2],
            -1 if row[3] is None else row[3],
            row[by] if is_number(row[by]) else row[by] is None,
        )

    return [
        (*row, band, rank * one_in < len(band_rows))
        for band, band_rows in group_by(rows, get_band).items()
        for rank, row in enumerate(sorted(band_rows, key=sort_key))
    ]


def is_number(value):
    return value is not None and value == value


def quantiles(values, probabilities):
    """Return linearly interpolated quantiles of finite values as exact fractions."""
    ordered = sorted(map(Fraction, filter(is_number, values)))
    positions = [
        Fraction(str(probability)) * (len(ordered) - 1)
        for probability in probabilities
        if ordered
    ]
    return [
        ordered[math.floor(pos)] * (1 - pos % 1) + ordered[math.ceil(pos)] * (pos % 1)
        for pos in positions
    ]


def local_quadratic(points, curve_points):
    """Return ``(point_no, x0, bandwidth, fit)`` rows, using exact fractions for the sums and Gaussian elimination."""
    x_min = min(x for x, _ in points)
    x_max = max(x for x, _ in points)
    curve = []
    for step in range(curve_points):
        x0 = Fraction(x_min) + Fraction((x_max - x_min) * step / (curve_points - 1))
        bandwidth = sorted(abs(Fraction(x) - x0) for x, _ in points)[
            3 * len(points) // 4 - 1
        ]
        neighbours = [
            ((Fraction(x) - x0) / bandwidth, Fraction(y))
            for x, y in points
            if abs(Fraction(x) - x0) < bandwidth
        ]
        fit = None
        if len({u for u, _ in neighbours}) >= 3:
            system = sum(
                np.outer([1, u, u * u], [1, u, u * u, y]) * (1 - abs(u) ** 3) ** 3
                for u, y in neighbours
            )
            for pivot in (2, 1):
                system = system[:pivot] - np.outer(
                    system[:pivot, pivot] / system[pivot, pivot], system[pivot]
                )
            fit = float(system[0, 3] / system[0, 0])
        curve.append((step + 1, float(x0), float(bandwidth), fit))
    return curve


def local_quadratic_errors(x, y, curve_points):
    """Compute pointwise fits, standard errors and the residual degrees of freedom from the full smoother matrix."""
    grid = x.min() + np.ptp(x) * np.arange(curve_points) / (curve_points - 1)
    nearest = np.searchsorted((grid[:-1] + grid[1:]) / 2, x, "right")
    fits, norms, rss, dof = [], [], 0.0, 0.0
    for grid_index, x0 in enumerate(grid):
        u = (x - x0) / np.sort(np.abs(x - x0))[3 * len(x) // 4 - 1]
        design = np.vander(u, 3, increasing=True)
        sqrt_weight = np.clip(1 - np.abs(u) ** 3, 0, None) ** 1.5
        kernels = np.linalg.pinv(design * sqrt_weight[:, None]) * sqrt_weight
        assigned_rows = np.flatnonzero(nearest == grid_index)
        residual_matrix = (assigned_rows[:, None] == np.arange(len(x))) - design[
            assigned_rows
        ] @ kernels
        rss = rss + np.sum((residual_matrix @ y) ** 2)
        dof = dof + np.sum(residual_matrix**2)
        fits.append(kernels[0] @ y)
        norms.append(np.linalg.norm(kernels[0]))
    return np.array(fits), np.array(norms) * np.sqrt(rss / dof), dof


def fit_additive_predictor(train, penalties):
    """Fit effects in the order of ``penalties``, a mapping of factor to penalty, and return a predictor."""
    mu = sum(row["rating"] for row in train) / len(train)
    effects = {}

    def predict(row):
        return mu + sum(table.get(row[factor], 0) for factor, table in effects.items())

    for factor, lam in penalties.items():
        groups = group_by(train, lambda row, factor=factor: row[factor])
        effects[factor] = {
            value: sum(row["rating"] - predict(row) for row in rows) / (len(rows) + lam)
            for value, rows in groups.items()
        }
    return predict


def movie_similarities(entries):
    """Return ``{(movie, other): (n_common, similarity)}`` from ``(user, movie, value)`` matrix entries."""
    vectors = {
        movie: {user: value for user, _, value in rows}
        for movie, rows in group_by(entries, lambda entry: entry[1]).items()
    }
    similarities = {}
    for movie, vector in vectors.items():
        for other, other_vector in vectors.items():
            common_users = list(vector.keys() & other_vector.keys())
            x, y = (
                np.array([values[user] for user in common_users])
                for values in (vector, other_vector)
            )
            if movie != other and len(common_users) >= 5 and min(x @ x, y @ y) > 1e-9:
                similarity = (
                    float(x @ y / math.sqrt((x @ x) * (y @ y)))
                    * len(common_users)
                    / (len(common_users) + 5)
                )
                if similarity > 1e-9:
                    similarities[movie, other] = (len(common_users), similarity)
    return similarities
