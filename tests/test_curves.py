"""Tests for interpolating a fitted curve at each row."""

import math

import numpy as np
import pytest

from ratewright.operators.curves import with_interpolated_curve
from ratewright.plans.trends import detrended_means
from tests.support import assert_rows, get_final_plan, collect_dicts

EVALUATION_POINTS = [-math.inf, -9.0, -2.0, -0.0, 0.25, 3.0, 6.5, 7.0, 1e300, math.inf]
CURVES = {
    "with a gap": [(7.0, -1.0), (-2.0, 4.0), (3.0, None), (0.0, 1.0), (0.5, 2.0)],
    "two positions": [(0.0, 1.0), (4.0, 3.0)],
    "one position": [(1.0, 2.5)],
    "no fit": [(1.0, None)],
}


@pytest.mark.parametrize("shape", CURVES)
def test_values_match_linear_interpolation_without_join(frame, shape):
    df = frame([(x,) for x in [*EVALUATION_POINTS, None, math.nan]], "time double")
    result_df = with_interpolated_curve(
        df, frame(CURVES[shape], "x0 double, fit double"), "time", "level"
    )
    knots = sorted(point for point in CURVES[shape] if point[1] is not None)
    expected = (
        np.interp(EVALUATION_POINTS, *np.array(knots).T).tolist()
        if knots
        else [None] * len(EVALUATION_POINTS)
    )
    assert result_df.columns == ["time", "level"]
    assert_rows(
        result_df.selectExpr("nanvl(time, NULL)", "level"),
        [*zip(EVALUATION_POINTS, expected), (None, None), (None, None)],
    )
    assert not any(
        operator in get_final_plan(result_df)
        for operator in ("Join", "Exchange", "Python")
    )


def test_detrending_removes_time_bias_from_movie_means(spark):
    movie_id_expr = (
        "CASE WHEN id % 10 > 0 THEN 0 WHEN id < 500 THEN 1 ELSE 2 END AS movie_id"
    )
    ratings = spark.range(1, 1_000).selectExpr(
        movie_id_expr, "id AS ts", "1 + id / 250 AS rating"
    )
    _, early, late = collect_dicts(
        detrended_means(ratings, "movie_id").orderBy("movie_id")
    )
    assert late["mean_rating"] - early["mean_rating"] > 1.9
    assert [early["excess"], late["excess"]] == pytest.approx([0, 0], abs=1e-9)
