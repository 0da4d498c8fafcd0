"""Tests for exact quantiles and row-level LOESS smoothing, both based on iterative histogram refinement."""

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewright.operators.intervals import approx_quantile_edges, with_interval
from ratewright.operators.row_smoothing import smooth_rows
from ratewright.operators.selection import (
    exact_quantiles,
    ordinal_key,
    find_quantile_brackets,
)
from ratewright.operators.smoothing import smooth, student_t_quantile
from ratewright.queries.exploration import residual_time_drift
from tests import brute_force
from tests.support import assert_rows, plans_run, collect_dicts, collect_tuples

_rng = random.Random(11)
PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.7, 0.999, 1]
INTEGER_CASES = {
    "all 64 bits": [
        -(2**63),
        2**63 - 1,
        *(_rng.randrange(-(2**63), 2**63) for _ in range(1_500)),
    ],
    "neighbours beyond double precision": [
        2**62 + _rng.randrange(900) for _ in range(700)
    ],
    "a third alike": [5] * 500
    + [None] * 40
    + [_rng.randrange(-50, 10**9) for _ in range(1_000)],
    "one value": [3],
}
CURVES = {
    "wave": [
        (x, math.sin(x / 40) + _rng.random())
        for x in (_rng.randrange(500) for _ in range(150))
    ],
    "fractions": [(_rng.gauss(0, 1e-7), _rng.random()) for _ in range(60)],
    "far outlier": [
        (10**10, 1.0),
        *((1_600_000_000 + _rng.randrange(90), _rng.random()) for _ in range(60)),
    ],
    "crowded instant": [(50, _rng.random()) for _ in range(70)]
    + [(x, 1.0) for x in (0, 3, 7, 21, 80, 81, 82, 100)],
    "tiny weight at the rim": [
        (x, _rng.random()) for x in (0, 1, 10**9 - 1, *[10**9] * 5)
    ],
    "one instant": [(4, 1.0)] * 9,
}


@pytest.mark.parametrize("shape", INTEGER_CASES)
def test_quantiles_match_brute_force_with_few_bins_per_pass(frame, shape):
    values = INTEGER_CASES[shape]
    n, brackets = find_quantile_brackets(
        frame([(value,) for value in values], "x bigint"),
        F.col("x"),
        PROBABILITIES,
        256,
    )
    assert n == len(values) - values.count(None)
    assert [
        lower + (upper - lower) * fraction for lower, upper, fraction in brackets
    ] == brute_force.quantiles(values, PROBABILITIES)


def test_ordinal_key_of_double_matches_bit_pattern(frame):
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    values = [
        0.0,
        math.inf,
        math.nextafter(math.inf, 0),
        *powers,
        *(_rng.lognormvariate(0, 90) for _ in range(2_000)),
    ]
    values += [
        math.nextafter(power, towards) for power in powers for towards in (0, math.inf)
    ]
    df = frame(
        [(sign * value,) for value in values for sign in (1, -1)]
        + [(None,), (math.nan,)],
        "x double",
    )
    expected = [
        (sign * struct.unpack("q", struct.pack("d", value))[0],)
        for value in values
        for sign in (1, -1)
    ]
    assert collect_tuples(df.select(ordinal_key(df, "x"))) == [
        *expected,
        (None,),
        (None,),
    ]


def test_quantiles_of_wide_range_doubles_need_few_passes_and_no_sort(spark, frame):
    values = [
        _rng.choice([1, -1]) * 10 ** _rng.uniform(-300, 300) for _ in range(3_001)
    ]
    df = frame(
        [(value, None) for value in [*values, math.nan, None]],
        "x double, nothing double",
    )
    with plans_run(spark) as plans:
        quantiles_df = exact_quantiles(df, ["x"], PROBABILITIES)
    assert len(plans) <= 6
    assert "Sort" not in "".join(plans)
    expected = map(float, brute_force.quantiles(values, PROBABILITIES))
    assert [row[3] for row in collect_tuples(quantiles_df)] == pytest.approx(
        list(expected), rel=1e-12, abs=0
    )
    assert_rows(exact_quantiles(df, ["nothing"], [0.5]), [("nothing", 0.5, 0, None)])
    with pytest.raises(ValueError, match="Probabilities"):
        exact_quantiles(df, ["x"], [50])


def test_quantile_bins_are_balanced_and_skewed_value_has_one_edge(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, nullif(id * id, 400000000)) AS x"
    )
    (edges,) = approx_quantile_edges(df, ["x"], 12, 30_000)
    bin_counts = dict(
        with_interval(df, "x", edges, "part").groupBy("part").count().collect()
    )
    assert edges[0] == 0
    assert bin_counts.pop(0) == 1
    assert bin_counts.pop(1) >= 10_000
    assert all(1_200 < count < 4_500 for count in bin_counts.values())


@pytest.mark.parametrize("bins_per_pass", [64, 1 << 17])
@pytest.mark.parametrize("shape", CURVES)
def test_smooth_rows_matches_exact_local_quadratic_fit(frame, shape, bins_per_pass):
    invalid_rows = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (-math.inf, 1.0),
        (2.0, math.inf),
    ]
    df = frame(CURVES[shape] + invalid_rows, "time double, value double")
    curve_df = smooth_rows(
        df, "time", "value", curve_points=9, bins_per_pass=bins_per_pass
    )
    assert_rows(curve_df, brute_force.local_quadratic(CURVES[shape], 9))


def test_smooth_rows_matches_numpy_without_exploding_or_sorting_rows(spark, medium):
    ratings_df = medium.ratings.where("rating IS NOT NULL AND ts > 0")
    with plans_run(spark) as plans:
        curve_df = smooth_rows(ratings_df, "ts", "rating")
    assert not any(
        operator in "".join(plans)
        for operator in ("Sort", "Generate", "Join", "Python", "InArrow")
    )
    x, y = np.array(collect_tuples(ratings_df.select("ts", "rating"))).T
    for _, x0, bandwidth, fit in collect_tuples(curve_df):
        assert bandwidth == pytest.approx(
            np.sort(np.abs(x - x0))[3 * len(x) // 4 - 1], rel=1e-14
        )
        u = (x - x0) / bandwidth
        assert fit == pytest.approx(
            np.polyfit(u, y, 2, w=np.clip(1 - np.abs(u) ** 3, 0, None) ** 1.5)[2],
            rel=1e-10,
        )


def test_smooth_rows_reproduces_parabola_regardless_of_x_offset(spark):
    df = spark.range(20_000).selectExpr(
        "id AS x", "id + 8000000000 AS later", "pow(id / 1000 - 7, 2) AS y"
    )
    curve, shifted_curve = (
        collect_tuples(smooth_rows(df, x_col, "y")) for x_col in ("x", "later")
    )
    assert [row[3] for row in curve] == pytest.approx(
        [(row[1] / 1000 - 7) ** 2 for row in curve], abs=1e-9
    )
    assert [row[2] for row in shifted_curve] == [row[2] for row in curve]
    assert [row[3] for row in shifted_curve] == pytest.approx(
        [row[3] for row in curve], abs=1e-9
    )


def assert_confidence_band(curve_df, x, y, confidence=0.95):
    actual = np.array(
        collect_tuples(
            curve_df.orderBy("point_no").select("fit", "se", "ci_low", "ci_high")
        )
    )
    fit, se, degrees_of_freedom = brute_force.local_quadratic_errors(x, y, len(actual))
    margin = se * student_t_quantile((1 + confidence) / 2, degrees_of_freedom)
    assert actual == pytest.approx(
        np.column_stack([fit, se, fit - margin, fit + margin]), rel=1e-8, abs=1e-10
    )


@pytest.mark.parametrize("shape", ["wave", "fractions"])
def test_confidence_band_matches_full_smoother_matrix(frame, shape):
    df = frame(
        [*CURVES[shape], (None, 1.0), (2.0, math.nan)], "time double, value double"
    )
    curve_df = smooth_rows(
        df, "time", "value", curve_points=9, bins_per_pass=64, confidence=0.9
    )
    assert_confidence_band(curve_df, *np.array(CURVES[shape]).T, confidence=0.9)


def test_confidence_band_matches_pointwise_refit_with_large_y_offset(frame):
    df = frame(CURVES["wave"], "time double, value double").withColumn(
        "raised", F.col("value") + 1e9
    )
    curves = smooth_rows(df, "time", "raised", confidence=0.95), smooth(
        df, "time", "value"
    )
    widths, refit_widths = (
        np.array(collect_tuples(curve_df.selectExpr("se", "ci_high - ci_low")))
        for curve_df in curves
    )
    assert widths == pytest.approx(refit_widths, rel=0.01)


def test_confidence_band_is_null_exactly_where_fit_is_null(frame):
    df = frame(CURVES["crowded instant"], "time double, value double")
    curve_df = smooth_rows(df, "time", "value", curve_points=9, confidence=0.95)
    assert_rows(
        curve_df.select(curve_df.columns[:4]),
        brute_force.local_quadratic(CURVES["crowded instant"], 9),
    )
    assert {row[3:].count(None) for row in collect_tuples(curve_df)} == {0, 4}


def test_t_quantile_is_accurate_for_large_degrees_of_freedom():
    assert student_t_quantile(0.975, 100_001) == pytest.approx(
        student_t_quantile(0.975, 100_000), abs=1e-8
    )
    assert student_t_quantile(0.975, 1e13) == pytest.approx(
        1.959963984540054, abs=1e-12
    )


def test_residual_drift_matches_brute_force(spark, small, lonely, empty):
    train = collect_dicts(small.ratings.where("rating IS NOT NULL"))
    predict = brute_force.fit_additive_predictor(train, {"movie_id": 5, "user_id": 5})
    drift_df = residual_time_drift(spark, small.folder)
    assert_confidence_band(
        drift_df,
        *np.array(
            [(row["ts"], row["rating"] - predict(row)) for row in train if row["ts"]]
        ).T,
    )
    assert all(
        row["is_biased"] == (row["ci_low"] > 0 or row["ci_high"] < 0)
        for row in collect_dicts(drift_df)
    )
    assert all(
        residual_time_drift(spark, dataset.folder).isEmpty()
        for dataset in (lonely, empty)
    )


def test_smooth_rows_validates_params_and_returns_empty_for_too_few_points(spark):
    with pytest.raises(ValueError, match="confidence"):
        smooth_rows(spark.range(9), "id", "id", confidence=95)
    assert smooth_rows(spark.range(7), "id", "id").isEmpty()
    with pytest.raises(ValueError, match="span"):
        smooth_rows(spark.range(9), "id", "id", span=0)
