import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewright.operators.correlation import correlation_matrix
from ratewright.operators.histograms import group_size_histogram, histogram
from ratewright.operators.smoothing import smooth, student_t_quantile
from ratewright.plans import reshaping, trends
from ratewright.queries import exploration, profiling
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_rows, collect_tuples

POINTS_SCHEMA = "x double, y double"


def test_bins_are_right_closed_and_include_lowest_edge(frame):
    years = frame(
        [(year, 1) for year in (*range(1991, 1997), 2001, None)], "year int, n bigint"
    )
    assert_rows(
        histogram(years, F.col("year"), 2),
        [(996, 3), (997, 2), (998, 1), (999, 0), (1000, 1)],
    )


def test_equal_sized_groups_produce_single_log_bin(frame):
    assert_rows(
        group_size_histogram(frame([(1,), (2,)] * 3, "key int"), "key"),
        [(0, 3.0, 3.0, 2)],
    )


def test_correlations_use_complete_pairs_and_skip_unknown_columns(frame):
    df = frame(
        [(1, 1, 0.1), (2, 3, 0.1), (None, 9, 0.7), (3, 2, 0.1)],
        "a int, b int, c double",
    )
    with pytest.warns(UserWarning, match="nowhere"):
        matrix = correlation_matrix(df.repartition(3), ["a", "nowhere", "b", "c"])
    assert matrix.count() == 9
    assert_rows(
        matrix.where("col_a = 'a'"),
        [("a", "a", 3, 1.0), ("a", "b", 3, 0.5), ("a", "c", 3, None)],
    )


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (1, 12.706204736),
        (2, 4.302652730),
        (5, 2.570581836),
        (30, 2.042272456),
        (1_000, 1.962339081),
    ],
)
def test_student_t_quantiles_match_published_tables(degrees, expected):
    assert student_t_quantile(0.975, degrees) == pytest.approx(expected, abs=1e-8)


def test_smooth_reproduces_parabola_and_returns_empty_for_seven_points(frame):
    parabola = [(x, x * x) for x in range(20)]
    curve = smooth(
        frame([*parabola, (None, 1), (3, None)], POINTS_SCHEMA),
        "x",
        "y",
        confidence=None,
    )
    assert_rows(curve, [(i + 1, 19 * i / 79, (19 * i / 79) ** 2) for i in range(80)])
    assert smooth(frame(parabola[:7], POINTS_SCHEMA), "x", "y").isEmpty()


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_confidence_band_matches_local_polynomial_fits(request, spark, dataset):
    data = request.getfixturevalue(dataset)
    means = trends.years_to_rate_means(data.ratings, data.movies).where(
        "supported AND years_to_rate <= 200"
    )
    x, y = np.array(collect_tuples(means.select("years_to_rate", "mean_rating"))).T
    identity = np.eye(len(x))

    def smoother_weights(x0):
        distance = np.abs(x - x0)
        weight = (
            np.maximum(1 - (distance / np.sort(distance)[3 * len(x) // 4 - 1]) ** 3, 0)
            ** 3
        )
        return np.polyfit(x - x0, identity, 2, w=np.sqrt(weight))[-1]

    residual_matrix = identity - np.array([smoother_weights(point) for point in x])
    d1, d2 = (
        np.linalg.matrix_power(residual_matrix.T @ residual_matrix, power).trace()
        for power in (1, 2)
    )
    scale = np.sqrt(((residual_matrix @ y) ** 2).sum() / d1)
    t = student_t_quantile(0.975, d1 * d1 / d2)
    expected = []
    for point_no, x0 in enumerate(np.linspace(x.min(), x.max(), 80), 1):
        fit = smoother_weights(x0) @ y
        se = scale * np.linalg.norm(smoother_weights(x0))
        expected.append((point_no, x0, fit, se, fit - t * se, fit + t * se))
    assert_rows(exploration.supported_years_trend_band(spark, data.folder), expected)


def test_swapping_pivot_keys_transposes_matrix(frame):
    ratings = frame(
        [(1, 10, 2.0, 9), (1, 10, 5.0, 3), (1, 20, 3.0, None), (2, 20, 4.0, 1)],
        RATINGS_SCHEMA,
    )
    by_user = reshaping.pivot_ratings(
        ratings, "user_id", "movie_id", {"ten": 10, "twenty": 20}
    )
    by_movie = reshaping.pivot_ratings(
        ratings, "movie_id", "user_id", {"one": 1, "two": 2}
    )
    assert_rows(by_user, [(1, 2.0, 3.0), (2, None, 4.0)])
    assert_rows(by_movie, [(10, 2.0, None), (20, 3.0, 4.0)])


@pytest.mark.parametrize("dataset", ["medium", "awkward", "empty"])
class TestSketches:
    @pytest.fixture
    def data(self, request, dataset):
        return request.getfixturevalue(dataset)

    def test_distinct_counts_are_within_five_percent(self, spark, data):
        timestamped_rows = collect_tuples(data.ratings.dropna(subset="ts"))
        rows = [
            (user, movie, np.datetime64(ts, "s").item().year)
            for user, movie, _, ts in timestamped_rows
        ]
        estimates = collect_tuples(profiling.approx_distinct_counts(spark, data.folder))
        assert {row[0] for row in estimates} == {row[2] for row in rows}
        for year, n, *estimated in estimates:
            windows = [
                [row for row in rows if row[2] == year],
                [row for row in rows if row[2] <= year],
            ]
            exact = [
                len({row[column] for row in window})
                for window in windows
                for column in (0, 1)
            ]
            assert n == len(windows[0])
            assert estimated == pytest.approx(exact, rel=0.05, abs=2)

    def test_quantile_rank_error_is_within_tolerance(self, spark, data):
        rows = collect_tuples(data.ratings)
        sorted_values = {
            "per_user": sorted(
                map(len, brute_force.group_by(rows, lambda row: row[0]).values())
            ),
            "per_movie": sorted(
                map(len, brute_force.group_by(rows, lambda row: row[1]).values())
            ),
            "ts": sorted(row[3] for row in rows if row[3] is not None),
        }
        estimates = collect_tuples(
            profiling.approx_activity_quantiles(spark, data.folder)
        )
        assert len(estimates) == (21 if rows else 0)
        for measure, pct, n, estimate in estimates:
            ranks = np.flatnonzero(np.array(sorted_values[measure]) == estimate) + 1
            assert n == len(sorted_values[measure])
            assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1

    def test_finds_all_heavy_hitter_movies(self, spark, data):
        counts = dict(collect_tuples(data.ratings.groupBy("movie_id").count()))
        total = data.ratings.count()
        heavy_hitters = collect_tuples(
            profiling.approx_heavy_movies(spark, data.folder)
        )
        assert {movie for movie, n in counts.items() if n >= 0.005 * total} <= {
            row[0] for row in heavy_hitters
        }
        for movie, estimate, n_total in heavy_hitters:
            assert n_total == total
            assert abs(estimate - counts[movie]) <= 0.0025 * total <= counts[movie]
