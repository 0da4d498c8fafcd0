import pytest

from ratewright.operators.distinct_counts import count_distinct_per_value
from ratewright.operators.enrichment import aggregate_by_movie_year
from ratewright.plans.exploration import group_profiles
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import (
    make_dated_movies,
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)
from tests.support import assert_rows


@pytest.mark.parametrize("hot_key_rows", [2, 40])
def test_counts_each_id_once_per_value_regardless_of_skew(frame, hot_key_rows):
    rows = [(1, "a", 1.0)] * 3 + [
        (1, None, 0.0),
        (2, "a", 0.0),
        (2, "a", -0.0),
        (3, "b", None),
        (None, "a", 1.0),
    ]
    counts = count_distinct_per_value(
        frame(rows, "id bigint, kind string, x double"),
        "id",
        ["kind", "x"],
        hot_key_rows,
    )
    kind_counts = [("kind", "a", 2), ("kind", "b", 1), ("kind", None, 1)]
    assert_rows(
        counts,
        [
            (None, None, 3),
            *kind_counts,
            ("x", "1.0", 1),
            ("x", "0.0", 2),
            ("x", None, 1),
        ],
    )


def test_profile_sections_share_one_shuffle_per_id_column(spark, frame):
    rows = make_dense_ratings(50, 20)
    ratings = frame(rows, RATINGS_SCHEMA)
    movies = frame(make_dated_movies(20), MOVIES_SCHEMA)
    with stages_without_broadcasts(spark) as stages:
        profiles = group_profiles(
            ratings, movies, aggregate_by_movie_year(ratings)
        ).collect()
    assert [row.n_users for row in profiles if row.section in ("all", "genres")] == [
        50
    ] * 5
    assert count_large_shuffles(stages, len(rows)) == 2
