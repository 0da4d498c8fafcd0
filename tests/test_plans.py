"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ratewright.queries.catalogue import QUERIES
from tests.support import get_final_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("rating_histogram", {"rating"}),
        ("approx_heavy_movies", {"movie_id"}),
        ("release_year_histogram", {"movie_id", "title"}),
        ("yearly_rating_trend", {"user_id", "rating", "ts"}),
        ("years_to_rate_means", {"movie_id", "rating", "ts", "title"}),
    ],
)
def test_scans_prune_unused_columns(spark, small, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_final_plan(QUERIES[name].run(spark, small.folder)),
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_rating_filter_is_pushed_down(spark, small):
    assert "PushedFilters: [IsNotNull(rating)]" in get_final_plan(
        QUERIES["user_rating_stats"].run(spark, small.folder)
    )


def test_small_catalogue_is_broadcast_without_shuffling_ratings(spark, small):
    plan = get_final_plan(QUERIES["year_features"].run(spark, small.folder))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_pivot_names_columns_by_movie_and_pushes_down_movie_filter(spark, small):
    wide_df = QUERIES["pivot_wide"].run(spark, small.folder, [7, 3])
    assert wide_df.columns == ["user_id", "movie_7", "movie_3"]
    assert re.search(
        r"PushedFilters: \[.*In\(movie_id, \[3,7]\)",
        wide_df._jdf.queryExecution().executedPlan().toString(),
    )
