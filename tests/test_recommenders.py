import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewright.operators import factor_search
from ratewright.operators.enrichment import filter_rated, deduplicate_rated_events
from ratewright.operators.factor_search import top_k_unseen_by_factors
from ratewright.operators.holdout import three_way_split
from ratewright.operators.top_unseen import top_k_unseen
from ratewright.plans.modelling import predict_cold_start
from ratewright.queries import modelling
from ratewright.runtime.scratch import materialize
from ratewright.sources.dataset import FEED_SCHEMA, MOVIES_SCHEMA
from ratewright.sources.table import Table
from tests import brute_force
from tests.made_up import NEW_YEAR_2025, EDGE_CASE_TITLES, to_utc_datetime
from tests.support import assert_rows, collect_dicts, collect_tuples

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def prediction_rmse(predictions_df):
    return brute_force.rmse(
        row["rating"] - row["prediction"] for row in collect_dicts(predictions_df)
    )


def baseline_rmse(dataset, **penalties):
    predict = brute_force.fit_additive_predictor(
        collect_dicts(filter_rated(dataset.ratings)), penalties
    )
    return brute_force.rmse(
        row["rating"] - predict(row)
        for row in collect_dicts(deduplicate_rated_events(dataset.feed))
    )


def brute_force_top_ten(users, movies, seen):
    """Return each user's top 10 unseen movies by scoring every pair of ``(id, effect, factors)`` rows."""
    recommendations = []
    for user, user_effect, user_factors in users:
        unseen = [row for row in movies if (user, row[0]) not in seen]
        scores = [
            (-(effect + np.dot(user_factors, factors)), movie)
            for movie, effect, factors in unseen
        ]
        recommendations += [
            (user, rank, movie, user_effect - score)
            for rank, (score, movie) in enumerate(sorted(scores)[:10], 1)
        ]
    return recommendations


@pytest.fixture(scope="module")
def seen():
    """Return seen (user, movie) pairs, with per-user coverage ranging from none to all of the 150 movies."""
    rng = random.Random(2)
    return {
        (user, movie)
        for user in range(41)
        for movie in range(150)
        if rng.random() < user / 40
    }


def test_top_k_unseen_matches_brute_force_for_any_history_size(spark, frame, seen):
    users_df = spark.range(41).toDF("user_id")
    movies_df = spark.range(150).toDF("movie_id")
    top_k_df = top_k_unseen(
        users_df,
        frame([*seen, *seen], PAIRS_SCHEMA),
        movies_df,
        [F.desc("movie_id")],
        10,
    )
    expected = brute_force_top_ten(
        [(user, 0, 0) for user in range(41)],
        [(movie, movie, 0) for movie in range(150)],
        seen,
    )
    assert_rows(top_k_df, [row[:3] for row in expected])


@pytest.mark.parametrize("shortlist", [4, 40, 1_000])
def test_factor_search_matches_brute_force_for_any_shortlist_size(
    frame, seen, shortlist
):
    rng = np.random.default_rng(6)
    users, movies = (
        [
            (i, rng.normal(0, 0.3), list(rng.normal(0, i % 4 / 5, 3)))
            for i in range(count)
        ]
        for count in (41, 150)
    )
    schema = "bigint, effect double, factors array<double>"
    input_dfs = (
        frame(users, f"user_id {schema}"),
        frame([*seen, *seen], PAIRS_SCHEMA),
        frame(movies, f"movie_id {schema}"),
    )
    top_k_df = top_k_unseen_by_factors(*input_dfs, rank=3, k=10, shortlist=shortlist)
    assert_rows(top_k_df, brute_force_top_ten(users, movies, seen))


def test_factor_search_prunes_completed_users_between_blocks(frame, monkeypatch):
    rng = np.random.default_rng(7)
    active_user_counts = []
    merge_block = factor_search._with_block

    def merge_block_spy(users_df, *args):
        active_user_counts.append(users_df.count())
        return merge_block(users_df, *args)

    monkeypatch.setattr(factor_search, "_with_block", merge_block_spy)
    users, movies = (
        [
            (i, round(rng.normal(0, 0.3), 1), list(rng.normal(0, i % 4 / 8, 3)))
            for i in range(n)
        ]
        for n in (60, 3_000)
    )
    schema = "bigint, effect double, factors array<double>"
    input_dfs = (
        frame(users, f"user_id {schema}"),
        frame([], PAIRS_SCHEMA),
        frame(movies, f"movie_id {schema}"),
    )
    assert_rows(
        top_k_unseen_by_factors(*input_dfs, rank=3, k=10, shortlist=30),
        brute_force_top_ten(users, movies, set()),
    )
    assert active_user_counts[0] > active_user_counts[1] > 0


def test_cold_start_covers_exactly_the_movies_without_history(spark, medium):
    expected_df = deduplicate_rated_events(medium.feed).join(
        filter_rated(medium.ratings), "movie_id", "left_anti"
    )
    predictions_df = modelling.cold_start_predictions(spark, medium.folder)
    in_range_df = predictions_df.where("prediction BETWEEN 0 AND 5")
    assert_rows(
        in_range_df.select("event_id"), collect_tuples(expected_df.select("event_id"))
    )


def test_cold_start_beats_mean_baseline_on_feed_and_holdout_movies(spark, medium):
    is_holdout = F.xxhash64("movie_id") % 5 == 0
    holdout_df = medium.ratings.where(is_holdout).withColumn(
        "event_id", F.monotonically_increasing_id()
    )
    for history_df, feed_df in (
        (medium.ratings, medium.feed),
        (medium.ratings.where(~is_holdout), holdout_df),
    ):
        predictions_df = predict_cold_start(history_df, medium.movies, feed_df)
        mean = history_df.agg(F.avg("rating")).first()[0]
        assert prediction_rmse(predictions_df) < 0.99 * prediction_rmse(
            predictions_df.withColumn("prediction", F.lit(mean))
        )


def test_cold_start_ignores_implausible_years_and_stays_in_rating_range(frame, small):
    titles = ["No year", "Tide (9999)", "Tide (0001)", *EDGE_CASE_TITLES]
    movies_df = frame(
        [(-index, title, None) for index, title in enumerate(titles, 1)], MOVIES_SCHEMA
    )
    events = [
        (n, -1, -n, 3.0, NEW_YEAR_2025, to_utc_datetime(NEW_YEAR_2025))
        for n in range(1, len(titles) + 1)
    ]
    predictions_df = predict_cold_start(
        small.ratings, small.movies.union(movies_df), frame(events, FEED_SCHEMA)
    )
    predictions = [row[-1] for row in sorted(collect_tuples(predictions_df))]
    assert predictions[0] == predictions[1] == predictions[2]
    assert all(0.5 <= prediction <= 5 for prediction in predictions)
