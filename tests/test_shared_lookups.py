from pyspark.ml import PipelineModel

from ratewright.models.additive import ID_FACTORS, fit_additive
from ratewright.models.stages import AdditiveRegression, with_id_effects
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import (
    make_dated_movies,
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)
from tests.support import assert_rows, get_plan_nodes, collect_tuples


def test_two_pipeline_stages_share_one_shuffle_per_join_key(spark, frame):
    rows = [*make_dense_ratings(30, 10), (None, None, 3.0, 0)]
    ratings_df = frame(rows, RATINGS_SCHEMA)
    models = [
        AdditiveRegression(factorCols=ID_FACTORS, predictionCol=name).fit(
            ratings_df.where(train_filter)
        )
        for name, train_filter in (
            ("first", "user_id > 2 AND movie_id < 9"),
            ("second", "user_id < 25 AND movie_id > 1"),
        )
    ]
    baseline_df = PipelineModel(models).transform(ratings_df)
    with stages_without_broadcasts(spark) as stages:
        shared_lookup_df = PipelineModel(models).transform(
            with_id_effects(ratings_df, models)
        )
        shared_lookup_rows = collect_tuples(shared_lookup_df)
    assert shared_lookup_df.columns == baseline_df.columns
    assert_rows(baseline_df, shared_lookup_rows)
    assert count_large_shuffles(stages, len(rows)) == 2


def test_predict_looks_up_catalogue_and_movie_effects_in_one_join(spark, frame):
    rows = [*make_dense_ratings(30, 10), (1, None, 3.0, 0)]
    ratings_df = frame(rows, RATINGS_SCHEMA)
    movies_df = frame(make_dated_movies(8), MOVIES_SCHEMA)
    model = fit_additive(
        ratings_df.where("movie_id BETWEEN 2 AND 8"), factors=["movie_id"]
    )
    with stages_without_broadcasts(spark):
        shuffle_join_df = model.predict(ratings_df, movies_df)
        joins = [
            node
            for node, _ in get_plan_nodes(shuffle_join_df)
            if "Join" in node.nodeName()
        ]
    assert (
        sum(
            node.metrics().apply("numOutputRows").value() >= len(rows) for node in joins
        )
        == 1
    )
    broadcast_join_df = model.predict(ratings_df, movies_df)
    assert shuffle_join_df.columns == broadcast_join_df.columns
    assert_rows(shuffle_join_df, collect_tuples(broadcast_join_df))
