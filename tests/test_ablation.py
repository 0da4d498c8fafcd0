from ratewright.plans.validation import factor_ablation
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import (
    make_dated_movies,
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)


def test_ablation_shares_training_shuffles_across_five_fits(spark, frame):
    rows = [
        (*row, "train" if i % 7 else "test")
        for i, row in enumerate(make_dense_ratings(70, 20))
    ]
    folds = frame(rows, f"{RATINGS_SCHEMA}, fold string")
    movies = frame(make_dated_movies(19), MOVIES_SCHEMA)
    with stages_without_broadcasts(spark) as stages:
        errors = factor_ablation(folds, movies).collect()
    assert [row.n_test for row in errors] == [200] * 5
    assert count_large_shuffles(stages, 1_200) == 2
