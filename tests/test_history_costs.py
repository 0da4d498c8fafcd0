from ratewright.plans.history import ScoredHistory
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import (
    make_dated_movies,
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)


def test_joins_catalogue_once_and_writes_scores_once(spark, frame, tmp_path):
    rows = make_dense_ratings(40, 20)
    history = ScoredHistory(spark, str(tmp_path))
    with stages_without_broadcasts(spark) as stages:
        history.store(
            frame(rows, RATINGS_SCHEMA), frame(make_dated_movies(19), MOVIES_SCHEMA)
        )
    # One shuffle each for the catalogue join, hot user keys and bucketing.
    assert count_large_shuffles(stages, len(rows)) == 3

    model_path = history.fit()
    with stages_without_broadcasts(spark) as stages:
        scores = history.rescore(model_path)
    assert sum(stage.outputRecords() for stage in stages) == len(rows)
    assert scores.where("residual = rating - prediction").count() == len(rows)
