from ratewright.plans.backtest import yearly_backtest
from ratewright.queries.evaluation import YEARLY_BACKTEST_SQL
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests.costs import (
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)
from tests.support import assert_matches_sql


def test_backtest_shuffles_ratings_once(spark, frame):
    rows = make_dense_ratings(50, 40)
    with stages_without_broadcasts(spark) as stages:
        assert len(yearly_backtest(frame(rows, RATINGS_SCHEMA)).collect()) == 2
    assert count_large_shuffles(stages, len(rows)) == 1


def test_splitting_hot_users_preserves_error_metrics(small):
    assert_matches_sql(
        yearly_backtest(small.ratings, slice_ratings=20),
        YEARLY_BACKTEST_SQL,
        small.folder,
    )
