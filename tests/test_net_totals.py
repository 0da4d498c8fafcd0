import pytest

from ratewright.models.additive import fit_additive
from ratewright.operators.net_totals import fit_effects_with_residual_totals
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import make_dated_movies, make_dense_ratings
from tests.support import assert_rows, plans_run


@pytest.mark.parametrize("hot_key_rows", [1, 3, 40])
def test_residual_totals_handle_hot_and_null_keys(frame, hot_key_rows):
    rows = [(1, "a", 1.0)] * 3 + [
        (1, None, 7.0),
        (2, "a", 4.0),
        (None, "a", 3.0),
        (None, None, 6.0),
    ]
    df = frame(rows, "id bigint, kind string, x double")
    effects_df, totals_df = fit_effects_with_residual_totals(
        df, "id", ["kind"], ["x"], 1.0, gross=["x"], hot_key_rows=hot_key_rows
    )
    assert_rows(effects_df, [(1, 4, 2.0), (2, 1, 2.0), (None, 2, 3.0)])
    assert_rows(totals_df, [("a", 5, 2.0, 10.0), (None, 2, 11.0, 13.0)])


def test_full_model_fit_does_not_join_on_user_id(spark, frame):
    with plans_run(spark) as plans:
        model = fit_additive(
            frame(make_dense_ratings(20, 10), RATINGS_SCHEMA),
            frame(make_dated_movies(9), MOVIES_SCHEMA),
        )
    assert sum(row.n for row in model.effects["genres"].collect()) == 200
    join_keys = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Left keys")
    ]
    assert join_keys
    assert not any("user_id" in keys for keys in join_keys)
