import math

import numpy as np
import pytest

from ratewright.models.additive import ALL_FACTORS, AdditiveModel, fit_additive
from ratewright.operators.enrichment import filter_rated, with_features
from ratewright.operators.holdout import three_way_split
from ratewright.plans import evaluation
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_rows, collect_dicts, collect_tuples, stopped_at_commit


@pytest.fixture(scope="module")
def folds(awkward):
    return three_way_split(awkward.ratings)


@pytest.fixture(scope="module")
def separate_fit(awkward, folds):
    """Return a function that fits a reference model with the given penalties and computes its RMSE on a fold."""
    rows_by_fold = brute_force.group_by(
        collect_dicts(with_features(folds, awkward.movies)), lambda row: row["fold"]
    )

    def compute_rmse(penalties, fold="test"):
        predict = brute_force.fit_additive_predictor(
            rows_by_fold["train"], dict(zip(ALL_FACTORS, penalties, strict=True))
        )
        return brute_force.rmse(
            row["rating"] - predict(row) for row in rows_by_fold[fold]
        )

    return compute_rmse


@pytest.mark.parametrize(
    ("lam", "movie_effect", "user_effects", "predictions"),
    [
        (0, 1.0, [0.5, -0.5, -0.5], [2.0, 4.0, 4.5]),
        (2, 0.5, [0.25, 0.0, -1 / 3], [3.0, 11 / 3, 4.0]),
    ],
)
def test_effects_match_hand_computed_values(
    frame, lam, movie_effect, user_effects, predictions
):
    train = [
        (1, 10, 5.0, 0),
        (1, 20, 3.0, 0),
        (2, 10, 4.0, 0),
        (3, 20, 2.0, 0),
        (9, 10, None, 0),
    ]
    model = fit_additive(frame(train, RATINGS_SCHEMA), lam=lam)
    assert (model.mu, model.n) == (3.5, 4)
    assert_rows(
        model.effects["movie_id"], [(10, 2, movie_effect), (20, 2, -movie_effect)]
    )
    assert_rows(model.effects["user_id"].drop("n"), enumerate(user_effects, 1))
    scored = model.predict(
        frame([(2, 20), (3, 10), (9, 10)], "user_id bigint, movie_id bigint")
    )
    assert_rows(
        scored.select("user_id", "prediction", "n_unseen"),
        zip([2, 3, 9], predictions, [0, 0, 1], strict=True),
    )


def test_fit_supports_custom_factor_order(awkward):
    factors = ["genres", "user_id", "year_rated", "years_to_rate"]
    model = fit_additive(awkward.ratings, awkward.movies, factors, lam=3)
    scored = collect_dicts(model.predict(filter_rated(awkward.ratings), awkward.movies))
    predict = brute_force.fit_additive_predictor(scored, dict.fromkeys(factors, 3))
    assert [row["prediction"] for row in scored] == pytest.approx(
        [predict(row) for row in scored], abs=1e-9
    )


def test_interrupted_save_preserves_previous_model(spark, awkward, tmp_path):
    path = str(tmp_path / "model")
    original = fit_additive(awkward.ratings, awkward.movies, lam=2.5)
    original.save(path)
    with stopped_at_commit("model", 2):
        fit_additive(awkward.ratings, lam=9).save(path)
    loaded = AdditiveModel.load(spark, path)
    assert (loaded.mu, loaded.lam, tuple(loaded.effects)) == (
        original.mu,
        2.5,
        ALL_FACTORS,
    )
    assert_rows(loaded.as_rows(), collect_tuples(original.as_rows()), tolerance=0)


def test_bootstrap_interval_matches_normal_approximation(medium):
    scored = evaluation.score_events(fit_additive(medium.ratings), medium.feed)
    squared_errors = np.array(collect_tuples(scored.select("residual"))).ravel() ** 2
    ((n, rmse, low, high),) = interval = collect_tuples(
        evaluation.bootstrap_rmse(scored)
    )
    assert (n, rmse) == pytest.approx(
        (len(squared_errors), math.sqrt(squared_errors.mean())), abs=1e-12
    )
    std_error = squared_errors.std(ddof=1) / (2 * rmse * math.sqrt(n))
    assert ((rmse - low) / std_error, (high - rmse) / std_error) == pytest.approx(
        (1.96, 1.96), abs=0.6
    )
    assert_rows(evaluation.bootstrap_rmse(scored.repartition(5)), interval)
