import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewright.functions.features import genre_tags
from ratewright.models.content import fit_content_coefficients, predict_from_content
from ratewright.models.joint import fit_joint_effects
from ratewright.operators.enrichment import filter_rated, with_features
from tests import brute_force
from tests.support import assert_rows, collect_dicts, collect_tuples


@pytest.fixture(params=["small", "awkward", "lonely"])
def data(request):
    return request.getfixturevalue(request.param)


def test_joint_effects_are_coordinate_wise_optimal(data):
    rows = collect_dicts(filter_rated(data.ratings))
    mu = np.mean([row["rating"] for row in rows])
    fitted = fit_joint_effects(data.ratings)
    effects = {
        (kind, entity): effect for kind, entity, _, effect in collect_tuples(fitted)
    }
    expected = []
    for kind, other_kind in (("movie", "user"), ("user", "movie")):
        for entity, group in brute_force.group_by(
            rows, lambda row, kind=kind: row[f"{kind}_id"]
        ).items():
            residual_sum = sum(
                row["rating"] - mu - effects[other_kind, row[f"{other_kind}_id"]]
                for row in group
            )
            expected.append((kind, entity, len(group), residual_sum / (len(group) + 5)))
    assert_rows(fitted, expected, tolerance=5e-5)


def test_content_regression_matches_dense_ridge_regression(data):
    features = with_features(filter_rated(data.ratings), data.movies).where(
        "years_to_rate <= 200"
    )
    features = features.select(
        "movie_id", "ts", "rating", genre_tags("genres"), F.col("years_to_rate") / 10
    )
    features = features.toDF("movie_id", "ts", "rating", "tags", "age")
    coefficients = fit_content_coefficients(data.ratings, data.movies)
    rows = collect_dicts(predict_from_content(coefficients, features, data.movies))

    tags = sorted({tag for row in rows for tag in row["tags"] or []})
    design = np.array(
        [[1, row["age"], *[tag in (row["tags"] or []) for tag in tags]] for row in rows]
    )
    penalty = np.diag([0] + [5] * (len(tags) + 1))
    solution = np.linalg.solve(
        design.T @ design + penalty, design.T @ [row["rating"] for row in rows]
    )
    counts = [len(rows), len(rows), *map(int, design[:, 2:].sum(axis=0))]
    terms = ["intercept", "decades", *[f"tag:{tag}" for tag in tags]]
    assert_rows(coefficients, zip(terms, counts, solution, strict=True))
    assert [row["prediction"] for row in rows] == pytest.approx(
        design @ solution, abs=1e-9
    )
