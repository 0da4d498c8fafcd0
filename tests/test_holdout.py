import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewright.operators import sampling
from ratewright.operators.holdout import (
    SampleSpec,
    sample_with_coverage,
    compute_rating_strata,
    stratified_sample,
    three_way_split,
    with_coverage,
)
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_rows, get_final_plan, plans_run, collect_tuples

_rng = random.Random(3)
RATING_DISTRIBUTIONS = {
    "typical": [
        (_rng.randrange(300), _rng.randrange(50), _rng.randrange(11) / 2, i)
        for i in range(4_000)
    ],
    "one value": [(i, 1, 4.0, None) for i in range(11)] + [(1, 1, None, 1)],
    "one pair": [
        (1, 2, _rng.choice([1.0, 3.5, 4.0, 4.5, 5.0]), _rng.choice([None, i, i << 20]))
        for i in range(400)
    ],
    "copies of one row": [(1, 2, 3.0, None)] * 95 + [(1, 2, 5.0, 7)] * 31,
    "empty bands": [(1, 1, 0.0, 1), (2, 2, 5.0, 2)],
}


@pytest.mark.parametrize("sortable_rows", [1, 1_000])
@pytest.mark.parametrize("shape", RATING_DISTRIBUTIONS)
def test_stratified_sample_matches_reference(frame, shape, sortable_rows):
    sampled = stratified_sample(
        frame(RATING_DISTRIBUTIONS[shape], RATINGS_SCHEMA),
        SampleSpec("outer"),
        sortable_rows,
    )
    assert_rows(sampled, brute_force.draw(RATING_DISTRIBUTIONS[shape], "outer"))


def test_sample_with_custom_salt_and_fraction(frame):
    sampled = stratified_sample(
        frame(RATING_DISTRIBUTIONS["typical"], RATINGS_SCHEMA),
        SampleSpec("other", share=Fraction(1, 4)),
    )
    assert_rows(
        sampled, brute_force.draw(RATING_DISTRIBUTIONS["typical"], "other", one_in=4)
    )
    assert "Exchange" not in get_final_plan(sampled)


@pytest.mark.parametrize("shape", RATING_DISTRIBUTIONS)
def test_timestamp_stratified_sample_matches_reference(frame, shape):
    sampled = stratified_sample(
        frame(RATING_DISTRIBUTIONS[shape], RATINGS_SCHEMA), SampleSpec("outer", by="ts")
    )
    assert_rows(sampled, brute_force.draw(RATING_DISTRIBUTIONS[shape], "outer", by=3))


@pytest.mark.parametrize(
    ("by", "column", "bands"), [("rating", 2, 7), ("ts", 3, 1), ("ts", 3, 100)]
)
def test_sample_with_custom_stratum_count_matches_reference(frame, by, column, bands):
    sampled = stratified_sample(
        frame(RATING_DISTRIBUTIONS["typical"], RATINGS_SCHEMA),
        SampleSpec("outer", by=by, bands=bands),
    )
    assert_rows(
        sampled,
        brute_force.draw(
            RATING_DISTRIBUTIONS["typical"], "outer", by=column, bands=bands
        ),
    )


def test_preserves_rows_differing_only_in_extra_stratification_column(frame):
    rows = [
        (1, 2, 3.0, 7, price)
        for price in [
            *(_rng.gauss(0, 1e-3) for _ in range(150)),
            *[None, math.nan] * 13,
        ]
    ]
    sampled = stratified_sample(
        frame(rows, f"{RATINGS_SCHEMA}, price double"), SampleSpec("outer", by="price")
    )
    assert sorted(map(repr, collect_tuples(sampled))) == sorted(
        map(repr, brute_force.draw(rows, "outer", by=4))
    )


def test_sample_supports_continuous_ratings(frame):
    rows = [
        (user, movie, _rng.uniform(0, 5), ts)
        for user, movie, _, ts in RATING_DISTRIBUTIONS["typical"]
    ]
    assert_rows(
        stratified_sample(frame(rows, RATINGS_SCHEMA), SampleSpec("outer")),
        brute_force.draw(rows, "outer"),
    )


def test_timestamp_stratified_sample_avoids_global_sort_and_holds_out_only_covered_rows(
    spark, small
):
    with plans_run(spark) as plans:
        rows = collect_tuples(
            sample_with_coverage(small.ratings, SampleSpec("outer", by="ts"))
        )
    assert "rangepartitioning" not in "".join(plans)
    users, movies = ({row[column] for row in rows if not row[5]} for column in (0, 1))
    assert [row[6] for row in rows] == [
        row[5] and row[0] in users and row[1] in movies for row in rows
    ]


def test_rejects_invalid_stratification_settings(frame):
    with pytest.raises(TypeError, match="numeric"):
        stratified_sample(
            frame([], f"{RATINGS_SCHEMA}, note string"), SampleSpec("outer", by="note")
        )
    with pytest.raises(ValueError, match="band"):
        SampleSpec("outer", by="band")
    with pytest.raises(ValueError, match="1 to 100 bands"):
        SampleSpec("outer", bands=0)


def test_quotas_are_exact():
    assert [SampleSpec("outer").quota(n_rows) for n_rows in (1, 10, 11)] == [1, 1, 2]
    assert SampleSpec("outer", share=0.07).quota(100) == 7
    with pytest.raises(ValueError, match="share"):
        SampleSpec("outer", share=0)


@settings(deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.integers(0, 10).map(lambda half_stars: half_stars / 2), min_size=1))
def test_strata_match_interpolated_quartiles(values):
    edges = np.unique(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    assert compute_rating_strata(Counter(values)) == {
        value: max(1, (edges < value).sum()) for value in values
    }


def test_user_and_movie_coverage_are_checked_independently(frame):
    schema = "user_id bigint, movie_id bigint"
    expected = [
        (1, 20, True, True),
        (1, 30, True, False),
        (2, 30, True, False),
        (3, 10, False, True),
    ]
    assert_rows(
        with_coverage(
            frame(expected, schema), frame([(1, 10), (2, 20), (2, 20)], schema)
        ),
        expected,
    )


def test_folds_are_complete_covered_and_independent_of_row_order(awkward):
    folds = collect_tuples(three_way_split(awkward.ratings))
    assert_rows(awkward.ratings.where("rating IS NOT NULL"), [row[:4] for row in folds])
    for column in (0, 1):
        assert {row[column] for row in folds} == {
            row[column] for row in folds if row[4] == "train"
        }
    assert_rows(
        three_way_split(awkward.ratings.repartition(5).sortWithinPartitions(F.rand(1))),
        folds,
    )


def test_sample_keys_ignores_duplicates_and_is_unbiased(spark):
    users = spark.range(2_000).toDF("user_id")
    sampled = sampling.sample_keys(users, "user_id")
    with_duplicates = users.union(
        spark.range(50_000).select(F.col("id") % 10)
    ).repartition(7)
    assert_rows(
        sampling.sample_keys(with_duplicates, "user_id"), collect_tuples(sampled)
    )
    assert sampled.count() == 180
    assert 65 < sampled.where("user_id < 1000").count() < 115
    assert set(collect_tuples(sampling.sample_keys(users, "user_id", seed=2))) != set(
        collect_tuples(sampled)
    )
