"""Test stratified folds against a reference that sorts each stratum and splits it evenly."""

import hashlib
import random
from collections import Counter

import pytest

from ratewright.operators.holdout import SampleSpec, assign_stratified_folds
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_rows, plans_run, collect_tuples

_rng = random.Random(3)
VARIED_RATINGS = [
    (
        _rng.randrange(60),
        _rng.randrange(20),
        _rng.randrange(11) / 2,
        _rng.randrange(10**9) if n % 40 else None,
    )
    for n in range(700)
]
DUPLICATE_RATINGS = [(7, 7, 3.0, 5)] * 500


def reference_folds(rows, n_folds):
    edges = set(
        brute_force.quantiles([row[3] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )

    def get_stratum(row):
        return 0 if row[3] is None else max(1, sum(edge < row[3] for edge in edges))

    def sort_key(row):
        return (
            hashlib.md5(f"folds:1:{row[0]}:{row[1]}".encode()).hexdigest(),
            row[2],
            row[3] or 0,
        )

    return [
        (*row, stratum, index * n_folds // len(group) + 1)
        for stratum, group in brute_force.group_by(rows, get_stratum).items()
        for index, row in enumerate(sorted(group, key=sort_key))
    ]


def test_folds_match_reference_without_global_sort(spark, frame):
    with plans_run(spark) as plans:
        folds = assign_stratified_folds(
            frame([*VARIED_RATINGS, (1, 1, None, 1)], RATINGS_SCHEMA),
            SampleSpec("folds", by="ts"),
            7,
        )
        assert_rows(folds, reference_folds(VARIED_RATINGS, 7))
    assert "rangepartitioning" not in "".join(plans)


@pytest.mark.parametrize("sortable_rows", [3, 10_000])
def test_duplicate_rows_are_split_across_fold_boundaries(frame, sortable_rows):
    expected = reference_folds(VARIED_RATINGS + DUPLICATE_RATINGS, 4)
    assert len({row[5] for row in expected if row[:4] == DUPLICATE_RATINGS[0]}) >= 3
    ratings = frame(VARIED_RATINGS + DUPLICATE_RATINGS, RATINGS_SCHEMA).repartition(3)
    assert_rows(
        assign_stratified_folds(
            ratings, SampleSpec("folds", by="ts"), 4, sortable_rows
        ),
        expected,
    )


def test_fold_sizes_differ_by_at_most_one_per_rating_stratum(frame):
    folds = assign_stratified_folds(
        frame(VARIED_RATINGS, RATINGS_SCHEMA), SampleSpec("other", seed=9), 3
    )
    for group in brute_force.group_by(
        collect_tuples(folds), lambda row: row[4]
    ).values():
        sizes = Counter(row[5] for row in group)
        assert set(sizes) == {1, 2, 3}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_rejects_single_fold(frame):
    with pytest.raises(ValueError, match="folds"):
        assign_stratified_folds(
            frame(VARIED_RATINGS, RATINGS_SCHEMA), SampleSpec("folds"), 1
        )
