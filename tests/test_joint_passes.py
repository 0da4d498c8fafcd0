import numpy as np
import pytest

from ratewright.models.joint import fit_joint_effects
from ratewright.sources.dataset import RATINGS_SCHEMA
from tests.costs import (
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)


def test_joint_fit_shuffles_ratings_only_before_iterating(spark, frame):
    rows = [row for row in make_dense_ratings(60, 5) if row[0] % 7 != row[1]]
    with stages_without_broadcasts(spark) as stages:
        fit_joint_effects(frame(rows, RATINGS_SCHEMA))
    assert count_large_shuffles(stages, len(rows)) == 2
