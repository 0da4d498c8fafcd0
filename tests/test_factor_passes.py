import numpy as np
import pytest
from ratewright.operators import net_totals
from ratewright.runtime import parallel
from tests import brute_force
from tests.support import assert_rows

CELLS_SCHEMA = "user_id bigint, movie_id bigint, value double"


def fit_ridge_factors(cells, side, vectors, penalty):
    """Fit ridge factors for each ID in column ``side`` of ``cells``, holding the other side's ``vectors`` fixed."""
    factors = {}
    for key, group in brute_force.group_by(
        [c for c in cells if c[1 - side] in vectors], lambda c: c[side]
    ).items():
        design = np.array([vectors[cell[1 - side]] for cell in group])
        gram = design.T @ design + penalty * len(group) * np.eye(design.shape[1])
        factors[key] = np.linalg.solve(
            gram, [cell[2] for cell in group] @ design
        ).tolist()
    return factors


def test_residual_cells_are_independent_of_batching_and_hot_keys(frame, monkeypatch):
    monkeypatch.setattr(net_totals, "ROWS_PER_BUCKET", 500)
    monkeypatch.setattr(parallel, "ROWS_BUNDLED_AT_ONCE", 10)
    rng = np.random.default_rng(9)
    users = [*[0] * 80, None, None, *rng.integers(1, 30, 100).tolist()]
    rows = [(user, int(rng.integers(6)) or None, rng.normal()) for user in users]
    by_user, by_pair = (
        brute_force.group_by(rows, key)
        for key in (lambda row: row[0], lambda row: row[:2])
    )
    effects = {
        user: sum(row[2] for row in group) / (len(group) + 5)
        for user, group in by_user.items()
    }
    fitted, cells = net_totals.fit_effects_with_residual_cells(
        frame(rows, CELLS_SCHEMA), "user_id", "movie_id", 5, hot_key_rows=20
    )
    assert_rows(
        fitted, [(user, len(group), effects[user]) for user, group in by_user.items()]
    )
    offsets = effects | {None: 0}
    assert_rows(
        cells,
        [
            (*pair, np.mean([row[2] for row in group]) - offsets[pair[0]])
            for pair, group in by_pair.items()
        ],
    )
