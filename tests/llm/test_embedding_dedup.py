import math
from itertools import combinations, product

import numpy as np
import pytest

from ratewright.llm.cap_filters import SphericalCapFilters
from ratewright.llm.embedding_dedup import find_embedding_duplicates
from tests.brute_force import group_by

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(base, cosine, rng):
    noise = rng.standard_normal(base.shape)
    return cosine * base + math.sqrt(1 - cosine**2) * normalize_vectors(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )


def test_list_decoding_matches_brute_force():
    filters = SphericalCapFilters(
        40, n_vectors=1_500, min_cosine=0.95, miss_rate=0.01, seed=1
    )
    code = filters.codes[0]
    points = filters.rotated(
        normalize_vectors(np.random.default_rng(0).standard_normal((30, 40)))
    )
    codewords = np.array(list(product(range(code.shape[2]), repeat=len(code))))
    directions = np.hstack(
        [code[block].T[codewords[:, block]] for block in range(len(code))]
    )
    expected = np.argwhere(points @ directions.T >= filters.threshold)
    assert len(code) == 3
    assert len(expected) > 30
    assert np.column_stack(filters.decode(points, code)).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(8, 100), (64, 10**4), (64, 10**10), (384, 10**6)]
)
def test_pairs_at_threshold_share_a_filter_at_every_scale(dimension, n_vectors):
    rng = np.random.default_rng(2)
    left = normalize_vectors(rng.standard_normal((500, dimension)))
    filters = SphericalCapFilters(
        dimension, n_vectors, min_cosine=0.95, miss_rate=0.001, seed=1
    )
    row_keys = [
        set(zip(*filters.keys_of(side), strict=True))
        for side in (left, make_vectors_at_cosine(left, 0.95, rng))
    ]
    assert len({row for row, _ in row_keys[0] & row_keys[1]}) >= 0.99 * len(left)


def make_anisotropic_vectors(count, mean_cosine, rng):
    """Generate independent unit vectors biased towards a common direction."""
    return normalize_vectors(
        math.sqrt(mean_cosine)
        + math.sqrt(1 - mean_cosine) * rng.standard_normal((count, 64))
    )


def compute_recall(filters, left, right):
    row_keys = [set(zip(*filters.keys_of(side), strict=True)) for side in (left, right)]
    return len({row for row, _ in row_keys[0] & row_keys[1]}) / len(left)


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_anisotropic_vectors_have_low_collision_rate(mean_cosine):
    rng = np.random.default_rng(4)
    vectors = make_anisotropic_vectors(1_000, mean_cosine, rng)
    filters = SphericalCapFilters(
        64,
        100_000,
        min_cosine=0.95,
        miss_rate=0.001,
        seed=1,
        centre=vectors.mean(axis=0),
    )
    buckets = group_by(
        sorted(zip(*filters.keys_of(vectors), strict=True)), lambda row_key: row_key[1]
    ).values()
    candidates = {
        (a, b) for bucket in buckets for (a, _), (b, _) in combinations(bucket, 2)
    }
    assert len(candidates) < 0.01 * math.comb(len(vectors), 2)
    assert (
        compute_recall(filters, vectors, make_vectors_at_cosine(vectors, 0.95, rng))
        >= 0.99
    )


@pytest.mark.parametrize("mean_cosine", [0.0, 0.85, 0.99])
def test_recall_holds_at_any_distance_from_centre(mean_cosine):
    rng = np.random.default_rng(5)
    vectors = make_anisotropic_vectors(400, mean_cosine, rng)
    filters = SphericalCapFilters(
        64, 1_000, min_cosine=0.95, miss_rate=0.001, seed=1, centre=np.full(64, 0.1)
    )
    assert (
        compute_recall(filters, vectors, make_vectors_at_cosine(vectors, 0.95, rng))
        >= 0.99
    )
