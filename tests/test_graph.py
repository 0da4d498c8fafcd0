import random
from collections import Counter
from itertools import product

import pytest

from ratewright.operators.graph import find_bipartite_core, find_movie_components
from tests.support import assert_rows

EDGES_SCHEMA = "user_id bigint, movie_id bigint"

_rng = random.Random(11)
GRAPHS = {
    "scattered": [(_rng.randrange(150), _rng.randrange(150)) for _ in range(230)] * 2
    + [(-1, 2**62), (-1, -5)],
    "chain": [(i, i + step) for i in range(300) for step in (0, 1)],
    "block with a tail": [
        *product(range(3), repeat=2),
        *[(i, i - step) for i in range(3, 9) for step in (0, 1)],
    ],
    "separate pairs": [(1, 2), (2, 1)],
    "nothing": [],
}


def reference_components(edges):
    components = []
    for user, movie in edges:
        connected = [comp for comp in components if user in comp[0] or movie in comp[1]]
        merged = (
            {user}.union(*[comp[0] for comp in connected]),
            {movie}.union(*[comp[1] for comp in connected]),
        )
        components = [comp for comp in components if comp not in connected] + [merged]
    return [
        (movie, min(movies), len(movies), len(users))
        for users, movies in components
        for movie in movies
    ]


def reference_k_core(edges, user_k, movie_k):
    edges, previous = set(edges), None
    while edges != previous:
        user_degrees, movie_degrees = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        previous, edges = edges, {
            (u, m)
            for u, m in edges
            if user_degrees[u] >= user_k and movie_degrees[m] >= movie_k
        }
    return [("user", *item) for item in user_degrees.items()] + [
        ("movie", *item) for item in movie_degrees.items()
    ]


@pytest.mark.parametrize("edges_per_task", [10**6, 0, 40])
@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_reference(frame, graph, edges_per_task):
    assert_rows(
        find_movie_components(frame(GRAPHS[graph], EDGES_SCHEMA), edges_per_task),
        reference_components(GRAPHS[graph]),
    )


@pytest.mark.parametrize(
    ("graph", "per_user", "per_movie"),
    [
        ("scattered", 2, 2),
        ("scattered", 3, 1),
        ("block with a tail", 2, 2),
        ("separate pairs", 2, 2),
        ("nothing", 1, 1),
    ],
)
def test_bipartite_core_matches_reference(frame, graph, per_user, per_movie):
    expected = reference_k_core(GRAPHS[graph], per_user, per_movie)
    assert_rows(
        find_bipartite_core(frame(GRAPHS[graph], EDGES_SCHEMA), per_user, per_movie),
        expected,
    )
