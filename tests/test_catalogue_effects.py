from ratewright.models.additive import fit_additive
from ratewright.sources.dataset import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.costs import (
    make_dense_ratings,
    count_large_shuffles,
    stages_without_broadcasts,
)


def test_full_model_shuffles_ratings_once_per_id_column(spark, frame):
    rows = make_dense_ratings(50, 40)
    movies = frame(
        [(movie, f"Tide ({1950 + movie})", f"Kind {movie % 4}") for movie in range(38)],
        MOVIES_SCHEMA,
    )
    with stages_without_broadcasts(spark) as stages:
        model = fit_additive(frame(rows, RATINGS_SCHEMA), movies)
    assert sum(row.n for row in model.effects["genres"].collect()) == len(rows)
    assert count_large_shuffles(stages, len(rows)) == 2
