"""Tests that square tiles store the full matrix in rows of bounded size and transpose without a shuffle."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewright.operators.matrix import SparseMatrix
from ratewright.operators.tiles import TiledMatrix
from ratewright.plans.reshaping import get_latest_ratings
from ratewright.plans.tiling import TiledRatings
from ratewright.runtime.scratch import materialize
from tests.support import assert_rows, get_final_plan, collect_tuples

_rng = random.Random(5)
TILE_SIZE = 8
DENSE_COLUMN_COORDS = {(row, 3) for row in range(-200, 200)}
SCATTERED_COORDS = {
    (_rng.randrange(-30, 30), _rng.randrange(-30, 30)) for _ in range(800)
}
CELLS = [
    (*coord, _rng.choice([None, _rng.random()]))
    for coord in sorted(
        {*DENSE_COLUMN_COORDS, *SCATTERED_COORDS, (-(2**63), 2**63 - 1)}
    )
]


@pytest.fixture(scope="module")
def tiled(frame):
    matrix = SparseMatrix.from_cells(
        frame(CELLS, "a bigint, b bigint, v double"), "a", "b", "v"
    )
    return TiledMatrix(materialize(TiledMatrix.of(matrix, TILE_SIZE).tiles), TILE_SIZE)


def test_transpose_swaps_coordinates_without_shuffle_and_round_trips(tiled):
    transposed = tiled.transposed()
    assert_rows(
        transposed.untiled().cells,
        [(column, row, value) for row, column, value in CELLS],
    )
    assert_rows(
        transposed.tiles,
        collect_tuples(TiledMatrix.of(tiled.untiled().transposed(), TILE_SIZE).tiles),
    )
    assert_rows(transposed.transposed().tiles, collect_tuples(tiled.tiles))
    assert "Exchange" not in get_final_plan(transposed.tiles)


def test_dense_column_spans_multiple_tiles_of_bounded_size(tiled):
    cell_counts = [
        count
        for (count,) in collect_tuples(
            tiled.tiles.where("column_block = 0").select(F.size("cells"))
        )
    ]
    assert len(cell_counts) == len(DENSE_COLUMN_COORDS) // TILE_SIZE
    assert max(cell_counts) <= TILE_SIZE * TILE_SIZE


@pytest.mark.parametrize("rows", [range(-9, 17), range(8, 16), range(0)], ids=str)
def test_window_matches_filtered_cells(tiled, rows):
    columns = range(-1, 4)
    assert_rows(
        tiled.window(rows, columns).cells,
        [cell for cell in CELLS if cell[0] in rows and cell[1] in columns],
    )


def test_rejects_non_power_of_two_tile_size_and_non_contiguous_window(tiled):
    with pytest.raises(ValueError, match="power of two"):
        TiledMatrix.of(tiled.untiled(), 12)
    with pytest.raises(ValueError, match="consecutive"):
        tiled.window(range(0, 9, 2), range(9))


def test_corner_returns_latest_ratings_for_densest_rows_and_columns(
    spark, awkward, tmp_path
):
    cells = collect_tuples(get_latest_ratings(awkward.ratings))

    def get_most_frequent_ids(axis, limit):
        rating_counts = Counter(cell[axis] for cell in cells)
        return sorted(rating_counts, key=lambda key: (-rating_counts[key], key))[:limit]

    TiledRatings.publish(awkward.ratings, str(tmp_path / "matrix"), side=4)
    tiled_ratings = TiledRatings(spark, str(tmp_path / "matrix"))
    top_users = get_most_frequent_ids(0, 13)
    top_movies = get_most_frequent_ids(1, 6)
    assert_rows(
        tiled_ratings.corner(13, 6),
        [cell for cell in cells if cell[0] in top_users and cell[1] in top_movies],
    )
    assert_rows(tiled_ratings.corner(len(cells), len(cells)), cells)
