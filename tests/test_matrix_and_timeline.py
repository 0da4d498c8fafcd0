"""Tests for sparse matrix transposition and point-in-time cumulative sums."""

import random

import pytest
from pyspark.sql import functions as F

from ratewright.operators.matrix import SparseMatrix
from ratewright.operators.timeline import CumulativeSumSpec, with_point_in_time_sums
from ratewright.plans.history import publish_past_features
from ratewright.plans.reshaping import to_movie_chunks, to_sparse_rows
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import session_settings
from tests import brute_force
from tests.support import assert_rows, get_final_plan, collect_tuples

FIXED_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(("length", "cells_per_task"), [(1, 10**6), (7, 60), (256, 60)])
def test_matrix_chunks_match_sorted_row_slices(spark, frame, length, cells_per_task):
    rng = random.Random(length)
    row_sizes = {-1: 1, 0: 7, 5: 8, 2**62: 256, 9: 1_025}
    cells = [
        (row, column, rng.random())
        for row in row_sizes
        for column in rng.sample(range(-9, 2**40), row_sizes[row])
    ]
    expected = [
        (
            row,
            start // length + 1,
            [cell[1] for cell in chunk],
            [cell[2] for cell in chunk],
            len(chunk),
        )
        for row, row_cells in brute_force.group_by(
            sorted(cells), lambda cell: cell[0]
        ).items()
        for start in range(0, len(row_cells), length)
        for chunk in [row_cells[start : start + length]]
    ]
    matrix = SparseMatrix.from_cells(
        frame(cells, "a bigint, b bigint, v double"), "b", "a", "v"
    )
    with session_settings(spark, FIXED_PARTITION_SETTINGS):
        assert_rows(matrix.transposed().pieces(length, cells_per_task), expected)


def test_double_transpose_restores_user_rows(awkward):
    movie_chunks_df = materialize(to_movie_chunks(awkward.ratings, length=5))
    assert movie_chunks_df.where("movie_id = 2").count() > 15
    round_trip_df = (
        SparseMatrix.from_lists(movie_chunks_df, "movie_id", "user_ids", "cell_ratings")
        .transposed()
        .pieces(1_000)
    )
    assert_rows(
        round_trip_df.drop("piece_no"), collect_tuples(to_sparse_rows(awkward.ratings))
    )
    assert get_final_plan(round_trip_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_point_in_time_sums_match_brute_force(spark, frame, broadcast_limit):
    rng = random.Random(5)
    times = [7] * 60 + [*range(-20, 80), *range(2**60, 2**60 + 30)]
    keys = [None] * 40 + [1] * 40 + [*range(2, 300)]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.choice([None, 1, 2, 5]))
        for _ in range(900)
    ]
    expected = [
        (
            key,
            time,
            value,
            sum(t < time for _, t, _ in rows),
            sum(v or 0 for k, t, v in rows if t < time and k == key),
        )
        for key, time, value in rows
    ]
    specs = CumulativeSumSpec({"n": F.lit(1)}), CumulativeSumSpec(
        {"total": F.col("value")}, ["key"]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows(
            with_point_in_time_sums(
                frame(rows, "key int, time bigint, value int"), "time", *specs
            ),
            expected,
        )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_skewed_keys_and_timestamps_are_spread_across_partitions(spark, by):
    df = spark.range(60_000, numPartitions=40)
    df = df.selectExpr("if(id % 3 < 2, 0, id) AS key", "if(id % 3 = 0, 9, id) AS t")
    with session_settings(spark, FIXED_PARTITION_SETTINGS):
        sums_df = with_point_in_time_sums(
            df, "t", CumulativeSumSpec({"n": F.lit(1)}, by)
        )
        rows = collect_tuples(sums_df.select("n", F.spark_partition_id().alias("task")))
    assert (
        max(map(len, brute_force.group_by(rows, lambda row: row[1]).values()))
        < 60_000 / 8
    )


def test_features_do_not_leak_future_ratings(awkward, tmp_path):
    is_early = F.col("ts") <= 1_600_000_000
    early_df = publish_past_features(awkward.ratings.where(is_early), str(tmp_path))
    assert_rows(
        publish_past_features(awkward.ratings, str(tmp_path)).where(is_early),
        collect_tuples(early_df),
        tolerance=0,
    )
