import math

import pytest
from pyspark.sql import functions as F

from ratewright.functions import features, statistics
from ratewright.operators.grids import (
    cross_join_literals,
    inclusive_grid,
    create_literal_table,
)
from tests.support import assert_rows, collect_tuples


def test_release_year_is_parsed_by_position(frame):
    cases = [
        ("Tide (1995)", 1995),
        ("Été, L' (Summer) (2001)", 2001),
        ("Reel (2003🎬", 2003),
        ("2012", 201),
        ("Tide ( 99 )", 99),
        ("Tide (1995) ", None),
        ("Tide (-199)", None),
        ("Tide (١٩٩٥)", None),
        ("Tide (199 )", None),
        ("7", None),
        ("", None),
        (None, None),
    ]
    assert_rows(
        frame(cases, "title string").select("title", features.release_year("title")),
        cases,
    )


def test_rating_year_uses_utc_regardless_of_session_timezone(frame):
    cases = [
        (946_684_799, 1999),
        (946_684_800, 2000),
        (0, 1970),
        (9_999_999_999, 2286),
        (None, None),
    ]
    assert_rows(
        frame(cases, "ts bigint").select("ts", features.utc_year(F.col("ts"))), cases
    )


def test_tags_are_normalised_but_tag_count_uses_raw_string(frame):
    cases = [
        (" Farce |FARCE||Chase", ["farce", "chase"], 4),
        ("ÉPOQUE", ["Époque"], 1),
        ("", [], 1),
        (None, None, None),
    ]
    genres = frame(cases, "genres string")
    assert_rows(
        genres.select(
            "genres", features.genre_tags("genres"), features.tag_count("genres")
        ),
        cases,
    )


def test_recency_key_preserves_order_and_round_trips(frame):
    ascending = [
        (0.0, None),
        (5.0, None),
        (0.0, 0),
        (0.5, 0),
        (5.0, 1),
        (0.0, 2),
        (4.5, 9_999_999_999),
    ]
    encoded = frame(ascending[::-1], "rating double, ts bigint").select(
        features.recency_key(F.col("ts"), F.col("rating")).alias("key")
    )
    assert (
        collect_tuples(
            encoded.orderBy("key").select(*features.decode_recency_key(F.col("key")))
        )
        == ascending
    )


def test_computes_mean_and_standard_error_from_moments(frame):
    df = frame(
        [(1, 3.0), (1, 5.0), (2, 4.0), (3, None), *[(4, 3.5)] * 3],
        "key int, rating double",
    )
    moments = df.groupBy("key").agg(*statistics.moments())
    assert_rows(
        moments.select("key", statistics.mean(), statistics.standard_error()),
        [(1, 4.0, 1.0), (2, 4.0, None), (3, None, None), (4, 3.5, 0.0)],
    )


def test_strict_rmse_is_null_when_any_prediction_is_null(frame):
    df = frame(
        [(1, 3.0, 2.0), (1, 4.0, 4.0), (2, 3.0, 2.0), (2, 4.0, None)],
        "key int, y double, p double",
    )
    metrics = [
        metric(F.col("y"), F.col("p"))
        for metric in (statistics.rmse, statistics.strict_rmse)
    ]
    assert_rows(
        df.groupBy("key").agg(*metrics),
        [(1, math.sqrt(0.5), math.sqrt(0.5)), (2, 1.0, None)],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], False),
        ([("", 1.0)], False),
        ([(None, 1.0)], True),
        ([("a", math.nan)], True),
    ],
)
def test_any_missing(frame, rows, expected):
    df = frame(rows, "text string, number double")
    assert df.agg(statistics.any_missing(df)).first()[0] is expected


def test_grid_steps_are_exact_decimals():
    assert inclusive_grid(2, 8, 0.1) == [tenths / 10 for tenths in range(20, 81)]


def test_cross_join_literals_returns_cartesian_product(spark):
    entries = [("it's", math.inf), (None, 0.1)]
    labels = create_literal_table(spark, entries, "label string, lam double")
    assert_rows(
        cross_join_literals(labels, [(1,), (2,)], "step int"),
        [(*entry, step) for entry in entries for step in (1, 2)],
    )
