import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ratewright.operators.joins import lookup_join
from ratewright.operators.ranking import (
    top_k_per_group,
    with_row_number,
    with_exclusive_cumsum,
)
from ratewright.runtime.session import session_settings
from tests.support import assert_rows, get_final_plan, collect_tuples


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate cluster-scale data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 10 < 6 THEN 7 WHEN id % 10 < 8 THEN NULL ELSE id % 97 END AS key"
    return spark.range(6_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, skewed, how, match_nulls):
    lookup = frame(
        [(7, "hot"), (None, "null"), (8, "cold"), (1_000, "unused")],
        "key int, label string",
    )
    condition = (
        skewed.key.eqNullSafe(lookup.key) if match_nulls else skewed.key == lookup.key
    )
    expected = skewed.join(lookup, condition, how).drop(lookup.key)
    assert_rows(
        lookup_join(
            skewed, lookup, "key", how, match_nulls=match_nulls, hot_key_rows=200
        ),
        collect_tuples(expected),
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_large_lookup_is_prefiltered_by_broadcast_semi_join(spark, frame, match_nulls):
    lookup = spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id * 2 AS label")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined = lookup_join(
            frame([(5,), (5,), (None,), (-1,)], "key bigint"),
            lookup,
            "key",
            match_nulls=match_nulls,
        )
        assert_rows(
            joined, [(5, 10), (5, 10), (None, 0 if match_nulls else None), (-1, None)]
        )
        assert re.search("BroadcastHashJoin.*LeftSemi", get_final_plan(joined))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_is_distributed_across_partitions(frame, skewed):
    joined = lookup_join(
        skewed, frame([(7, "hot")], "key bigint, label string"), "key", hot_key_rows=200
    )
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("label").alias("n")
    )
    assert max(row.n for row in partition_counts.collect()) < 3_600 / 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_cumulative_sums_carry_across_range_partitions(skewed):
    expected = []
    for key in {key for _, key in collect_tuples(skewed)}:
        ids = [
            i
            for i in range(6_000)
            if (7 if i % 10 < 6 else None if i % 10 < 8 else i % 97) == key
        ]
        expected += [
            (i, key, total - i) for i, total in zip(ids, accumulate(ids), strict=True)
        ]
    assert_rows(
        with_exclusive_cumsum(skewed, ["id"], {"before": F.col("id")}, by=["key"]),
        expected,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_global_row_numbering_avoids_single_partition(spark):
    numbered = with_row_number(spark.range(1_000), [F.desc("id")])
    assert_rows(numbered, [(i, 1_000 - i) for i in range(1_000)])
    assert (
        numbered.select(F.spark_partition_id(), "place")
        .distinct()
        .drop("place")
        .distinct()
        .count()
        > 1
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert_rows(top_k.where("key = 7"), [(5_995, 7, 1), (5_994, 7, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_k)
