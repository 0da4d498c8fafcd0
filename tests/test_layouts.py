"""Test bucketed and clustered tables, and data quality checks on write."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ratewright.plans.profiling import summarize_table
from ratewright.sources.checked import (
    QualityChecks,
    QualityCheckError,
    WriteReport,
    publish_checked,
)
from ratewright.sources.clustered import ClusteredTable
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.table import Table
from tests.support import assert_rows, plans_run, collect_tuples, get_scan_metric

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
CLUSTER_KEYS = ["user_id", "movie_id"]


def get_file_row_counts(folder):
    return [pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")]


@pytest.fixture(scope="module")
def clustered(spark, data_root, tmp_path_factory):
    table = ClusteredTable(spark, tmp_path_factory.mktemp("clustered"))
    table.replace(
        spark.read.parquet(str(data_root / "sf0.1" / "ratings.parquet")),
        CLUSTER_KEYS,
        rows_per_file=50_000,
    )
    return table


@pytest.mark.parametrize("key", CLUSTER_KEYS)
def test_point_lookups_skip_most_rows_and_files(clustered, key):
    ids = [
        row[0]
        for row in collect_tuples(
            clustered.read().groupBy(key).count().where("count < 30")
        )
    ]
    lookup_ids = random.Random(1).sample(sorted(ids), 5)
    assert_rows(
        clustered.rows_with(key, [*lookup_ids, None]),
        collect_tuples(clustered.read().where(F.abs(key).isin(lookup_ids))),
    )
    assert (
        get_scan_metric(clustered.rows_with(key, lookup_ids), "numOutputRows")
        < clustered.report.n_rows / 8
    )
    n_files = len(clustered.read().inputFiles())
    assert (
        get_scan_metric(clustered.rows_with(key, lookup_ids[:1]), "numFiles")
        < n_files / 2
    )


def test_bloom_filters_skip_data_for_missing_ids_within_stored_range(clustered):
    users = {
        row[0] for row in collect_tuples(clustered.read().select("user_id").distinct())
    }
    missing_ids = random.Random(2).sample(
        sorted({user + 1 for user in users} - users), 12
    )
    assert clustered.rows_with("user_id", missing_ids).isEmpty()
    assert (
        get_scan_metric(clustered.rows_with("user_id", missing_ids), "numOutputRows")
        < clustered.report.n_rows / 50
    )


def test_bulk_lookup_accepts_dataframe_of_ids(spark, clustered):
    lookup_ids = clustered.read().where("movie_id % 7 = 0").select("movie_id")
    assert clustered.rows_with("movie_id", lookup_ids).count() == lookup_ids.count()
    assert clustered.rows_with("movie_id", []).isEmpty()
    with pytest.raises(ValueError, match="clustered by"):
        clustered.rows_with("ts", [1])


def test_clustering_preserves_edge_case_keys_and_splits_duplicates_across_files(
    spark, tmp_path
):
    df = spark.range(9_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 5, nullif(id % 97, 3) - 40) AS user_id",
        "if(id % 2 = 0, 2, shiftleft(1L, 61) + id) AS movie_id",
    )
    table = ClusteredTable(spark, tmp_path)
    assert_rows(
        table.replace(df, CLUSTER_KEYS, rows_per_file=1_000), collect_tuples(df)
    )
    assert max(get_file_row_counts(tmp_path)) < 2_000
    for key, lookup_ids in {
        "user_id": range(-40, 57, 3),
        "movie_id": [2, 2**61 + 1, 2**61 + 8_999],
    }.items():
        assert_rows(
            table.rows_with(key, lookup_ids),
            collect_tuples(df.where(F.col(key).isin(*lookup_ids))),
        )


@pytest.mark.parametrize("dataset", ["awkward", "lonely", "empty"])
def test_write_report_matches_table_summary_without_second_scan(
    spark, request, dataset, tmp_path
):
    ratings = request.getfixturevalue(dataset).ratings
    table = Table(spark, tmp_path)
    with plans_run(spark) as plans:
        publish_checked(table, ratings)
        report = WriteReport.of(table)
    assert len(plans) == 1
    summary = summarize_table(ratings).first()
    assert (report.n_rows, report.any_missing) == (summary.n_rows, summary.any_missing)
    assert report.missing == {
        name: ratings.where(F.isnull(name)).count() for name in RATING_COLUMNS
    }


@pytest.mark.parametrize(
    "fault", ["2 rows were written instead of 3", "1 rows are negative"]
)
def test_failed_quality_check_keeps_previous_table_version(
    spark, frame, tmp_path, fault
):
    table = Table(spark, tmp_path)
    publish_checked(
        table,
        frame([(1.0,)], "x double"),
        QualityChecks(1, forbidden={"negative": F.col("x") < 0}),
    )
    checks = (
        QualityChecks(3)
        if "instead" in fault
        else QualityChecks(forbidden={"negative": F.col("x") < 0})
    )
    with pytest.raises(QualityCheckError, match=fault) as exc_info:
        publish_checked(table, frame([(-1.0,), (math.nan,)], "x double"), checks)
    assert exc_info.value.report.missing == {"x": 1}
    assert_rows(table.read(), [(1.0,)])
    assert WriteReport.of(table) == WriteReport(1, {"x": 0}, {"negative": 0})
