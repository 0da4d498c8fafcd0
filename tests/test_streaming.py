"""Tests that streaming jobs match batch results regardless of file boundaries and recover from crashes."""

import random
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from ratewright.models.additive import fit_additive
from ratewright.queries import live, loading
from ratewright.queries.catalogue import QUERIES
from ratewright.runtime.session import session_settings
from ratewright.sources.dataset import (
    FEED_SCHEMA,
    RATINGS_SCHEMA,
    REQUESTS_SCHEMA,
    Dataset,
)
from ratewright.sources.table import Table
from ratewright.streaming.feed import (
    CurrentRatingsJob,
    DailyGenreProfileJob,
    FeedEnrichmentJob,
    MovieEffectsJob,
)
from ratewright.streaming.ingestion import LineIngestionJob
from ratewright.streaming.lanes import SaltGrid
from ratewright.streaming.replay import build_feed_arrivals
from ratewright.streaming.scoring import (
    UserEffectsJob,
    ModelMonitorJob,
    RequestOutcomesJob,
)
from tests import made_up
from tests.made_up import SECONDS_PER_DAY, to_utc_datetime
from tests.support import (
    assert_matches_sql,
    assert_rows,
    plans_run,
    collect_tuples,
    stopped_at_commit,
)


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def collect_shuffled_rows(df):
    rows = collect_tuples(df)
    return random.Random(8).sample(rows, len(rows))


def run_with_crash(make_job, write_batch, crash_table, version=2, committed=False):
    """Write three input batches, running a new job instance after each. The second run crashes mid-batch."""
    write_batch(0)
    make_job().catch_up()
    write_batch(1)
    with stopped_at_commit(crash_table, version, committed):
        make_job().catch_up()
    write_batch(2)
    make_job().catch_up()
    return make_job().result()


def make_inbox_writer(inbox, batches, schema=FEED_SCHEMA):
    return lambda index: made_up.write_rows(
        inbox / f"{index}.parquet", batches[index], schema
    )


@pytest.fixture
def folders(tmp_path):
    return tmp_path / "inbox", tmp_path / "output"


@pytest.mark.parametrize(
    ("job", "needs_movies", "stop_at", "sql"),
    [
        (FeedEnrichmentJob, True, "enriched_ratings", live.STREAM_ENRICH_FEED_SQL),
        (CurrentRatingsJob, False, "current_ratings", live.STREAM_CURRENT_RATINGS_SQL),
        (MovieEffectsJob, False, "movie_totals", live.STREAM_MOVIE_EFFECTS_SQL),
        (
            DailyGenreProfileJob,
            True,
            "daily_genres",
            live.STREAM_DAILY_GENRE_PROFILE_SQL,
        ),
    ],
    ids=["enrich", "current", "effects", "daily"],
)
def test_feed_jobs_tolerate_reordering_late_duplicates_and_crashes(
    spark, awkward, folders, job, needs_movies, stop_at, sql
):
    job_args = [awkward.movies] if needs_movies else []
    write_batch = make_inbox_writer(
        folders[0], split_into_thirds(collect_shuffled_rows(awkward.feed))
    )
    assert_matches_sql(
        run_with_crash(lambda: job(spark, *folders, *job_args), write_batch, stop_at),
        sql,
        awkward.folder,
    )


def test_model_monitor_counts_arbitrarily_late_events(
    spark, awkward, folders, tmp_path
):
    model_path = str(tmp_path / "model")
    fit_additive(awkward.ratings, awkward.movies).save(model_path)
    write_batch = make_inbox_writer(
        folders[0], split_into_thirds(collect_shuffled_rows(awkward.feed))
    )
    windows_df = run_with_crash(
        lambda: ModelMonitorJob(spark, *folders, model_path, awkward.movies),
        write_batch,
        "windows",
    )
    assert_matches_sql(windows_df, live.STREAM_MODEL_MONITOR_SQL, awkward.folder)


@pytest.mark.parametrize("committed", [False, True], ids=["predictions", "checkpoint"])
def test_user_state_recovers_from_crash_at_sink_or_checkpoint_commit(
    spark, awkward, folders, committed
):
    make_job = partial(UserEffectsJob, spark, *folders, fit_additive(awkward.ratings))
    batches = split_into_thirds(
        collect_tuples(awkward.feed.orderBy("received_at", "event_id"))
    )
    batches[2] += batches[0][:50]
    predictions_df = run_with_crash(
        make_job,
        make_inbox_writer(folders[0], batches),
        "predictions",
        committed=committed,
    )
    assert_matches_sql(predictions_df, live.STREAM_USER_EFFECTS_SQL, awkward.folder)


def test_user_state_is_initialized_once_and_read_only_for_users_in_batch(
    spark, folders
):
    first_user, n_users = 2**62, 50_000
    history_df = spark.range(n_users).selectExpr(
        f"id + {first_user} AS user_id", "10L AS movie_id", "3D AS rating"
    )
    job = UserEffectsJob(spark, *folders, fit_additive(history_df))
    write_batch = make_inbox_writer(
        folders[0],
        [[(n, first_user + 1, 10, 4.0, 0, to_utc_datetime(n))] for n in range(2)],
    )
    write_batch(0)
    with stopped_at_commit("predictions"):
        job.catch_up()
    job.catch_up()
    write_batch(1)
    with plans_run(spark) as plans:
        query = job.start(availableNow=True)
        query.awaitTermination()

    (progress,) = query.recentProgress
    assert progress.numInputRows == 1
    assert [state.numRowsUpdated for state in progress.stateOperators] == [1, 1]
    assert (
        sum(
            state.customMetrics["rocksdbTotalBytesRead"]
            for state in progress.stateOperators
        )
        < n_users
    )
    assert not re.search(
        r"ReadSchema: struct<user_id:bigint,n:bigint|starting_totals", "".join(plans)
    )
    assert_rows(
        job.result(),
        [(0, first_user + 1, 1, 0.0, 3.0), (1, first_user + 1, 2, 1 / 7, 3 + 1 / 7)],
    )


def test_user_effects_are_exact_for_hot_keys_without_broadcast_joins(
    spark, frame, folders
):
    history_df = frame(
        [(n, 10 if n % 3 else n, 3.0, 0) for n in range(90)], RATINGS_SCHEMA
    )
    events = [
        (
            n,
            7 if n % 2 else 100 + n,
            10 if n % 3 else n,
            4.0,
            0,
            to_utc_datetime(n // 5),
        )
        for n in range(3_000)
    ]
    job = UserEffectsJob(spark, *folders, fit_additive(history_df))
    write_batch = make_inbox_writer(folders[0], split_into_thirds(events))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with session_settings(spark, settings), plans_run(spark) as plans:
        for index in range(3):
            write_batch(index)
            job.catch_up()
    assert re.search(r"hashpartitioning\(movie_id#\w+, _salt", "".join(plans))
    expected_effects = [
        (n, user, *((1 + n // 2, n // 2 / (6 + n // 2)) if user == 7 else (0, 0.0)))
        for n, user, *_ in events
    ]
    assert_rows(job.result(), [(*row, 3 + row[-1]) for row in expected_effects])


def test_requests_join_events_regardless_of_arrival_order(
    spark, awkward, folders, tmp_path
):
    write_events = make_inbox_writer(
        folders[0], split_into_thirds(collect_shuffled_rows(awkward.feed))
    )
    write_requests = make_inbox_writer(
        tmp_path / "requests",
        split_into_thirds(collect_shuffled_rows(awkward.requests)),
        REQUESTS_SCHEMA,
    )
    outcomes_df = run_with_crash(
        lambda: RequestOutcomesJob(spark, *folders, tmp_path / "requests"),
        lambda index: (write_events(index), write_requests(index)),
        "outcomes",
    )
    assert_matches_sql(outcomes_df, live.STREAM_REQUEST_OUTCOMES_SQL, awkward.folder)


def test_salted_join_matches_hot_key_rows_exactly_once(spark, folders, tmp_path):
    def get_user_id(index):
        return (1, 1, 2, index)[index % 4]

    requests = [
        (n, get_user_id(n) if n % 50 else None, 10, n * 997 % (4 * SECONDS_PER_DAY))
        for n in range(400)
    ]
    events = [
        (
            n,
            get_user_id(n) if n % 4 != 2 else 3,
            10,
            n % 11 / 2,
            n * 4001 % (5 * SECONDS_PER_DAY),
            to_utc_datetime(n),
        )
        for n in range(200)
    ]
    events += [(200, 2, 10, 4.0, SECONDS_PER_DAY, to_utc_datetime(200)), *events[:9]]
    (tmp_path / "data").mkdir()
    dataset = Dataset(
        spark,
        made_up.write_dataset(
            tmp_path / "data", score_requests=requests, rating_feed=events
        ),
    )
    make_job = partial(RequestOutcomesJob, spark, *folders, tmp_path / "requests")
    make_job().spread_busy_pairs(dataset.requests, dataset.feed, rows_per_lane=30)
    salt_grids_df = (
        Table(spark, folders[1] / "lanes").read().select("user_id", "_lanes.*")
    )
    assert_rows(salt_grids_df, [(1, 7, 4), (2, 4, 1), (3, 1, 2)])

    write_events = make_inbox_writer(
        folders[0], split_into_thirds(collect_shuffled_rows(dataset.feed))
    )
    write_requests = make_inbox_writer(
        tmp_path / "requests",
        split_into_thirds(collect_shuffled_rows(dataset.requests)),
        REQUESTS_SCHEMA,
    )
    outcomes_df = run_with_crash(
        make_job, lambda index: (write_events(index), write_requests(index)), "outcomes"
    )
    assert_matches_sql(outcomes_df, live.STREAM_REQUEST_OUTCOMES_SQL, dataset.folder)
    with pytest.raises(FileExistsError, match="already has state"):
        make_job().spread_busy_pairs(dataset.requests, dataset.feed)


def test_salted_join_spreads_hot_key_across_partitions(spark, tmp_path):
    left_df = spark.range(30_000).selectExpr(
        "id AS left_id", "if(id % 3 = 0, 0, id) AS key"
    )
    right_df = spark.range(30_000).selectExpr("id AS right_id", "id AS key")
    salt_grid = SaltGrid(spark, tmp_path / "lanes", ["key"])
    salt_grid.plan(left_df, right_df, rows_per_lane=100)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salt_grid.join(left_df, right_df, ("left_id", "right_id"))
        partition_sizes = dict(
            collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        )
    assert joined_df.columns == ["key", "left_id", "right_id"]
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 1.5 * 30_000 / len(partition_sizes)


def test_lines_are_ingested_exactly_once_regardless_of_file_boundaries(
    spark, awkward, folders
):
    parts = split_into_thirds(collect_tuples(awkward.rating_lines.orderBy("batch_no")))

    def write_lines(index):
        for batch_no in {batch_no for batch_no, _ in parts[index]}:
            partition_dir = folders[0] / f"batch_no={batch_no}"
            partition_dir.mkdir(parents=True, exist_ok=True)
            text = "".join(
                f"{line}\n"
                for line_batch_no, line in parts[index]
                if line_batch_no == batch_no
            )
            (partition_dir / f"{index}.txt").write_text(text, encoding="utf-8")

    ledger_df = run_with_crash(
        lambda: LineIngestionJob(spark, *folders), write_lines, "rating_quarantine"
    )
    assert_matches_sql(ledger_df, live.STREAM_INGEST_LINES_SQL, awkward.folder)
    ratings_df, quarantine_df = (
        Table(spark, folders[1] / name).read()
        for name in ("ratings", "rating_quarantine")
    )
    accepted_sql = f"SELECT * EXCLUDE (accepted) FROM ({loading.INGEST_RATINGS_SQL}) WHERE accepted"
    assert_matches_sql(ratings_df, accepted_sql, awkward.folder)
    assert ratings_df.count() + quarantine_df.count() == awkward.rating_lines.count()


def test_results_are_readable_while_query_is_running(spark, folders):
    write_batch = make_inbox_writer(
        folders[0],
        [
            [(1, 1, 10, 5.0, 0, to_utc_datetime(0))],
            [(2, 1, 20, 2.0, None, to_utc_datetime(1))],
        ],
    )
    job = MovieEffectsJob(spark, *folders)
    query = job.start()
    try:
        for index, expected in enumerate(
            [[(10, 1, 5.0, 0.0)], [(10, 1, 5.0, 0.25), (20, 1, 2.0, -0.25)]]
        ):
            write_batch(index)
            query.processAllAvailable()
            assert_rows(job.result(), expected)
    finally:
        query.stop()


def count_micro_batches(output_dir):
    return len(list((output_dir / "_checkpoint" / "commits").glob("[0-9]*")))


def test_daily_profile_accounts_for_every_event_across_micro_batches_and_crash(
    spark, small, folders
):
    arrivals = build_feed_arrivals(small.feed, str(folders[0]))
    profile_df = run_with_crash(
        lambda: DailyGenreProfileJob(
            spark, *folders, small.movies, maxFilesPerTrigger=1
        ),
        lambda index: arrivals[index].land(),
        "daily_genres",
        version=5,
    )
    assert_matches_sql(profile_df, live.STREAM_DAILY_GENRE_PROFILE_SQL, small.folder)
    n_aggregated = sum(n for (n,) in collect_tuples(profile_df.select("n")))
    quarantine_df = Table(spark, folders[1] / "set_aside").read()
    assert n_aggregated + quarantine_df.count() == small.feed.distinct().count()
    assert count_micro_batches(folders[1]) == 9


def test_user_effects_job_scores_every_event_across_micro_batches_and_crash(
    spark, small, folders
):
    arrivals = build_feed_arrivals(small.feed, str(folders[0]))
    model = fit_additive(small.ratings)
    predictions_df = run_with_crash(
        lambda: UserEffectsJob(spark, *folders, model, maxFilesPerTrigger=1),
        lambda index: arrivals[index].land(),
        "predictions",
        version=5,
        committed=True,
    )
    assert_matches_sql(predictions_df, live.STREAM_USER_EFFECTS_SQL, small.folder)
    assert count_micro_batches(folders[1]) == 9


@pytest.mark.parametrize("name", ["stream_daily_genre_profile", "stream_user_effects"])
def test_replay_limits_micro_batch_size_in_bytes(
    spark, small, tmp_path, monkeypatch, name
):
    bytes_per_partition = 6_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "ratewright.streaming.replay.BATCH_BYTES_PER_STATE_PARTITION",
        bytes_per_partition,
    )
    assert_matches_sql(
        QUERIES[name].run(spark, small.folder, str(tmp_path)),
        QUERIES[name].sql,
        small.folder,
    )
    assert count_micro_batches(tmp_path) > 3


def test_user_effects_job_fails_on_out_of_order_event(spark, lonely, folders):
    first, second, other_user = (
        (n, user, 10, 4.0, 0, to_utc_datetime(n * SECONDS_PER_DAY))
        for n, user in ((1, 1), (9, 1), (2, 2))
    )
    write_batch = make_inbox_writer(
        folders[0], [[second], [second, other_user], [first]]
    )
    job = UserEffectsJob(spark, *folders, fit_additive(lonely.ratings))
    for index in range(2):
        write_batch(index)
        job.catch_up()
    write_batch(2)
    with pytest.raises(Exception, match="Event 1 of user 1 arrived out of order"):
        job.catch_up()
    assert_rows(job.result().select("event_id"), [(9,), (2,)])


def test_replay_rejects_reused_output_dir(spark, lonely, tmp_path):
    live.stream_ingest_lines(spark, lonely.folder, str(tmp_path))
    with pytest.raises(FileExistsError):
        live.stream_ingest_lines(spark, lonely.folder, str(tmp_path))


def test_late_and_incomplete_events_are_quarantined_with_reason(spark, lonely, folders):
    events = [
        (1, 1, 10, 4.0, 0, to_utc_datetime(SECONDS_PER_DAY)),
        (2, 1, 10, 4.0, 0, to_utc_datetime(SECONDS_PER_DAY + 0.001)),
        (3, 1, 10, None, 0, to_utc_datetime(0)),
        (4, 1, 10, 4.0, None, to_utc_datetime(0)),
    ]
    make_inbox_writer(folders[0], [events * 2])(0)
    DailyGenreProfileJob(spark, *folders, lonely.movies).catch_up()
    quarantine_df = Table(spark, folders[1] / "set_aside").read()
    assert_rows(
        quarantine_df.select("event_id", "reason"),
        [(2, "late"), (3, "no_rating"), (4, "no_time")],
    )
