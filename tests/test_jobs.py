"""Test batch job outputs and recovery after an interrupted run."""

from fractions import Fraction

import pytest

from ratewright import cli
from ratewright.models.additive import AdditiveModel
from ratewright.plans import deliveries, retraining
from ratewright.plans.analysis import run_analysis
from ratewright.plans.experiments import run_experiments
from ratewright.plans.settings import RunSettings
from ratewright.queries import loading, modelling, splitting, sql_fragments
from ratewright.queries.catalogue import QUERIES
from ratewright.sources.dataset import FEED_SCHEMA, RATINGS_SCHEMA
from ratewright.sources.lines import write_lines
from ratewright.sources.table import Table
from tests import brute_force, made_up
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    collect_tuples,
    stopped_at_commit,
)


@pytest.fixture(scope="module")
def delivery(awkward, tmp_path_factory):
    """Write the raw rating and movie files and return their directories."""
    folder = tmp_path_factory.mktemp("delivery")
    return write_lines(awkward.rating_lines, f"{folder}/ratings"), write_lines(
        awkward.movie_lines, f"{folder}/movies"
    )


@pytest.fixture(scope="module")
def resumed_analysis(spark, delivery, tmp_path_factory):
    """Return the output directory of an analysis interrupted at two stages, then resumed to completion."""
    output = tmp_path_factory.mktemp("analysis")
    for table in ("folds", "leaderboard"):
        with stopped_at_commit(table):
            run_analysis(spark, *delivery, str(output))
    run_analysis(spark, "no longer needed", "no longer needed", str(output))
    return output


def test_resumed_analysis_matches_uninterrupted_run(spark, awkward, resumed_analysis):
    leaderboard, curves, checks = (
        Table(spark, resumed_analysis / name).read()
        for name in ("leaderboard", "error_curves", "missing_values")
    )
    assert_matches_sql(leaderboard, loading.FULL_ANALYSIS_RUN_SQL, awkward.folder)
    assert_rows(curves.groupBy("step").count(), [(7, 11), (8, 61), (9, 61)])
    assert_rows(checks.drop("n"), [("working", True), ("validation", True)])


def test_resume_skips_completed_stages(resumed_analysis):
    for table in (
        "ratings",
        "movie_quarantine",
        "folds",
        "missing_values",
        "report/genre_intervals",
    ):
        assert len(list((resumed_analysis / table / "_commits").glob("*.json"))) == 1


def test_report_excludes_validation_set(spark, resumed_analysis, tmp_path):
    working = (
        Table(spark, resumed_analysis / "folds").read().where("fold != 'validation'")
    )
    movies = Table(spark, resumed_analysis / "movies").read()
    folder = made_up.write_dataset(
        tmp_path, ratings=collect_tuples(working), movies=collect_tuples(movies)
    )
    report_tables = {
        table.name for table in (resumed_analysis / "report").iterdir()
    } - {"group_profiles"}
    assert len(report_tables) == 11
    for name in report_tables:
        published = Table(spark, resumed_analysis / "report" / name).read()
        query = QUERIES[name]
        if query.sql:
            assert_matches_sql(published, query.sql, folder)
        else:
            assert_rows(published, collect_tuples(query.run(spark, folder)))


def test_resume_rejects_changed_settings(spark, resumed_analysis):
    with pytest.raises(ValueError, match="another seed and full_grid"):
        run_analysis(
            spark,
            "done",
            "done",
            str(resumed_analysis),
            RunSettings(seed=2, full_grid=[1, 2]),
        )


def test_cli_passes_seed_share_and_grids_to_analysis(
    spark, awkward, delivery, tmp_path
):
    arguments = [
        "analyse",
        "--ratings",
        delivery[0],
        "--movies",
        delivery[1],
        "--output",
        str(tmp_path),
        "--show",
        "0",
    ]
    arguments += [
        "--seed",
        "7",
        "--share",
        "0.25",
        "--grid",
        "1:2:0.5",
        "--movie-grid",
        "3,0",
    ]
    cli.run_command(spark, cli.parse_arguments(arguments))
    folds_sql = f"WITH {sql_fragments.split(sql_fragments.DELIVERED_RATINGS, seed=7, percent=25)} FROM folds"
    assert_matches_sql(
        Table(spark, tmp_path / "folds").read(), folds_sql, awkward.folder
    )
    expected_grid = [
        (7, 0.0),
        (7, 3.0),
        *[(step, lam) for step in (8, 9) for lam in (1.0, 1.5, 2.0)],
    ]
    assert_rows(
        Table(spark, tmp_path / "error_curves").read().select("step", "lam"),
        expected_grid,
    )


def test_resumed_experiments_skip_completed_work_and_reject_changed_settings(
    small, empty, tmp_path
):
    configs = [
        RunSettings(full_grid=[1, 5]),
        RunSettings(seed=3, share=Fraction(1, 4), full_grid=[2]),
    ]
    with stopped_at_commit("experiment-2/result"):
        run_experiments(small.ratings, small.movies, str(tmp_path), configs)
    results = collect_dicts(
        run_experiments(empty.ratings, empty.movies, str(tmp_path), configs)
    )
    n_rated = small.ratings.dropna(subset="rating").count()
    assert [
        row["n_train"] + row["n_test"] + row["n_validation"] for row in results
    ] == [n_rated] * 2
    assert all(0.5 < row["validation_rmse"] < 1.2 for row in results)
    with pytest.raises(ValueError, match="another seed"):
        run_experiments(small.ratings, small.movies, str(tmp_path), configs[::-1])


def test_interrupted_promotion_keeps_previous_model_active(
    spark, frame, lonely, tmp_path
):
    (tmp_path / "ratings").mkdir()
    # The second line is deliberately corrupted for the test.
    (tmp_path / "ratings" / "new.dat").write_text("5::6::1::4\nunreadable\n")
    (tmp_path / "movies.dat").write_text("6::Tide (1995)::Chase\n")
    feed = frame([(1, 5, 6, 1.0, 9, made_up.to_utc_datetime(9))], FEED_SCHEMA)
    output = str(tmp_path / "out")
    arguments = (
        lonely.ratings,
        lonely.movies,
        feed,
        str(tmp_path / "ratings"),
        str(tmp_path / "movies.dat"),
        output,
    )
    with stopped_at_commit("decision", 2):
        retraining.retrain_and_promote(*arguments)
    model, catalogue = retraining.load_active_model(spark, output)
    assert (model.n, catalogue.count()) == (1, lonely.movies.count())

    decision = retraining.retrain_and_promote(*arguments)
    assert_rows(
        decision.select("model", "n_train", "in_use"),
        [("current", 1, False), ("candidate", 2, True)],
    )
    model, catalogue = retraining.load_active_model(spark, output)
    assert (model.n, catalogue.count()) == (2, lonely.movies.count() + 1)
    assert_rows(
        Table(spark, f"{output}/latest_ratings_quarantine").read(), [(0, "unreadable")]
    )


def test_prepare_holdout_records_missing_values_per_subset(spark, lonely, tmp_path):
    loading.prepare_holdout(spark, lonely.folder, str(tmp_path))
    assert_rows(
        Table(spark, tmp_path / "missing_values").read(),
        [("working", 1, False), ("validation", 0, False)],
    )
    assert len(list(tmp_path.glob("holdout/*/subset=working"))) == 1


def test_repair_coverage_preserves_total_history_and_event_count(
    spark, awkward, tmp_path
):
    events = splitting.repair_coverage(spark, awkward.folder, str(tmp_path))
    train, holdout = (
        Table(spark, tmp_path / name).read() for name in ("train", "holdout")
    )
    assert_rows(
        holdout.select("event_id"),
        collect_tuples(events.where("subset = 'holdout'").select("event_id")),
    )
    assert (
        train.count() + holdout.count()
        == awkward.ratings.dropna(subset="rating").count() + events.count()
    )


def test_final_model_is_saved_with_validation_error(spark, awkward, tmp_path):
    rows = collect_dicts(
        modelling.final_model_validation(spark, awkward.folder, str(tmp_path))
    )
    model = AdditiveModel.load(spark, tmp_path / "model")
    rmse = brute_force.rmse(row["rating"] - row["prediction"] for row in rows)
    assert model.n + len(rows) == awkward.ratings.dropna(subset="rating").count()
    metrics = Table(spark, tmp_path / "validation_error").read()
    assert_rows(metrics, [(model.lam, len(rows), rmse, 0.8649, rmse <= 0.8649)])


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            deliveries.merge_rating_delivery,
            "latest_ratings",
            loading.MERGE_RATING_DELIVERY_SQL,
        ),
        (
            deliveries.refresh_movie_effects,
            "movie_totals",
            loading.REFRESH_MOVIE_EFFECTS_SQL,
        ),
    ],
    ids=["merge", "refresh"],
)
def test_batches_and_history_apply_once_across_restarts(
    spark, frame, awkward, delivery, tmp_path, job, table, sql
):
    with stopped_at_commit(table, 3):
        job(awkward.ratings, delivery[0], str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(frame([], RATINGS_SCHEMA), delivery[0], str(tmp_path)),
            sql,
            awkward.folder,
        )
    rejects_sql = (
        f"SELECT batch_no FROM ({loading.INGEST_RATINGS_SQL}) WHERE NOT accepted"
    )
    assert_matches_sql(
        Table(spark, tmp_path / f"{table}_quarantine").read().drop("line"),
        rejects_sql,
        awkward.folder,
    )


@pytest.mark.parametrize(
    "job", [deliveries.merge_rating_delivery, deliveries.refresh_movie_effects]
)
def test_rejects_new_file_in_already_applied_batch(lonely, tmp_path, job):
    input_dir = tmp_path / "delivery"
    output = str(tmp_path / "out")
    (input_dir / "batch_no=1").mkdir(parents=True)
    (input_dir / "a.dat").write_text("5::6::3::4\n")
    initial_count = job(lonely.ratings, str(input_dir), output).count()
    (input_dir / "b.dat").write_text("7::8::3::4\n")
    with pytest.raises(ValueError, match=r"Batches \[0\] have changed"):
        job(lonely.ratings, str(input_dir), output)
    (input_dir / "batch_no=2").mkdir()
    (input_dir / "b.dat").rename(input_dir / "batch_no=2" / "b.dat")
    assert job(lonely.ratings, str(input_dir), output).count() == initial_count + 1


def test_redelivering_batch_in_different_files_is_idempotent(lonely, tmp_path):
    results = []
    for name, files in {
        "first": ["5::6::3::4\n7::6::1::4\n"],
        "again": ["7::6::1::4", "5::6::3::4"],
    }.items():
        (tmp_path / name).mkdir()
        for index, text in enumerate(files):
            (tmp_path / name / f"{index}.dat").write_text(text)
        results.append(
            deliveries.refresh_movie_effects(
                lonely.ratings, str(tmp_path / name), str(tmp_path / "out")
            )
        )
    assert_rows(results[1], collect_tuples(results[0]))


def test_catalogue_merge_is_atomic_and_idempotent(spark, awkward, delivery, tmp_path):
    with stopped_at_commit("catalogue", 2):
        deliveries.merge_movie_delivery(awkward.movies, delivery[1], str(tmp_path))
    assert_rows(
        Table(spark, tmp_path / "catalogue").read().drop("outcome"),
        collect_tuples(awkward.movies),
    )
    first, second = (
        deliveries.merge_movie_delivery(awkward.movies, delivery[1], str(tmp_path))
        for _ in range(2)
    )
    assert_matches_sql(first, loading.MERGE_MOVIE_DELIVERY_SQL, awkward.folder)
    assert_rows(second.drop("outcome"), collect_tuples(first.drop("outcome")))


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if not QUERIES[name].sql and "hit_rate" not in name],
)
def test_queries_return_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name].run(spark, empty.folder).collect() == []


def test_cli_lists_runs_and_exports(spark, lonely, resumed_analysis, tmp_path, capsys):
    cli.main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())

    export_args = [
        "query",
        "rating_histogram",
        "--data",
        lonely.folder,
        "--export",
        str(tmp_path / "csv"),
    ]
    cli.run_command(spark, cli.parse_arguments(export_args))
    assert (
        next(tmp_path.glob("csv/*.csv")).read_text()
        == "centre,n,row_share\n4.0,1,1.0\n"
    )

    analyse_args = [
        "analyse",
        "--ratings",
        "done",
        "--movies",
        "done",
        "--output",
        str(resumed_analysis),
    ]
    for arguments in (analyse_args, ["table", str(resumed_analysis / "leaderboard")]):
        cli.run_command(spark, cli.parse_arguments(arguments))
        assert "Penalised movie effects" in capsys.readouterr().out
