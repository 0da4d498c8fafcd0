"""Tests for the additive model's Spark ML stages and the job that publishes the scored history."""

import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from ratewright import cli
from ratewright.models.additive import fit_additive
from ratewright.models.stages import (
    AdditiveRegression,
    AdditiveRegressionModel,
    MovieFeatures,
)
from ratewright.plans.history import ScoredHistory, publish_scored_history
from ratewright.runtime.session import session_settings
from ratewright.sources.checked import QualityCheckError
from tests import brute_force
from tests.support import assert_rows, plans_run, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("history"))


@pytest.fixture(scope="module")
def history(spark, awkward, folder):
    publish_scored_history(awkward.ratings, awkward.movies, folder)
    return ScoredHistory(spark, folder)


def test_pipeline_and_model_save_load_preserves_predictions(awkward, tmp_path):
    Pipeline(
        stages=[MovieFeatures(awkward.movies), AdditiveRegression(regParam=2)]
    ).save(str(tmp_path / "plan"))
    fitted = Pipeline.load(str(tmp_path / "plan")).fit(awkward.ratings)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    expected_df = fit_additive(awkward.ratings, awkward.movies, lam=2).predict(
        awkward.requests, awkward.movies
    )
    for model in (fitted, loaded):
        predictions_df = model.transform(awkward.requests)
        assert_rows(
            predictions_df, collect_tuples(expected_df.select(predictions_df.columns))
        )
    assert (loaded.stages[1].uid, loaded.stages[1].getRegParam()) == (
        fitted.stages[1].uid,
        2,
    )
    with pytest.raises(FileExistsError):
        fitted.stages[1].save(str(tmp_path / "model"))


def test_supports_custom_label_and_factor_columns_and_preserves_other_columns(frame):
    rows = [("a", 1.0, "x"), ("a", 3.0, "y"), (None, 8.0, "z"), ("b", None, "w")]
    df = frame(rows, "shop string, price double, prediction string").withColumn(
        "shop_n", F.lit(-1)
    )
    estimator = AdditiveRegression(
        labelCol="price",
        factorCols=["shop"],
        effectCols=["markup"],
        predictionCol="guess",
    )
    model = estimator.fit(df, {estimator.regParam: 1})
    predict = brute_force.fit_additive_predictor(
        [{"shop": row[0], "rating": row[1]} for row in rows[:3]], {"shop": 1}
    )
    expected = [
        (*row, -1, predict({"shop": row[0]}) - 4, predict({"shop": row[0]}))
        for row in rows[:3]
    ]
    assert_rows(model.transform(df), [*expected, (*rows[3], -1, None, 4.0)])
    unseen_as_null_df = model.transform(
        model.transform(df), {model.handleUnseen: "null"}
    )
    assert_rows(unseen_as_null_df, [*expected, (*rows[3], -1, None, None)])


@pytest.mark.parametrize(
    "params", [{"factorCols": []}, {"effectCols": ["one"]}, {"handleUnseen": "skip"}]
)
def test_rejects_invalid_params(lonely, params):
    with pytest.raises(ValueError, match=next(iter(params))):
        AdditiveRegression(**params).fit(lonely.ratings)


def test_train_validation_split_tunes_reg_param(small):
    estimator = AdditiveRegression(factorCols=["movie_id", "user_id"])
    grid = ParamGridBuilder().addGrid(estimator.regParam, [0, 4, 1_000]).build()
    evaluator = RegressionEvaluator(labelCol="rating")
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        parallelism=3,
        seed=1,
    )
    assert (
        tuner.fit(small.ratings.dropna(subset=["rating"])).bestModel.getRegParam() == 4
    )


def test_published_history_reports_counts_and_supports_lookups(history):
    published = collect_dicts(history.scores.read())
    report = history.scores.report
    assert report.n_rows == len(published)
    assert report.missing == {
        name: sum(row[name] is None for row in published) for name in published[0]
    }
    assert_rows(
        history.of_users([3, 2**62]),
        [row.values() for row in published if row["user_id"] in (3, 2**62)],
    )
    assert_rows(
        history.of_movies([-9]),
        [row.values() for row in published if row["movie_id"] == -9],
    )


def test_cli_lookup_exports_rows_by_movie_id(spark, history, folder, tmp_path):
    command = f"lookup {folder}/scores movie_id 7 8 --show 0 --format parquet --export {tmp_path}/found"
    cli.run_command(spark, cli.parse_arguments(command.split()))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found"),
        collect_tuples(history.scores.read().where("movie_id IN (7, 8)")),
    )


def test_rescore_is_idempotent_and_does_not_shuffle_ratings_by_user(spark, history):
    rows_before = collect_tuples(history.scores.read())
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), plans_run(spark) as plans:
        rescored_df = history.rescore(history.scores.properties["model"])
    assert_rows(rescored_df, rows_before)
    user_shuffles = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "hashpartitioning(user_id" in node
    ]
    assert user_shuffles
    assert not any("rating#" in node for node in user_shuffles)


@pytest.mark.parametrize("mu", [None, math.nan])
def test_rescore_does_not_publish_null_or_nan_predictions(history, tmp_path, mu):
    properties_before = history.scores.properties
    broken_model = replace(
        AdditiveRegressionModel.load(properties_before["model"]).additive, mu=mu
    )
    AdditiveRegressionModel(broken_model).save(str(tmp_path / "broken"))
    with pytest.raises(QualityCheckError, match="rated but unscored"):
        history.rescore(str(tmp_path / "broken"))
    assert history.scores.properties == properties_before


def test_rescore_does_not_publish_duplicated_rows(history, tmp_path):
    properties_before = history.scores.properties
    model = AdditiveRegressionModel.load(properties_before["model"]).additive
    effects_df = model.effects["user_id"]
    duplicate_key_model = replace(
        model,
        effects={
            **model.effects,
            "user_id": effects_df.union(effects_df.where("user_id = 1")),
        },
    )
    AdditiveRegressionModel(duplicate_key_model).save(str(tmp_path / "doubled"))
    with pytest.raises(QualityCheckError, match="were written instead of"):
        history.rescore(str(tmp_path / "doubled"))
    assert history.scores.read().count() == properties_before["report"]["n_rows"]
