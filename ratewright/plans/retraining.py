"""Retrain on a new delivery and promote the candidate model only if it outperforms the current one."""

import math
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.statistics import ERROR_DECIMALS, rmse
from ratewright.models.additive import AdditiveModel
from ratewright.operators.enrichment import deduplicate_rated_events
from ratewright.operators.grids import create_literal_table
from ratewright.plans.deliveries import merge_movie_delivery, merge_rating_delivery
from ratewright.plans.modelling import train_model
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.table import Table

_DECISION_SCHEMA = "model string, n_train bigint, n_events bigint, n_unseen bigint, rmse double, in_use boolean"


class _ModelEvaluation(NamedTuple):
    model: str
    n_train: int
    n_events: int
    n_unseen: int
    rmse: float | None

    @property
    def shortfall(self) -> tuple[bool, float]:
        """Comparison key, lower is better: models with training data rank first, then by rounded RMSE."""
        return self.n_train == 0, (
            math.inf if self.rmse is None else round(self.rmse, ERROR_DECIMALS)
        )


@transient_scratch()
def retrain_and_promote(
    ratings: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    rating_delivery: str,
    movie_delivery: str,
    output: str,
) -> DataFrame:
    """Train a ``current`` model on the history and a ``candidate`` with the deliveries merged in, and activate one.

    Both are evaluated on the deduplicated rated events of ``feed``. The candidate is promoted if its
    RMSE is lower, or if it is the only model with training data. Each model is stored with its catalogue
    in an immutable directory. One atomic commit to the ``decision`` table records both errors and the
    active directory, so an interrupted run never leaves a partially written model active.
    """
    spark = ratings.sparkSession
    decision_table = Table(spark, f"{output}/decision")
    events = materialize(deduplicate_rated_events(feed).select(*RATING_COLUMNS))

    def train_and_evaluate(
        name: str, history: DataFrame, catalogue: DataFrame
    ) -> tuple[str, _ModelEvaluation]:
        model_dir = f"models/{name}-{uuid.uuid4().hex[:12]}"
        catalogue = Table(spark, f"{output}/{model_dir}/catalogue").replace(
            catalogue.drop("outcome")
        )
        model = train_model(
            history.select(*RATING_COLUMNS), catalogue, f"{output}/{model_dir}"
        )
        metrics = (
            F.count("*"),
            F.count_if(F.col("n_unseen") > 0),
            rmse(F.col("rating"), F.col("prediction")),
        )
        return model_dir, _ModelEvaluation(
            name, model.n, *model.predict(events, catalogue).agg(*metrics).first()
        )

    current_dir, current = train_and_evaluate("current", ratings, movies)
    if not decision_table.exists():
        decision_table.replace(
            create_literal_table(spark, [(*current, True)], _DECISION_SCHEMA),
            in_use=current_dir,
        )
    merged = run_in_parallel(
        spark,
        partial(merge_rating_delivery, ratings, rating_delivery, output),
        partial(merge_movie_delivery, movies, movie_delivery, output),
    )
    candidate_dir, candidate = train_and_evaluate("candidate", *merged)
    promoted = candidate.shortfall < current.shortfall
    decision = create_literal_table(
        spark, [(*current, not promoted), (*candidate, promoted)], _DECISION_SCHEMA
    )
    return decision_table.replace(
        decision, in_use=candidate_dir if promoted else current_dir
    )


def load_active_model(
    spark: SparkSession, output: str
) -> tuple[AdditiveModel, DataFrame]:
    """Load the model selected by the latest decision in ``output``, along with its movie catalogue."""
    model_dir = (
        f"{output}/{Table(spark, f'{output}/decision').snapshot().properties['in_use']}"
    )
    return (
        AdditiveModel.load(spark, f"{model_dir}/model"),
        Table(spark, f"{model_dir}/catalogue").read(),
    )
