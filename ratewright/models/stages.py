"""Spark ML stages for the additive model, for use in pipelines, tuners and model stores.

    pipeline = Pipeline(stages=[MovieFeatures(movies), AdditiveRegression(regParam=5)])
    pipeline.fit(ratings).save(path)
    PipelineModel.load(path).transform(requests)

The catalogue and the effects remain distributed tables, both in memory and when saved, so a stage can
scale to billions of users. Parameter names follow Spark ML conventions.
"""

from abc import abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasRegParam
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.additive import (
    ALL_FACTORS,
    DEFAULT_PENALTY,
    ID_FACTORS,
    AdditiveModel,
    fit_additive,
)
from ratewright.operators.colocation import is_salted, colocated_join, slice_column
from ratewright.operators.enrichment import FEATURE_COLUMNS, with_features
from ratewright.operators.joins import lookup_join
from ratewright.runtime.files import Location
from ratewright.runtime.scratch import materialize

UNSEEN_POLICIES = ("zero", "null")


class _TableBackedStage(MLReadable, MLWritable):
    """A stage that saves its tables first and its parameters last, so an incomplete save cannot be loaded."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    @abstractmethod
    def save_tables(self, path: str) -> None:
        """Write the stage's tables to a new directory."""

    @abstractmethod
    def load_tables(self, spark: SparkSession, path: str) -> None:
        """Load the tables written by ``save_tables``."""


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        if Location(self.sparkSession, path).exists():
            raise FileExistsError(f"{path} already exists")
        self.instance.save_tables(f"{path}/data")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _TableBackedStage:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, f"{path}/data")
        return stage


class MovieFeatures(Transformer, _TableBackedStage):
    """Adds title, genres and the three year features to rows with ``movie_id`` and ``ts``, using its stored catalogue."""

    def __init__(self, movies: DataFrame | None = None):
        super().__init__()
        self.movies = movies

    def save_tables(self, path: str) -> None:
        self.movies.select("movie_id", "title", "genres").write.parquet(path)

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.movies = spark.read.parquet(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset.drop(*FEATURE_COLUMNS), self.movies)


class _AdditiveParams(HasLabelCol, HasPredictionCol, HasRegParam):
    factorCols = Param(
        Params._dummy(),
        "factorCols",
        "columns whose values get effects, in fitting order",
        TypeConverters.toListString,
    )
    effectCols = Param(
        Params._dummy(),
        "effectCols",
        "output column of each factor's effect, or none",
        TypeConverters.toListString,
    )
    handleUnseen = Param(
        Params._dummy(),
        "handleUnseen",
        "whether a value unseen in training adds 'zero' to a prediction or makes it 'null'",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            labelCol="rating", regParam=DEFAULT_PENALTY, handleUnseen="zero"
        )
        self._setDefault(factorCols=list(ALL_FACTORS), effectCols=[])

    def setParams(self, **params: object) -> Self:
        """Set parameters by name."""
        return self._set(**params)

    def _effect_columns(self, factors: list[str]) -> dict[str, str]:
        """Validate the parameters and map each factor to its effect output column."""
        effect_cols = self.getOrDefault(self.effectCols)
        if not factors or len(effect_cols) not in (0, len(factors)):
            raise ValueError(
                "factorCols must not be empty, and effectCols must name a column for each or for none"
            )
        if self.getOrDefault(self.handleUnseen) not in UNSEEN_POLICIES:
            raise ValueError(
                f"handleUnseen must be one of {', '.join(UNSEEN_POLICIES)}"
            )
        return dict(zip(factors, effect_cols))


class AdditiveRegression(
    Estimator, _AdditiveParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the mean of ``labelCol`` and one effect per value of each column in ``factorCols``, with penalty ``regParam``.

    Rows with a null label are ignored. Any column can be used as a factor.
    """

    def __init__(self, **params: object):
        super().__init__()
        self.setParams(**params)

    def _fit(self, dataset: DataFrame) -> "AdditiveRegressionModel":
        factors = self.getOrDefault(self.factorCols)
        self._effect_columns(factors)
        salt_cols = [
            slice_column(factor) for factor in factors if is_salted(dataset, factor)
        ]
        ratings = dataset.select(
            *factors,
            *salt_cols,
            F.col(self.getLabelCol()).cast("double").alias("rating"),
        )
        return self._copyValues(
            AdditiveRegressionModel(
                fit_additive(ratings, factors=factors, lam=self.getRegParam())
            )
        )


class AdditiveRegressionModel(Model, _AdditiveParams, _TableBackedStage):
    """Adds any ``effectCols`` and the unclipped ``predictionCol`` to every row, preserving all other columns."""

    def __init__(self, additive: AdditiveModel | None = None):
        super().__init__()
        self.additive = additive

    def save_tables(self, path: str) -> None:
        self.additive.save(path)

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.additive = AdditiveModel.load(spark, path)

    def attached_column(self, factor: str) -> str:
        """Return the name of the column in which ``with_id_effects`` stores this stage's effect for ``factor``."""
        return f"_{self.uid}_{factor}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        factors = list(self.additive.effects)
        outputs = {
            name: F.col(f"{factor}_effect")
            for factor, name in self._effect_columns(factors).items()
        }
        is_scored = (
            F.col("n_unseen") == 0
            if self.getOrDefault(self.handleUnseen) == "null"
            else F.lit(True)
        )
        outputs[self.getPredictionCol()] = F.when(is_scored, F.col("prediction"))

        # Temporarily rename passthrough columns to avoid collisions with the columns that the model adds.
        input_cols = {*factors, *map(slice_column, factors)}
        attached = {
            column: name
            for name in factors
            if (column := self.attached_column(name)) in dataset.columns
        }
        rename_map = {name: name for name in input_cols} | {
            column: f"{factor}_effect" for column, factor in attached.items()
        }
        temp_names = [
            rename_map.get(name, f"_own_{index}")
            for index, name in enumerate(dataset.columns)
        ]
        restored_cols = [
            F.col(temp_name).alias(name)
            for temp_name, name in zip(temp_names, dataset.columns)
            if name not in outputs | attached
        ]
        scored = self.additive.predict(
            dataset.toDF(*temp_names), attached=list(attached.values())
        )
        return scored.select(
            *restored_cols, *[expr.alias(name) for name, expr in outputs.items()]
        )


def with_id_effects(
    dataset: DataFrame, stages: Sequence[AdditiveRegressionModel]
) -> DataFrame:
    """Pre-join the ID effects of consecutive ``stages``, so rows are shuffled once per ID column instead of per stage.

    Each stage consumes and drops its pre-joined columns, and returns the same result as it would without them.
    """
    if len({stage.uid for stage in stages}) < len(stages):
        raise ValueError("The stages must not be copies of one another")
    joined = dataset
    for factor in sorted(ID_FACTORS, key=lambda factor: not is_salted(dataset, factor)):
        tables = [
            stage.additive.effects[factor].select(
                factor, F.col("effect").alias(stage.attached_column(factor))
            )
            for stage in stages
            if factor in stage.additive.effects
        ]
        if is_salted(dataset, factor):
            for table in tables:
                joined = colocated_join(joined, table, factor)
        elif tables:
            merged = materialize(
                reduce(lambda left, right: left.join(right, factor, "full"), tables)
            )
            joined = lookup_join(joined, merged, factor, keys_from=dataset)
    return joined
