import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ratewright.runtime.session import build_session
from ratewright.sources.dataset import Dataset
from tests import made_up

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs run fastest with small memory pages and only the C1 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark: SparkSession, data_root: Path) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark: SparkSession, data_root: Path) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        spark,
        made_up.write_dataset(
            tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def lonely(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        spark,
        made_up.write_dataset(
            tmp_path_factory.mktemp("lonely"), **made_up.ONE_ROW_TABLES
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(spark, made_up.write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def frame(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds Parquet-backed DataFrames from tuples, so Spark plans them like real inputs."""

    def create_dataframe(rows: list, schema: str) -> DataFrame:
        path = tmp_path_factory.mktemp("frame") / "rows.parquet"
        made_up.write_rows(path, rows, schema)
        return spark.read.schema(schema).parquet(str(path))

    return create_dataframe
