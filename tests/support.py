"""Test helpers for comparing Spark results with DuckDB or Python rows and for simulating job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.table import Table

TABLES = (
    "ratings",
    "movies",
    "rating_lines",
    "movie_lines",
    "rating_feed",
    "score_requests",
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(
                expected.columns,
                map(_to_spark_type, map(str, expected.types)),
                strict=True,
            )
        )
        assert_rows(df, expected.fetchall())


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with doubles compared within ``tolerance``."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_nodes(df: DataFrame) -> list[tuple[JavaObject, list[str]]]:
    """Execute ``df`` and return each node of its final plan with the names of its ancestor (downstream) nodes."""
    df.collect()
    nodes = []
    stack = [(df._jdf.queryExecution().executedPlan(), [])]
    while stack:
        node, ancestors = stack.pop()
        nodes.append((node, ancestors))
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif name.endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [(child, [*ancestors, name]) for child in children]
    return nodes


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Sum ``metric`` over the file scans of ``df``. ``numOutputRows`` counts the rows left after data skipping."""
    return sum(
        node.metrics().apply(metric).value()
        for node, _ in get_plan_nodes(df)
        if "Scan" in node.nodeName()
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every SQL execution in the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans: list[str] = []
    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at_commit(
    table_name: str, version: int = 1, committed: bool = False
) -> Iterator[None]:
    """Inject and expect a crash once the table's rows are written, just before ``version`` commits (after, if ``committed``)."""
    original_commit = Table._commit

    def failing_commit(table: Table, commit_version: int, contents: object) -> None:
        if table.path.endswith(f"/{table_name}") and commit_version == version:
            if committed:
                original_commit(table, commit_version, contents)
            raise SimulatedCrash("stopped on purpose")
        original_commit(table, commit_version, contents)

    with patch.object(Table, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
