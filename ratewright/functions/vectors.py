"""Vector arithmetic on short array columns, unrolled per element so that Spark can use code generation."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[float], sql_type: str = "double") -> Column:
    """Build a constant array column. Unlike ``lit``, this takes one JVM call rather than several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{sql_type}>")


def weighted_sum(vector_col: str, weight_col: str, length: int) -> Column:
    """Return an aggregate for the weighted element-wise sum of an array column's first ``length`` elements."""
    return F.expr(
        f"array({', '.join(f'sum({weight_col} * get({vector_col}, {i}))' for i in range(length))})"
    )


def dot(left_col: str, right_col: str, length: int, start: int = 0) -> Column:
    """Compute the dot product of two array columns over ``length`` elements from index ``start``."""
    return F.expr(
        " + ".join(
            f"{left_col}[{i}] * {right_col}[{i}]" for i in range(start, start + length)
        )
    )


def norm(vector_col: str, length: int) -> Column:
    """Compute the L2 norm of an array column."""
    return F.sqrt(dot(vector_col, vector_col, length))
