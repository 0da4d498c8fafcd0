"""Parameter grids as DataFrames, so that a single job can evaluate every combination."""

import json
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LITERAL_SUFFIXES = {int: "L", float: "D", str: ""}


def sql_literal(value: float | str) -> str:
    """Format a bigint, a finite double or a string without special characters as a SQL literal."""
    return f"{value!r}{_LITERAL_SUFFIXES[type(value)]}"


def inclusive_grid(start: float, stop: float, step: float) -> list[float]:
    """Return values from ``start`` to ``stop`` inclusive, in exact decimal steps (4.8, not 4.800000000000001)."""
    exact_start, exact_stop, exact_step = (
        Fraction(str(number)) for number in (start, stop, step)
    )
    return [
        float(exact_start + exact_step * i)
        for i in range((exact_stop - exact_start) // exact_step + 1)
    ]


def cross_join_literals(
    df: DataFrame, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Cross join ``df`` with literal ``records``, whose columns are defined by the flat DDL ``schema``."""
    names = [field.split()[0] for field in schema.split(",")]
    records_json = json.dumps(
        [dict(zip(names, record, strict=True)) for record in records]
    )
    return df.select(
        "*", F.inline(F.from_json(F.lit(records_json), f"array<struct<{schema}>>"))
    )


def create_literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of labels or settings that can be read without a Python worker."""
    return cross_join_literals(spark.range(1, numPartitions=1), records, schema).drop(
        "id"
    )
