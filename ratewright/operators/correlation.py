"""Pairwise-complete Pearson correlation matrix, computed in a single pass over the data."""

import warnings
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.vectors import array_literal

# Each row's null pattern is encoded as a bitmask in a single signed bigint.
MAX_COLUMNS = 63


def filter_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the deduplicated ``columns`` that exist in ``df``, warning about any that do not."""
    if unknown := [name for name in columns if name not in df.columns]:
        warnings.warn(f"Skipping unknown columns: {', '.join(unknown)}", stacklevel=3)
    return [name for name in dict.fromkeys(columns) if name in df.columns]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_a, col_b, n, pearson_r)`` for every ordered pair of ``columns``.

    Each pair uses the ``n`` rows where both columns are non-null. ``pearson_r`` is null if either is
    constant over those rows. Rows are aggregated once per null pattern, and each pair then pools
    the patterns in which both of its columns are present, using the law of total covariance.
    """
    names = filter_existing_columns(df, columns)
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ValueError(
            f"Expected 1 to {MAX_COLUMNS} existing columns to correlate, got {len(names)}"
        )

    pair_window = Window.partitionBy("a", "b")
    mean_shifts = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.try_divide(
            F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    pearson_r = """
        CASE WHEN min(least_a) FILTER (WHERE n > 0) < max(greatest_a) FILTER (WHERE n > 0)
              AND min(least_b) FILTER (WHERE n > 0) < max(greatest_b) FILTER (WHERE n > 0)
        THEN try_divide(
            sum(n * (covariance + shift_a * shift_b)),
            sqrt(sum(n * (variance_a + shift_a * shift_a)) * sum(n * (variance_b + shift_b * shift_b))))
        END"""
    pooled = (
        _summarize_column_pairs(df, names)
        .withColumns(mean_shifts)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.expr(pearson_r).alias("pearson_r"))
    )
    labels = [F.get(F.lit(names), side).alias(f"col_{side}") for side in "ab"]
    return pooled.select(*labels, "n", "pearson_r")


def _summarize_column_pairs(df: DataFrame, names: list[str]) -> DataFrame:
    """Return summary statistics for each null pattern and pair ``(a, b)`` of column indices."""
    indices = range(len(names))
    numeric_df = df.select(
        *[F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(names)]
    )
    # Add an all-null row so every pair appears even for empty input. It does not count towards any pair.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    numeric_df = numeric_df.unionByName(null_row, allowMissingColumns=True)

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(x=f'x{i}') for i in indices)})"

    covariances_sql = ", ".join(
        f"covar_pop(x{min(pair)}, x{max(pair)})" for pair in product(indices, repeat=2)
    )
    bitmask_sql = " + ".join(f"if(x{i} IS NULL, 0L, {1 << i}L)" for i in indices)
    pattern_stats = numeric_df.groupBy(F.expr(f"{bitmask_sql} AS present")).agg(
        F.count("*").alias("n"),
        F.expr(build_array_sql("sum({x}) / count(*)")).alias("means"),
        F.expr(build_array_sql("min({x})")).alias("lows"),
        F.expr(build_array_sql("max({x})")).alias("highs"),
        F.expr(f"array({covariances_sql})").alias("covariances"),
    )
    exprs = [
        "n * getbit(present, a) * getbit(present, b) AS n",
        f"covariances[a * {len(names)} + b] AS covariance",
    ]
    for side in "ab":
        pattern_stats = pattern_stats.withColumn(
            side, F.explode(array_literal(indices, "int"))
        )
        exprs += [
            side,
            f"means[{side}] AS mean_{side}",
            f"lows[{side}] AS least_{side}",
            f"highs[{side}] AS greatest_{side}",
            f"covariances[{side} * {len(names) + 1}] AS variance_{side}",
        ]
    return pattern_stats.selectExpr(*exprs)
