"""Error metrics, and statistics derived from a count, a sum and a sum of squares.

The three *moments* ``n``, ``total`` and ``squares`` are additive across groups, so large tables can
be pre-aggregated before a join. For half-star ratings they are exact in double precision, so
results do not depend on partitioning.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Computed values are compared at these precisions, so that summation order never breaks a tie.
SCORE_DECIMALS = 9
ERROR_DECIMALS = 12


def moments(value_col: str = "rating") -> list[Column]:
    """Return the ``n``, ``total`` and ``squares`` aggregates over a column's non-null values."""
    column = F.col(value_col)
    return [
        F.count(column).alias("n"),
        F.sum(column).alias("total"),
        F.sum(column * column).alias("squares"),
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def merge_moments() -> list[Column]:
    """Return aggregates that roll up the moments of finer-grained groups."""
    return sums("n", "total", "squares")


def mean() -> Column:
    """Compute the mean from the moments; null if there are no values."""
    return F.try_divide("total", "n")


def standard_deviation() -> Column:
    """Compute the sample standard deviation from the moments; null for fewer than two values."""
    sum_squared_deviations = F.greatest(
        F.col("squares") - F.col("total") * mean(), F.lit(0.0)
    )
    return F.when(F.col("n") > 1, F.sqrt(sum_squared_deviations / (F.col("n") - 1)))


def standard_error() -> Column:
    """Compute the standard error of the mean from the moments; null for fewer than two values."""
    return F.try_divide(standard_deviation(), F.sqrt("n"))


def regularized_bias(
    mu: Column | float | None,
    lam: Column | float,
    total_col: str = "total",
    count_col: str = "n",
) -> Column:
    """Compute a group's mean deviation from ``mu``, shrunk towards 0 by the regularization penalty ``lam``."""
    return F.try_divide(
        F.col(total_col) - F.col(count_col) * F.lit(mu).cast("double"),
        F.col(count_col) + lam,
    )


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate for the root mean squared error over rows with a non-null prediction."""
    error = actual - predicted
    return F.sqrt(F.avg(error * error))


def strict_rmse(actual: Column, predicted: Column) -> Column:
    """Return an ``rmse`` aggregate that is null if any prediction is null, so missing predictions are not masked."""
    return F.when(F.bool_and(predicted.isNotNull()), rmse(actual, predicted))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def has_missing_values(df: DataFrame) -> Column:
    """Check whether a row has a null or NaN in any column of ``df``."""
    checks = [F.isnull(name) for name in df.columns]
    checks += [
        F.isnan(name) for name, sql_type in df.dtypes if sql_type in ("float", "double")
    ]
    return reduce(or_, checks)


def any_missing(df: DataFrame) -> Column:
    """Return an aggregate that is true if any column of ``df`` contains a null or NaN; false for empty input."""
    return F.count_if(has_missing_values(df)) > 0
