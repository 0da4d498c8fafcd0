"""Point-in-time cumulative sums over all strictly earlier rows, globally or per key.

A plain window would send all rows of a hot key, or the whole table, to one task. Instead, time is split
into periods with roughly equal row counts. A hot key gets one window partition per period, plus a carry-over
from its earlier periods, joined from a small table. A hot timestamp gets its own period, and since its rows
do not depend on each other, they are salted across tasks. Each set of sums shuffles the rows once.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.vectors import array_literal
from ratewright.operators.intervals import approx_quantile_edges, with_interval
from ratewright.operators.joins import find_skewed_keys, lookup_join
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import get_shuffle_partitions

ROWS_PER_PERIOD = 1_000_000

_PERIODS_PER_PARTITION = 8
_PERIOD, _SHARE = "_period", "_share"


class CumulativeSumSpec(NamedTuple):
    """Named ``values`` to sum over earlier rows with the same ``by`` key, or all earlier rows if ``by`` is empty."""

    values: Mapping[str, Column]
    by: Sequence[str] = ()


def with_point_in_time_sums(
    df: DataFrame,
    time_col: str,
    *specs: CumulativeSumSpec,
    rows_per_period: int = ROWS_PER_PERIOD,
) -> DataFrame:
    """Add the sums of each ``CumulativeSumSpec`` over the rows with a smaller ``time_col``, or 0 if there are none.

    ``time_col`` must be a non-null integer column. Rows with equal timestamps exclude each other, so later rows
    never affect earlier results and input order does not matter. Null keys are grouped like any other key.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_periods = max(
        n_rows // rows_per_period + 1,
        _PERIODS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    result = bucketed = _with_periods(
        df, time_col, *approx_quantile_edges(df, [time_col], n_periods, n_rows)
    )
    carry_overs = run_in_parallel(
        spark,
        *[
            partial(_compute_carry_over, bucketed, spec, n_rows // n_periods + 1)
            for spec in specs
        ],
    )
    for (values, by), carry_over in zip(specs, carry_overs, strict=True):
        carry_cols = {name: f"_carried_{name}" for name in values}
        result = lookup_join(
            result,
            carry_over.withColumnsRenamed(carry_cols),
            [*by, _PERIOD],
            match_nulls=True,
            keys_from=bucketed,
        )
        is_hot = F.isnotnull(next(iter(carry_cols.values())))
        window = Window.partitionBy(
            *by, F.when(is_hot, F.col(_PERIOD)), F.when(is_hot, F.col(_SHARE))
        )
        preceding_window = window.orderBy(time_col).rangeBetween(
            Window.unboundedPreceding, -1
        )
        totals = {
            name: F.zeroifnull(carry_cols[name])
            + F.zeroifnull(F.sum(value).over(preceding_window))
            for name, value in values.items()
        }
        result = result.withColumns(totals).drop(*carry_cols.values())
    return result.drop(_PERIOD, _SHARE)


def _with_periods(df: DataFrame, time_col: str, edges: Sequence[float]) -> DataFrame:
    """Assign time-ordered period ids to each edge timestamp and the intervals between, and salt the rows on an edge."""
    bucketed = with_interval(df, time_col, edges, _PERIOD)
    edge_time = F.get(array_literal(map(int, edges), "decimal(20)"), F.col(_PERIOD) - 1)
    offset = (
        F.when(F.col(time_col) < edge_time, -1)
        .when(F.col(time_col) == edge_time, 0)
        .otherwise(1)
    )
    return bucketed.withColumns(
        {
            _PERIOD: 3 * F.col(_PERIOD) + offset,
            _SHARE: F.when(offset == 0, F.spark_partition_id()),
        }
    )


def _compute_carry_over(
    dated: DataFrame, past: CumulativeSumSpec, hot_key_rows: int
) -> DataFrame:
    """Return the sums over all preceding periods, for each hot key and period."""
    values, by = past
    if by:
        hot_keys = materialize(find_skewed_keys(dated, by, hot_key_rows).drop("slices"))
        dated = lookup_join(dated, hot_keys, by, "left_semi", match_nulls=True)
    period_sums = dated.groupBy(*by, _PERIOD).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_PERIOD)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sums = [
        F.zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in values
    ]
    return materialize(period_sums.select(*by, _PERIOD, *cumulative_sums))
