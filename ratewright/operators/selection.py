"""Exact order statistics and quantiles of a column, computed by histogram refinement instead of sorting.

Each pass computes the count, minimum and maximum of equal-width bins. Only the bins that may still
contain a target rank are refined in the next pass. A pass is one partial aggregation of one column,
so no input rows are shuffled and skew is harmless: a very frequent value is just one large count.
Three passes resolve the quartiles of Unix timestamps in seconds, and six those of any 64-bit column.
"""

import math
import struct
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from ratewright.operators.grids import create_literal_table, sql_literal
from ratewright.runtime.parallel import run_in_parallel

# Limit on the number of bins collected per pass, to within two for each bin that is split.
BINS_PER_PASS = 1 << 17

# The layout of an IEEE 754 double.
_MANTISSA_BITS = 52
_LEAST_EXPONENT, _GREATEST_EXPONENT = -1022, 1023
_INFINITY_BITS = 0x7FF << _MANTISSA_BITS


class Bins(NamedTuple):
    """Disjoint histogram bins in ascending order. Each ``low`` and ``high`` is an observed value."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    @property
    def total(self) -> int:
        return int(self.size.sum())


class QuantileBracket(NamedTuple):
    """The adjacent keys ``lower`` and ``upper`` around a quantile, and the interpolation ``fraction`` between them."""

    lower: int
    upper: int
    fraction: Fraction


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float | Fraction]
) -> DataFrame:
    """Return ``(column_name, probability, n, quantile)`` over the ``n`` non-null, non-NaN values of each column.

    Quantiles are linearly interpolated between adjacent values, and are null for a column with no such values.
    """

    def compute_quantile_rows(column: str) -> list[tuple]:
        n, brackets = find_quantile_brackets(df, ordinal_key(df, column), probabilities)
        decode_key = (
            int
            if isinstance(df.schema[column].dataType, IntegralType)
            else _key_to_double
        )
        values = [
            _interpolate(decode_key(lower), decode_key(upper), fraction)
            for lower, upper, fraction in brackets
        ]
        return [
            (column, float(prob), n, values[i] if n else None)
            for i, prob in enumerate(probabilities)
        ]

    per_column = run_in_parallel(
        df.sparkSession, *[partial(compute_quantile_rows, column) for column in columns]
    )
    schema = "column_name string, probability double, n bigint, quantile double"
    return create_literal_table(
        df.sparkSession, [row for rows in per_column for row in rows], schema
    )


def find_quantile_brackets(
    df: DataFrame,
    key: Column,
    probabilities: Sequence[float | Fraction],
    bins_per_pass: int = BINS_PER_PASS,
) -> tuple[int, list[QuantileBracket]]:
    """Return the non-null count of a bigint ``key`` and, if it is positive, the keys bracketing each quantile."""
    exact_probs = [Fraction(str(prob)) for prob in probabilities]
    if not all(0 <= prob <= 1 for prob in exact_probs):
        raise ValueError(
            f"Probabilities must lie from 0 to 1, not {list(probabilities)}"
        )

    def locate_ranks(bins: Bins) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin of each quantile's floor and ceiling rank, and how many values follow the rank in that bin."""
        ranks = np.array(
            [
                round_fn(prob * (bins.total - 1))
                for prob in exact_probs
                for round_fn in (math.floor, math.ceil)
            ],
            np.int64,
        )
        cum_counts = np.cumsum(bins.size)
        bin_indices = np.searchsorted(cum_counts, ranks, "right")
        return bin_indices, cum_counts[bin_indices] - ranks - 1

    def needs_refinement(bins: Bins) -> np.ndarray:
        bin_indices, n_after = locate_ranks(bins)
        return np.isin(
            np.arange(len(bins.size)),
            bin_indices[(n_after > 0) & (n_after < bins.size[bin_indices] - 1)],
        )

    bins = build_adaptive_histogram(df, key, needs_refinement, bins_per_pass)
    if not bins.total:
        return 0, []
    bin_indices, n_after = locate_ranks(bins)
    bounds = (
        np.where(n_after == 0, bins.high[bin_indices], bins.low[bin_indices])
        .reshape(-1, 2)
        .tolist()
    )
    return bins.total, [
        QuantileBracket(lower, upper, prob * (bins.total - 1) % 1 * (lower < upper))
        for prob, (lower, upper) in zip(exact_probs, bounds, strict=True)
    ]


def build_adaptive_histogram(
    df: DataFrame,
    value: Column,
    needs_refinement: Callable[[Bins], np.ndarray],
    bins_per_pass: int = BINS_PER_PASS,
) -> Bins:
    """Bin all non-null values, splitting until every bin flagged by ``needs_refinement`` has one distinct value.

    ``value`` must be a bigint or a finite double. Once a bin is left unflagged it is never split, because
    its rows are filtered out of later passes. The histogram is empty if there are no values.
    """
    values = df.select(value.alias("value")).where("value IS NOT NULL")
    cell_sql = "0L"
    cell_ids, new_bins = _aggregate_bins(values, cell_sql)
    bins = new_bins
    while bins.total:
        indices = np.searchsorted(bins.low, new_bins.low)
        split_mask = needs_refinement(bins)[indices] & (new_bins.low < new_bins.high)
        if not split_mask.any():
            break
        values = values.where(
            f"{cell_sql} IN ({', '.join(map(sql_literal, cell_ids[split_mask].tolist()))})"
        )
        cell_sql = _refined_cell_sql(
            new_bins.low[split_mask], new_bins.high[split_mask], bins_per_pass
        )
        cell_ids, new_bins = _aggregate_bins(values, cell_sql)
        merged = [
            np.append(np.delete(old, indices[split_mask]), new)
            for old, new in zip(bins, new_bins, strict=True)
        ]
        order = np.argsort(merged[0])
        bins = Bins(*(column[order] for column in merged))
    return bins


def ordinal_key(df: DataFrame, column: str) -> Column:
    """Encode a numeric column as an order-preserving bigint key, which is null for null and NaN.

    Integers are used as is. Other numbers are cast to double and encoded by their signed bit pattern,
    which spreads all magnitudes evenly, so a few passes suffice regardless of the distribution.
    """
    data_type = df.schema[column].dataType
    if not isinstance(data_type, NumericType):
        raise TypeError(f"{column} must be numeric, not {data_type.simpleString()}")
    if isinstance(data_type, IntegralType):
        return F.col(column).cast("bigint")
    value = F.col(column).cast("double")
    magnitude = F.abs(value)
    # log2 may round across a power of two, but division by a power of two is exact.
    rounded_log = F.rint(F.log2(magnitude))
    exponent = rounded_log - (magnitude < F.pow(2.0, rounded_log)).cast("int")
    exponent = F.least(
        F.greatest(exponent, F.lit(_LEAST_EXPONENT)), F.lit(_GREATEST_EXPONENT)
    )
    mantissa = (magnitude / F.pow(2.0, exponent) * 2.0**_MANTISSA_BITS).cast("bigint")
    bits = (
        F.shiftleft((exponent - _LEAST_EXPONENT).cast("bigint"), _MANTISSA_BITS)
        + mantissa
    )
    unsigned = F.when(magnitude < math.inf, bits).when(
        magnitude == math.inf, _INFINITY_BITS
    )
    return unsigned * F.when(value < 0, -1).otherwise(1)


def _aggregate_bins(values: DataFrame, cell_sql: str) -> tuple[np.ndarray, Bins]:
    """Group by the SQL expression ``cell_sql`` and return the sorted cell ids and their bins."""
    table = (
        values.groupBy(F.expr(cell_sql).alias("cell"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .toArrow()
    )
    cell_ids, *columns = (column.to_numpy() for column in table.sort_by("cell").columns)
    return cell_ids, Bins(*columns)


def _refined_cell_sql(low: np.ndarray, high: np.ndarray, bins_per_pass: int) -> str:
    """Build SQL for a value's cell id in a grid that splits the given bins. Widths are powers of two, so cells nest."""
    max_width = max(
        Fraction(upper) - Fraction(lower)
        for lower, upper in zip(low.tolist(), high.tolist(), strict=True)
    )
    bits = max(2, (bins_per_pass // len(low)).bit_length() - 1)
    exponent = (
        max_width.numerator.bit_length() - max_width.denominator.bit_length() + 1 - bits
    )
    if low.dtype.kind == "i":
        return f"shiftright(value, {max(exponent, 0)})"
    # Emulate floor with rint: Spark's floor returns a bigint, which the quotient can overflow.
    quotient = f"value / {sql_literal(max(math.ldexp(1, exponent), math.ulp(0)))}"
    return f"rint({quotient}) + if(rint({quotient}) > {quotient}, -1D, 0D)"


def _key_to_double(key: int) -> float:
    return math.copysign(struct.unpack("d", struct.pack("q", abs(key)))[0], key)


def _interpolate(lower: float, upper: float, fraction: Fraction) -> float:
    return float((1 - fraction) * lower + fraction * upper if fraction else lower)
