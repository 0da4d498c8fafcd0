"""Histograms whose bins are centred on multiples of their width and closed on the right."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.statistics import SCORE_DECIMALS
from ratewright.runtime.scratch import materialize

LOG_BINS = 30


def histogram(frequencies: DataFrame, value: Column, bin_width: float) -> DataFrame:
    """Return ``(bin_no, n)`` from the lowest to the highest non-empty bin, filling gaps with zero counts.

    Each row of ``frequencies`` represents ``n`` observations of ``value``; nulls are ignored.
    Bin ``k`` is centred on ``k * bin_width``. If the minimum value lies on a bin edge, it is assigned
    to the bin above. The unpartitioned windows process only one row per non-empty bin.
    """
    position = F.round(value / bin_width, SCORE_DECIMALS) - 0.5
    bin_counts = (
        frequencies.where(value.isNotNull())
        .groupBy(F.ceil(position).alias("bin_no"))
        .agg(F.sum("n").alias("n"), F.min(F.floor(position) + 1).alias("first_bin"))
        .withColumn(
            "bin_no",
            F.greatest("bin_no", F.min("first_bin").over(Window.partitionBy())),
        )
        .groupBy("bin_no")
        .agg(F.sum("n").alias("n"))
    )
    gap_end = F.coalesce(F.lead("bin_no").over(Window.orderBy("bin_no")) - 1, "bin_no")
    return (
        bin_counts.withColumn("gap_end", gap_end)
        .select(
            "n", F.posexplode(F.sequence("bin_no", "gap_end")).alias("offset", "bin_no")
        )
        .select(
            "bin_no", F.when(F.col("offset") == 0, F.col("n")).otherwise(0).alias("n")
        )
    )


def group_size_histogram(df: DataFrame, key: str, n_bins: int = LOG_BINS) -> DataFrame:
    """Compute a histogram of row counts per ``key``, using ``n_bins`` log-scale bins.

    Returns ``(bin_no, low_edge, high_edge, n)``, with a single bin if all groups have the same size.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("size"))
    frequencies = materialize(sizes.groupBy("size").agg(F.count("*").alias("n")))
    min_size, max_size = frequencies.agg(F.min("size"), F.max("size")).first()
    if min_size == max_size:
        return frequencies.selectExpr(
            "0L AS bin_no", "double(size) AS low_edge", "double(size) AS high_edge", "n"
        )
    bin_width = (math.log10(max_size) - math.log10(min_size)) / (n_bins - 1)
    return histogram(frequencies, F.log10("size"), bin_width).select(
        "bin_no",
        F.pow(10.0, (F.col("bin_no") - 0.5) * bin_width).alias("low_edge"),
        F.pow(10.0, (F.col("bin_no") + 0.5) * bin_width).alias("high_edge"),
        "n",
    )
