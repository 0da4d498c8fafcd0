"""Approximate statistics from fixed-size sketches, for when exact results would require a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.features import utc_year
from ratewright.operators.joins import union_by_name
from ratewright.sources.table import Table

# 2**16 registers give a standard error of 0.4% in at most 32 KB per sketch.
HLL_PRECISION = 16
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# The error in a movie's count is at most about 4 / TRACKED_MOVIES of the total row count.
TRACKED_MOVIES = 10_000
HEAVY_HITTER_FRACTION = 0.005
# A single task merges the sketches from all partitions, so coalesce to this many partitions first.
MAX_SUMMARIES = 8_192


def publish_yearly_sketches(ratings: DataFrame, output: str) -> DataFrame:
    """Publish HyperLogLog ``yearly_sketches`` and return their distinct count estimates."""
    timestamped = ratings.where("ts IS NOT NULL").coalesce(MAX_SUMMARIES)
    sketches = timestamped.groupBy(utc_year(F.col("ts")).alias("year_rated")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
        F.hll_sketch_agg("movie_id", HLL_PRECISION).alias("movies"),
    )
    return estimate_distinct_counts(
        Table(ratings.sparkSession, f"{output}/yearly_sketches").replace(sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct user and movie counts without scanning the ratings."""
    cumulative_window = Window.orderBy("year_rated")
    sketch_cols = ("users", "movies")
    return sketches.select(
        "year_rated",
        "n",
        *[F.hll_sketch_estimate(name).alias(f"est_{name}") for name in sketch_cols],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"est_{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of rows per user, rows per movie and ``ts``, as ``(measure, pct, n, estimate)``."""
    measures = {
        "per_user": ratings.groupBy("user_id").count().select("count"),
        "per_movie": ratings.groupBy("movie_id").count().select("count"),
        "ts": ratings.select("ts").coalesce(MAX_SUMMARIES),
    }
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    ).alias("estimates")
    summaries = union_by_name(
        values.toDF("value").agg(
            F.lit(measure).alias("measure"), F.count("value").alias("n"), estimates
        )
        for measure, values in measures.items()
    )
    per_percentile = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return summaries.select("measure", "n", per_percentile).select(
        "measure", "pct", "n", "estimate"
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ``(movie_id, est_count, n_total)`` for every movie with at least ``min_fraction`` of the rows.

    The threshold is 75% of ``min_fraction`` to allow for sketch error in both directions:
    no heavy hitter is missed, and no movie below half of ``min_fraction`` is reported.
    """
    threshold = 0.75 * min_fraction
    max_tracked = max(TRACKED_MOVIES, round(40 / min_fraction))
    summary = ratings.coalesce(MAX_SUMMARIES).selectExpr(
        f"approx_top_k(movie_id, {round(2 / min_fraction)}, {max_tracked}) AS top",
        "count(*) AS n_total",
    )
    candidates = summary.select(
        F.inline("top").alias("movie_id", "est_count"), "n_total"
    )
    return candidates.where(F.col("est_count") >= threshold * F.col("n_total"))
