"""Exact distinct user counts per movie label, with task size independent of input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.joins import find_skewed_keys, lookup_join
from ratewright.runtime.parallel import choose_bucket_count
from ratewright.runtime.scratch import materialize

ROWS_PER_TASK = 500_000

_PARTITIONS_PER_TASK = 4


def count_users_per_label(
    df: DataFrame, labels: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``(label, n_users)`` for the user-movie pairs in ``df``, given label arrays as ``(movie_id, labels)``.

    Rows are repartitioned by user before labels are exploded, so each task deduplicates only its own users.
    Very active users are salted across several tasks and counted once in the final aggregation.
    """
    pairs = df.select("user_id", "movie_id")
    n_partitions = choose_bucket_count(df.sparkSession, pairs.count(), rows_per_task)
    hot_keys = materialize(
        find_skewed_keys(pairs, ["user_id"], rows_per_task // _PARTITIONS_PER_TASK + 1)
    )
    labelled = lookup_join(pairs, labels, "movie_id", "inner", partitions=n_partitions)
    with_salt_counts = labelled.join(F.broadcast(hot_keys), "user_id", "left")
    salted = with_salt_counts.select(
        "user_id", "labels", F.pmod(F.xxhash64("movie_id"), "slices").alias("slice")
    )
    exploded = salted.repartition(n_partitions, "user_id", "slice").selectExpr(
        "user_id", "slice", "explode(labels) AS label"
    )
    hot_user = F.when(F.isnotnull("slice"), F.col("user_id")).alias("hot_user")
    counts = exploded.distinct().groupBy("label", hot_user).count()
    return counts.groupBy("label").agg(
        F.expr("sum(if(hot_user IS NULL, count, 1)) AS n_users")
    )
