"""Incrementally update stored tables as new batches of raw lines are delivered.

Each job initializes its table on the first run and is safe to rerun at any time. An interrupted
run leaves the table at the last committed batch. Each batch is applied exactly once, even if it
is redelivered, and is rejected if its contents have changed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.features import decode_recency_key, recency_key
from ratewright.functions.statistics import regularized_bias, sums
from ratewright.models.additive import DEFAULT_PENALTY
from ratewright.operators.enrichment import compute_global_mean, filter_rated
from ratewright.operators.joins import lookup_join
from ratewright.plans.ingestion import parse_movies, parse_ratings
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize
from ratewright.sources.dataset import RATING_COLUMNS
from ratewright.sources.lines import list_batches, read_lines, register_batches
from ratewright.sources.table import KeyedTable, Table

_PAIR_KEY = ["user_id", "movie_id"]


def diff_delivery(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``status``: ``same`` if the row exists, ``changed`` if only its user-movie pair does, else ``new``.

    The existing ratings are joined only once, to find the small subset matching an incoming pair.
    """
    overlap = lookup_join(
        existing.select(*RATING_COLUMNS),
        incoming.select(*_PAIR_KEY).distinct(),
        _PAIR_KEY,
        "left_semi",
    )
    matched_rows = materialize(overlap.distinct()).withColumn("has_row", F.lit(True))
    matched_pairs = (
        matched_rows.select(*_PAIR_KEY).distinct().withColumn("has_pair", F.lit(True))
    )
    flagged = lookup_join(
        lookup_join(incoming, matched_pairs, _PAIR_KEY),
        matched_rows,
        RATING_COLUMNS,
        keys_from=incoming,
    )
    status = (
        F.when(F.col("has_row"), "same")
        .when(F.col("has_pair"), "changed")
        .otherwise("new")
    )
    return flagged.select(*incoming.columns, status.alias("status"))


def merge_rating_delivery(history: DataFrame, delivery: str, output: str) -> DataFrame:
    """Upsert each new batch into ``latest_ratings``, which holds one rating per user and movie.

    Keeps the latest rating, breaking same-second ties by the higher rating, so late-arriving data never
    overwrites a newer rating. ``outcome`` is relative to ``history``: ``kept``, ``updated`` or ``inserted``.
    """
    table = KeyedTable(
        history.sparkSession, f"{output}/latest_ratings", _get_latest_per_pair
    )
    if not table.exists():
        table.replace(
            _get_latest_per_pair(
                filter_rated(history).withColumn("outcome", F.lit("kept"))
            )
        )
    return _upsert_batches(
        table, delivery, lambda batch: batch.withColumn("outcome", F.lit("inserted"))
    )


def refresh_movie_effects(
    history: DataFrame, delivery: str, output: str, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add each new batch to ``movie_totals``, and return each movie's old and new effect.

    The effects only need a count and a sum per movie, so ``history`` is read on the first run only.
    New batches also shift the global mean, which changes the effects of movies without new ratings.
    """
    table = KeyedTable(history.sparkSession, f"{output}/movie_totals", _sum_by_movie)
    if not table.exists():
        initial_rows = filter_rated(history).selectExpr(
            "movie_id", "1 AS n_old", "rating AS total_old", "1 AS n", "rating AS total"
        )
        table.replace(_sum_by_movie(initial_rows))
    totals = _upsert_batches(
        table,
        delivery,
        lambda batch: batch.selectExpr(
            "movie_id", "0 AS n_old", "0D AS total_old", "1 AS n", "rating AS total"
        ),
    )
    (_, old_mu), (_, new_mu) = compute_global_mean(
        totals, "total_old", "n_old"
    ), compute_global_mean(totals)
    return totals.select(
        "movie_id",
        "n_old",
        (F.col("n") - F.col("n_old")).alias("n_added"),
        F.when(
            F.col("n_old") > 0, regularized_bias(old_mu, lam, "total_old", "n_old")
        ).alias("old_effect"),
        regularized_bias(new_mu, lam).alias("new_effect"),
    )


def merge_movie_delivery(movies: DataFrame, delivery: str, output: str) -> DataFrame:
    """Upsert a delivery into ``catalogue``, which is initialized from ``movies``. No rows are deleted.

    ``outcome`` is relative to the catalogue before this merge: ``inserted``, ``updated``,
    ``unchanged``, or ``kept`` for a movie absent from the delivery.
    """
    spark = movies.sparkSession
    table = Table(spark, f"{output}/catalogue")
    if not table.exists():
        table.replace(
            movies.selectExpr("movie_id", "title", "genres", "'kept' AS outcome")
        )
    parsed = parse_movies(read_lines(spark, delivery))
    Table(spark, f"{output}/catalogue_quarantine").replace(parsed.quarantined)

    existing = table.read().select("movie_id", F.struct("title", "genres").alias("old"))
    incoming = parsed.accepted.select(
        "movie_id", F.struct("title", "genres").alias("new")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    attributes = F.coalesce("new", "old")
    merged = existing.join(incoming, "movie_id", "full").select(
        "movie_id",
        attributes["title"].alias("title"),
        attributes["genres"].alias("genres"),
        outcome.alias("outcome"),
    )
    return table.replace(merged)


def _upsert_batches(
    table: KeyedTable, delivery: str, transform_batch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert unprocessed batches into the table and quarantine their malformed lines."""
    spark = table.spark
    quarantine = Table(spark, f"{table.path}_quarantine")
    batches = list_batches(spark, delivery)
    register_batches(spark, batches, f"{table.path}/_batches")
    for batch_no, paths in batches.items():
        if not (table.has_batch(batch_no) and quarantine.has_batch(batch_no)):
            parsed = parse_ratings(read_lines(spark, *paths))
            run_in_parallel(
                spark,
                partial(table.upsert, transform_batch(parsed.accepted), batch_no),
                partial(quarantine.append, parsed.quarantined, batch_no),
            )
    table.compact()
    return table.read()


def _get_latest_per_pair(rows: DataFrame) -> DataFrame:
    # The lowest bit flags rows from the initial load, so they take precedence over incoming duplicates.
    rank = recency_key(F.col("ts"), F.col("rating")) * 2 + (
        F.col("outcome") == "kept"
    ).cast("int")
    latest = rows.groupBy(*_PAIR_KEY).agg(
        F.max(rank).alias("rank"), F.expr("every(outcome = 'inserted') AS is_new")
    )
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("rank") % 2 == 1, "kept")
        .otherwise("updated")
    )
    return latest.select(
        *_PAIR_KEY,
        *decode_recency_key(F.shiftright("rank", 1)),
        outcome.alias("outcome"),
    )


def _sum_by_movie(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id").agg(*sums("n_old", "total_old", "n", "total"))
