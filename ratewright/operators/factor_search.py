"""Exact top-k search for each user's unseen movies under a factor model, without scoring every pair.

A movie's score is its ``effect`` plus the inner product of its ``factors`` with the user's. By
the Cauchy-Schwarz inequality that is at most ``effect + radius * |factors|`` for any user whose
factor norm is at most ``radius``. The catalogue is scanned in broadcast blocks, starting with the
movies whose upper bound is among the highest at some radius. Each block can raise a user's ``k``-th
best score, and the user's search stops once that exceeds the upper bound of every remaining movie.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.vectors import norm, array_literal
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.ranking import with_row_number
from ratewright.runtime.parallel import register_pickle_by_value
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import get_shuffle_partitions

register_pickle_by_value(__name__)

# Number of movies in the first block. Each later block is four times as large, up to MAX_BLOCK_MOVIES.
SHORTLIST = 16_384
MAX_BLOCK_MOVIES = 131_072

# Users are bucketed by factor norm into this many radii. Each radius has its own sort order for a block.
_RADII = 24
_SCORES_PER_STEP = 100_000
_SAMPLED_MOVIES = 50_000
_TIERS = 200
_LISTS = {"movie_ids": "array<bigint>", "scores": "array<double>"}


def top_k_unseen_by_factors(
    users: DataFrame,
    seen: DataFrame,
    movies: DataFrame,
    rank: int,
    k: int,
    shortlist: int = SHORTLIST,
) -> DataFrame:
    """Return ``(user_id, place, movie_id, score)`` for up to ``k`` unseen movies per user, breaking ties by lower id.

    ``users`` and ``movies`` have the schema ``(<id>, effect, factors)``. The returned score includes the user's effect.
    """
    factor_norm = norm("factors", rank)
    (max_norm,) = users.agg(F.max(factor_norm)).first()
    step = (max_norm or 1.0) / (_RADII - 1)
    tiered = materialize(_with_tiers(movies.withColumn("length", factor_norm), step))
    catalogue = materialize(
        with_row_number(tiered, ["tier", "movie_id"], "slot").drop("tier")
    )
    empty_lists = {name: F.array().cast(sql_type) for name, sql_type in _LISTS.items()}
    pending = users.withColumns(
        {"level": F.ceil(factor_norm / step).cast("int"), **empty_lists}
    )

    completed, offset, block_size = [], 0, shortlist
    while True:
        block = catalogue.withColumn("slot", F.col("slot") - offset).where(
            F.col("slot").between(1, block_size)
        )
        offset = offset + block_size
        block_size = min(4 * block_size, MAX_BLOCK_MOVIES)
        is_final = _is_top_k_final(catalogue.where(F.col("slot") > offset), k, step)
        top_k = _with_block(pending, seen, block, rank, k, step, is_final)
        completed.append(top_k.where(is_final))
        if (pending := top_k.where(~is_final)).isEmpty():
            break
        # Materialize the ids separately so Spark has an accurate size estimate and can broadcast a small set.
        pending_seen = lookup_join(
            seen, materialize(pending.select("user_id")), "user_id", "left_semi"
        )
        seen = materialize(pending_seen.select("user_id", "movie_id"))
    exploded = union_by_name(completed).select(
        "user_id", "effect", "scores", F.posexplode("movie_ids").alias("at", "movie_id")
    )
    return exploded.selectExpr(
        "user_id", "at + 1 AS place", "movie_id", "effect + scores[at] AS score"
    )


def _with_tiers(movies: DataFrame, step: float) -> DataFrame:
    """Add ``tier``, which is low if the upper bound on a movie's score is among the highest at some radius.

    Tier boundaries are estimated from a sample. They affect only the scan order, never the results.
    """
    sample = (
        movies.select("effect", "length")
        .orderBy(F.xxhash64("movie_id"))
        .limit(_SAMPLED_MOVIES)
        .toArrow()
    )
    if not len(sample):
        return movies.withColumn("tier", F.lit(0))
    radii = step * np.arange(_RADII)[:, None]
    sample_bounds = sample["effect"].to_numpy() + radii * sample["length"].to_numpy()
    tier_boundaries = np.quantile(
        -sample_bounds, np.geomspace(1 / len(sample), 1, _TIERS), axis=1
    ).T

    def assign_tier(effect: pa.Array, factor_norm: pa.Array) -> pa.Array:
        bounds = effect.to_numpy() + radii * factor_norm.to_numpy()
        return pa.array(
            np.min(list(map(np.searchsorted, tier_boundaries, -bounds)), axis=0)
        )

    return movies.withColumn(
        "tier", F.arrow_udf(assign_tier, "bigint")("effect", "length")
    )


def _is_top_k_final(remaining_movies: DataFrame, k: int, step: float) -> Column:
    """Return a predicate that is true when none of ``remaining_movies`` can enter a user's top ``k``."""
    levels = remaining_movies.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_RADII)))
    )
    bounds = sorted(
        levels.groupBy("level")
        .agg(F.max(F.expr(f"effect + level * {step!r}D * length")))
        .collect()
    )
    if not bounds:
        return F.lit(True)
    upper_bound = F.get(array_literal(bound for _, bound in bounds), "level")
    return F.coalesce(F.get("scores", k - 1) > upper_bound, F.lit(False))


def _with_block(
    users: DataFrame,
    seen: DataFrame,
    block: DataFrame,
    rank: int,
    k: int,
    step: float,
    settled: Column,
) -> DataFrame:
    """Merge the best unseen movies in ``block`` into each user's top-k lists and materialize the result.

    Users that match ``settled`` after the merge no longer need their factors, so these are set to null.
    """
    spark = users.sparkSession
    broadcast_block = spark.sparkContext.broadcast(block.toArrow().sort_by("slot"))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_sorted_block = lru_cache(maxsize=1)(
            partial(_MovieBlock, broadcast_block.value, rank, k)
        )
        for batch in batches:
            levels = batch["level"].to_numpy()
            current_top_k = [batch[name].flatten().to_numpy() for name in _LISTS]
            candidates = [
                (batch["scores"].value_parent_indices().to_numpy(), *current_top_k)
            ]
            for level in np.unique(levels):
                candidates += get_sorted_block(level * step).contenders(
                    batch, np.flatnonzero(levels == level)
                )
            yield _with_top_k_lists(
                batch.select(user_cols),
                k,
                *map(np.concatenate, zip(*candidates, strict=True)),
            )

    user_cols = users.drop(*_LISTS).columns
    schema = ", ".join(
        [users.select(user_cols).schema.toDDL(), *map(" ".join, _LISTS.items())]
    )
    slots = F.broadcast(block.select("movie_id", "slot"))
    seen_slots = (
        seen.join(slots, "movie_id")
        .groupBy("user_id")
        .agg(F.collect_set("slot").alias("seen"))
    )
    prepared = users.repartition(get_shuffle_partitions(spark), "user_id").join(
        seen_slots, "user_id", "left"
    )
    prepared = prepared.withColumn(
        "to_beat", F.coalesce(F.get("scores", k - 1), F.lit(-math.inf))
    )
    merged = prepared.sortWithinPartitions("level").mapInArrow(score_partition, schema)
    top_k = materialize(
        merged.withColumn("factors", F.when(~settled, F.col("factors")))
    )
    broadcast_block.unpersist()
    return top_k


class _MovieBlock:
    """A block of movies sorted by descending score upper bound, for users with a factor norm up to ``radius``."""

    def __init__(self, movies: pa.Table, rank: int, k: int, radius: float):
        effects = movies["effect"].to_numpy()
        factors = (
            movies["factors"].combine_chunks().flatten().to_numpy().reshape(-1, rank)
        )
        bounds = effects + radius * np.linalg.norm(factors, axis=1)
        order = np.argsort(-bounds)
        self._rank, self._k = rank, k
        self._ids = movies["movie_id"].to_numpy()[order]
        self._bounds = bounds[order]
        self._effects = effects[order]
        self._factors = factors[order]
        self._position_of_slot = np.argsort(order)

    def contenders(
        self, users: pa.RecordBatch, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate (row index, movie id, score) arrays covering the top ``k`` for the given ``rows`` of ``users``.

        Movies are scored in non-overlapping chunks of growing size, until no remaining movie can enter the top ``k``.
        """
        users = users.select(["factors", "seen", "to_beat"]).take(rows)
        factors = users["factors"].flatten().to_numpy().reshape(-1, self._rank)
        seen_users = users["seen"].value_parent_indices().to_numpy()
        seen_positions = self._position_of_slot[users["seen"].flatten().to_numpy() - 1]
        threshold = users["to_beat"].to_numpy().copy()
        top_scores = np.full((len(rows), self._k), -math.inf)
        start, pending = 0, np.arange(len(rows))
        while start < len(self._ids) and len(
            pending := pending[threshold[pending] <= self._bounds[start]]
        ):
            end = max(16 * self._k, 2 * start)
            in_chunk = (
                (seen_positions >= start)
                & (seen_positions < end)
                & np.isin(seen_users, pending)
            )
            mask_users = seen_users[in_chunk]
            mask_offsets = seen_positions[in_chunk] - start
            n_batches = min(
                len(pending), len(pending) * (end - start) // _SCORES_PER_STEP + 1
            )
            for user_batch in np.array_split(pending, n_batches):
                scores = factors[user_batch] @ self._factors[start:end].T
                scores += self._effects[start:end]
                batch_slice = slice(
                    *np.searchsorted(mask_users, [user_batch[0], user_batch[-1] + 1])
                )
                scores[
                    np.searchsorted(user_batch, mask_users[batch_slice]),
                    mask_offsets[batch_slice],
                ] = -math.inf
                meets_threshold = scores.max(axis=1) >= threshold[user_batch]
                improved = user_batch[meets_threshold]
                scores = scores[meets_threshold]
                top_scores[improved] = np.partition(
                    np.hstack([top_scores[improved], scores]), -self._k, axis=1
                )[:, -self._k :]
                threshold[improved] = np.maximum(
                    threshold[improved], top_scores[improved, 0]
                )
                row, position = np.nonzero(scores >= threshold[improved, None])
                yield rows[improved[row]], self._ids[start + position], scores[
                    row, position
                ]
            start = end


def _with_top_k_lists(
    users: pa.RecordBatch, k: int, row: np.ndarray, movie: np.ndarray, score: np.ndarray
) -> pa.RecordBatch:
    """Collect each user's top ``k`` unseen candidates into the list columns ``movie_ids`` and ``scores``."""
    order = np.lexsort((movie, -score, row))
    rank_within_user = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    top_k_indices = order[(rank_within_user < k) & (score[order] > -math.inf)]
    offsets = np.searchsorted(row[top_k_indices], np.arange(len(users) + 1)).astype(
        np.int32
    )
    users = users.append_column(
        "movie_ids", pa.ListArray.from_arrays(offsets, movie[top_k_indices])
    )
    return users.append_column(
        "scores", pa.ListArray.from_arrays(offsets, score[top_k_indices])
    )
