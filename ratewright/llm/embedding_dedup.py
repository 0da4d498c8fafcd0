"""Cluster near-duplicate embeddings: list-decode spherical-cap filters, join on their keys, verify candidates.

Exact duplicates are collapsed first. Two vectors are linked only if their cosine similarity, computed in
double precision, is at least ``min_cosine``. A pair at exactly that threshold is missed with probability
``miss_rate``, and closer pairs far less often. The number of filters grows with the dataset, so that
collisions between unrelated vectors stay equally rare at every scale.

Edge cases: vectors that are null, empty or zero, or contain a null or non-finite value, are never
linked, and neither are vectors of different dimensions. Rows with a null id are dropped. Rows that share
an id are deduplicated to the greatest vector in array order. Empty input produces empty output.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.arrays import from_lists, offsets_to_row_indices, to_list_array
from ratewright.llm.cap_filters import SphericalCapFilters
from ratewright.llm.key_join import (
    BLOCK_RECORDS,
    VerifyFn,
    group_exact_duplicates,
    link_on_shared_keys,
    propagate_to_duplicates,
)
from ratewright.llm.tasks import cache_per_worker
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import get_shuffle_partitions

MIN_COSINE = 0.95
MISS_RATE = 0.001
# Number of vectors sampled to estimate the centroid. The centroid tunes the filters but does not affect recall.
CENTROID_SAMPLE_SIZE = 2_048

_MIN_CENTROID_VECTORS = 32


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 1,
    block_records: int = BLOCK_RECORDS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each vector in ``(vec_id, embedding)``.

    ``n_links`` is the number of other vectors linked directly. ``component_id`` is the smallest id in
    the vector's connected component, and ``kept`` is true for the vector with that id.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("The cosine and the miss rate must lie between 0 and 1")
    spark = embeddings.sparkSession
    with_ids = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    ).dropna(subset=["id"])
    vectors = with_ids.groupBy("id").agg(F.max("embedding").alias("vector"))
    vectors = materialize(
        vectors.withColumn("fingerprint", _vector_fingerprint(F.col("vector")))
    )
    exact_groups = materialize(group_exact_duplicates(vectors))

    distinct_vectors = exact_groups.select("id", "n_copies").join(
        vectors.repartition(get_shuffle_partitions(spark), "id"), "id"
    )
    keys = _lsh_keys(
        spark,
        _estimate_centroids(vectors, exact_groups),
        exact_groups.count(),
        min_cosine,
        miss_rate,
        seed,
    ).alias("keys")
    records = materialize(
        distinct_vectors.select(
            "id", "n_copies", "vector", F.size("vector").alias("n_numbers"), keys
        )
    )
    linked = link_on_shared_keys(
        records, partial(_make_cosine_verifier, min_cosine=min_cosine), block_records
    )
    discard(records)
    components = propagate_to_duplicates(vectors.drop("vector"), exact_groups, linked)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _vector_fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is null, empty, zero or has a null or non-finite value."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    digest = F.struct(
        F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), digest)


def _estimate_centroids(
    vectors: DataFrame, exact_groups: DataFrame
) -> dict[int, np.ndarray]:
    """Return the mean unit vector for each dimensionality that is common in a sample of the distinct vectors."""
    sample_ids = (
        exact_groups.select("id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(CENTROID_SAMPLE_SIZE)
    )
    sample = (
        vectors.join(F.broadcast(sample_ids), "id", "left_semi")
        .select("id", "vector")
        .toArrow()
        .sort_by("id")
    )
    normalized, offsets = _normalize_vectors(sample["vector"])
    dimensions, counts = np.unique(np.diff(offsets), return_counts=True)
    return {
        dimension: _gather_rows(
            normalized, offsets[:-1][np.diff(offsets) == dimension], dimension
        ).mean(axis=0)
        for dimension in dimensions[counts >= _MIN_CENTROID_VECTORS].tolist()
    }


def _lsh_keys(
    spark: SparkSession, centroids: dict[int, np.ndarray], *settings: float
) -> Column:
    filters_by_dimension = cache_per_worker(
        spark,
        lambda: cache(
            lambda dimension: SphericalCapFilters(
                dimension, *settings, centroids.get(dimension)
            )
        ),
    )

    def compute_keys(vectors: pa.Array) -> pa.Array:
        normalized, offsets = _normalize_vectors(vectors)
        dimensions, rows, keys = np.diff(offsets), [], []
        for dimension in np.unique(dimensions).tolist():
            group_rows = np.flatnonzero(dimensions == dimension)
            matched_rows, group_keys = filters_by_dimension()(dimension).keys_of(
                _gather_rows(normalized, offsets[group_rows], dimension)
            )
            rows.append(group_rows[matched_rows])
            keys.append(group_keys)
        rows = np.concatenate(rows)
        order = np.argsort(rows, kind="stable")
        return to_list_array(
            np.concatenate(keys)[order],
            np.searchsorted(rows[order], np.arange(len(vectors) + 1)),
        )

    return F.arrow_udf(compute_keys, "array<long>")("vector")


def _make_cosine_verifier(tile: pa.Table, min_cosine: float) -> VerifyFn:
    normalized, offsets = _normalize_vectors(tile["vector"])
    dimensions = np.diff(offsets)

    def verify(row: int, candidates: np.ndarray, *_: np.ndarray) -> np.ndarray:
        query = normalized[offsets[row] : offsets[row + 1]]
        candidates = candidates[dimensions[candidates] == len(query)]
        return candidates[
            _gather_rows(normalized, offsets[candidates], len(query)) @ query
            >= min_cosine
        ]

    return verify


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_lists(vectors)
    values = values.astype(np.float64)
    row_indices = offsets_to_row_indices(offsets)
    # Scale by the largest absolute value first so that squaring does not overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    return (
        values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_indices],
        offsets,
    )


def _gather_rows(values: np.ndarray, starts: np.ndarray, dimension: int) -> np.ndarray:
    return values[starts[:, None] + np.arange(dimension)]
