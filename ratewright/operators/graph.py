"""Iterative algorithms on the bipartite graph of users and the movies they rated.

Every iteration is materialized to shared storage, and the loops run until convergence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.parallel import apply_to_buckets, register_pickle_by_value
from ratewright.runtime.scratch import discard, materialize

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000

_LABELS_SCHEMA = pa.schema([("vertex", pa.int64()), ("label", pa.int64())])
_OPPOSITE_KIND = {"user": "movie", "movie": "user"}


def find_bipartite_core(
    interactions: DataFrame, min_movies_per_user: int, min_users_per_movie: int
) -> DataFrame:
    """Find the largest subgraph in which every user and movie meets its minimum degree.

    Returns ``(kind, entity_id, degree)``. Each iteration removes the vertices below the minimum and
    decrements their neighbours' degrees. The edge list itself is never rewritten.
    """
    edges = materialize(interactions.select("user_id", "movie_id").distinct())
    min_degree = F.when(F.col("kind") == "user", min_movies_per_user).otherwise(
        min_users_per_movie
    )
    degrees = materialize(
        union_by_name(_count_degrees(edges, kind, 1) for kind in _OPPOSITE_KIND)
    )
    while not (
        pruned := materialize(degrees.where(F.col("degree") < min_degree))
    ).isEmpty():
        degree_updates = [degrees.where(F.col("degree") >= min_degree)]
        for kind, opposite_kind in _OPPOSITE_KIND.items():
            ids = pruned.where(F.col("kind") == kind).select(
                F.col("entity_id").alias(f"{kind}_id")
            )
            degree_updates.append(
                _count_degrees(
                    lookup_join(edges, ids, f"{kind}_id", "left_semi"),
                    opposite_kind,
                    -1,
                )
            )
        updated = (
            union_by_name(degree_updates)
            .groupBy("kind", "entity_id")
            .agg(
                F.sum("degree").alias("degree"),
                (F.max("degree") > 0).alias("is_member"),
            )
        )
        previous = degrees
        degrees = materialize(updated.where("is_member").drop("is_member"))
        discard(previous, pruned)
    discard(edges, pruned)
    return degrees


def find_movie_components(
    interactions: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the id (minimum ``movie_id``) and size of each movie's connected component.

    Each user is replaced by edges from their lowest movie id to their other movies. This preserves
    connectivity with at most one edge per rating, however active the user.
    """
    interactions = interactions.select("user_id", "movie_id")
    anchors = materialize(
        interactions.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges = lookup_join(interactions, anchors, "user_id").selectExpr(
        "anchor AS a", "movie_id AS b"
    )
    labels = connected_components(edges, edges_per_task)
    user_counts = union_by_name(
        [
            interactions.selectExpr("movie_id", "0 AS n_users"),
            anchors.selectExpr("anchor AS movie_id", "1 AS n_users"),
        ]
    )
    movies = materialize(
        user_counts.groupBy("movie_id")
        .agg(F.sum("n_users").alias("n_users"))
        .join(labels.withColumnRenamed("vertex", "movie_id"), "movie_id", "left")
        .withColumn("label", F.coalesce("label", "movie_id"))
    )
    components = movies.groupBy("label").agg(
        F.min("movie_id").alias("component_id"),
        F.count("*").alias("n_movies"),
        F.sum("n_users").alias("n_users"),
    )
    return lookup_join(movies.drop("n_users"), components, "label").drop("label")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(vertex, label)`` for the endpoints of the edges ``(a, b)``, ignoring self-loops.

    Each component is labelled with one of its vertices. Each iteration contracts every vertex into its
    highest-priority neighbour, based on degree. Ties are broken by a reseeded hash, so even a long path
    shrinks by a constant factor per iteration. Once at most ``edges_per_task`` edges remain, one task labels them.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        contractions.append(
            materialize(_find_max_degree_neighbours(edges, seed=len(contractions)))
        )
        previous = contracted = edges
        for endpoint in "ab":
            contracted = _relabel(
                contracted, endpoint, contractions[-1], keys_from=previous
            )
        edges = _normalize_edges(contracted)
        discard(previous)

    labels = materialize(
        apply_to_buckets(
            edges.withColumn("bucket", F.lit(0)),
            1,
            _label_remaining_edges,
            _LABELS_SCHEMA,
        )
    )
    discard(edges)
    for contraction in reversed(contractions):
        previous_labels = labels
        labels = materialize(_relabel(contraction, "label", labels))
        discard(contraction, previous_labels)
    return labels


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of an in-memory edge list and the minimum vertex in each one's component."""
    vertices, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(vertices))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return vertices, vertices[roots]


def _label_remaining_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())),
        schema=_LABELS_SCHEMA,
    )


def _count_degrees(edges: DataFrame, kind: str, sign: int) -> DataFrame:
    counts = edges.groupBy(F.col(f"{kind}_id").alias("entity_id")).count()
    return counts.select(
        F.lit(kind).alias("kind"), "entity_id", (F.col("count") * sign).alias("degree")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_max_degree_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the one with the highest ``floor(log2(degree))`` among itself and its neighbours."""
    directed_edges = union_by_name(
        [edges.toDF("vertex", "label"), edges.toDF("label", "vertex")]
    )
    priority = F.shiftleft(F.floor(F.log2("count")), 56) + F.shiftrightunsigned(
        F.xxhash64("label", F.lit(seed)), 8
    )
    priorities = (
        directed_edges.groupBy("label")
        .count()
        .select("label", priority.alias("strength"))
    )
    candidates = union_by_name(
        [
            lookup_join(directed_edges, priorities, "label"),
            priorities.withColumn("vertex", F.col("label")),
        ]
    )
    return candidates.groupBy("vertex").agg(
        F.max_by("label", "strength").alias("label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(
        df, labels.toDF(column, "new_label"), column, keys_from=keys_from
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
