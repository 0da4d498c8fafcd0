"""Running totals per key in Spark's keyed state, seeded once from a table.

A micro-batch looks up the totals for its own keys without scanning the rest of the state. Keys are hashed into
*shards* of a few hundred, each stored as a single state entry, so NumPy can update many keys per call.

Each task pre-aggregates its events by key and sends only the partial sums to the shards, so even a hot key with
a third of the events sends one row per Arrow batch. The events themselves go to evenly distributed, stateless
*pass-through groups*. Reading them in a second branch of the plan would duplicate any upstream state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratewright.runtime.parallel import register_pickle_by_value
from ratewright.runtime.session import get_shuffle_partitions
from ratewright.sources.table import Table

register_pickle_by_value(__name__)

KEYS_PER_STATE_SHARD = 512

# Groups are hash-partitioned across tasks, so use several per task to balance the load.
_GROUPS_PER_TASK = 4
_EVENT, _SEED, _SUM, _PAST = range(4)
# All four row kinds share this schema. No column may be null, or pandas would round 64-bit ids to floats.
_ROW_SCHEMA = "key bigint, n bigint, total double, time bigint, id bigint, payload double, kind int"
_TOTALS_DTYPE = np.dtype(
    [("key", "<i8"), ("n", "<i8"), ("total", "<f8"), ("time", "<i8"), ("id", "<i8")]
)
_MIN_POSITION = -(2**63)


class RunningTotals:
    """Tracks the event count, sum and latest ``(time, id)`` per key. The initial totals are stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._start = Table(spark, path)

    def seed(self, totals: DataFrame, expected_keys: int = 0) -> None:
        """Store the initial ``(key, n, total)``. Later calls for the same path are no-ops, so restarts are safe.

        This permanently sets the shard count, sized for the larger of the given key count and ``expected_keys``.
        """
        if self._start.exists():
            return
        required_shards = max(totals.count(), expected_keys) // KEYS_PER_STATE_SHARD
        n_shards = max(
            required_shards,
            _GROUPS_PER_TASK * get_shuffle_partitions(totals.sparkSession),
        )
        self._start.replace(
            totals.selectExpr("bigint(key)", "bigint(n)", "double(total)"),
            shelves=n_shards,
        )

    def track(self, events: DataFrame) -> DataFrame:
        """Aggregate a stream of non-null ``(key, time, id, value, payload)``. Pass each output batch to ``split``."""
        spark = events.sparkSession
        snapshot = self._start.snapshot()
        # This source has no per-trigger limit, so it is read entirely in the first micro-batch.
        seeds = spark.readStream.schema(snapshot.schema).parquet(*snapshot.folders)
        seeds = seeds.select(
            "*", *map(F.lit, (_MIN_POSITION, _MIN_POSITION, 0.0, _SEED))
        )
        event_rows = events.selectExpr(
            "key",
            "1L AS n",
            "value AS total",
            "time",
            "id",
            "payload",
            f"{_EVENT} AS kind",
        )

        passthrough_id = -1 - F.pmod(
            F.xxhash64("id"), _GROUPS_PER_TASK * get_shuffle_partitions(spark)
        )
        shard_id = F.pmod(F.xxhash64("key"), snapshot.properties["shelves"])
        rows = event_rows.mapInPandas(_append_partial_sums, _ROW_SCHEMA).union(seeds)
        groups = rows.withColumn(
            "place", F.when(F.col("kind") == _EVENT, passthrough_id).otherwise(shard_id)
        ).groupBy("place")
        return groups.applyInPandasWithState(
            _process_state_group,
            _ROW_SCHEMA,
            "totals binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    @staticmethod
    def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch into events ``(key, position, value, payload)`` and prior totals ``(key, n, total, last)``.

        ``position`` and ``last`` are structs of ``time`` and ``id``. Keys first seen in this batch have no prior totals.
        """
        events, prior_totals = (
            batch.where(F.col("kind") == kind) for kind in (_EVENT, _PAST)
        )
        return (
            events.selectExpr(
                "key", "struct(time, id) AS position", "total AS value", "payload"
            ),
            prior_totals.selectExpr("key", "n", "total", "struct(time, id) AS last"),
        )


def _append_partial_sums(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for events in chunks:
        yield events
        yield _totals_to_rows(_merge_totals(_rows_to_totals(events)), _SUM)


def _process_state_group(
    place: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Forward pass-through events, or merge partial sums into a shard and emit the prior totals of their keys."""
    if place[0] < 0:
        yield from (events.drop(columns="place") for events in chunks)
        return
    prior = np.frombuffer(state.get[0] if state.exists else b"", _TOTALS_DTYPE)
    deltas = np.empty(0, _TOTALS_DTYPE)
    for chunk in chunks:
        totals = _rows_to_totals(chunk)
        is_seed = chunk["kind"].to_numpy() == _SEED
        prior = np.append(prior, totals[is_seed])
        deltas = _merge_totals(deltas, totals[~is_seed])
    state.update((_merge_totals(prior, deltas).tobytes(),))
    yield _totals_to_rows(
        _merge_totals(prior[np.isin(prior["key"], deltas["key"])]), _PAST
    )


def _merge_totals(*partials: np.ndarray) -> np.ndarray:
    """Merge partial totals into one entry per key, summing ``n`` and ``total`` and keeping the latest position."""
    totals = np.concatenate(partials)
    totals = totals[np.lexsort((totals["id"], totals["time"], totals["key"]))]
    _, starts, counts = np.unique(totals["key"], return_index=True, return_counts=True)
    merged = totals[starts + counts - 1]
    for name in ("n", "total"):
        merged[name] = np.add.reduceat(totals[name], starts)
    return merged


def _rows_to_totals(rows: pd.DataFrame) -> np.ndarray:
    totals = np.empty(len(rows), _TOTALS_DTYPE)
    for name in _TOTALS_DTYPE.names:
        totals[name] = rows[name].to_numpy()
    return totals


def _totals_to_rows(totals: np.ndarray, kind: int) -> pd.DataFrame:
    return pd.DataFrame(
        {
            **{name: totals[name] for name in _TOTALS_DTYPE.names},
            "payload": 0.0,
            "kind": np.int32(kind),
        }
    )
