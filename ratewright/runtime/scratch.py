"""Helpers for materializing intermediate results on shared storage so they survive executor loss.

All scratch data is stored under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from ratewright.runtime.files import Location
from ratewright.runtime.session import shuffles_removed

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_DIR_NAME = f"ratewright-{uuid.uuid4().hex}"
_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
_transient_frames: ContextVar[list[DataFrame] | None] = ContextVar(
    "transient", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_dir(spark)}/{_RUN_DIR_NAME}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return str(output) if output else new_scratch_dir(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and return it with its lineage truncated.

    It is written as Parquet, so later reads prune columns and the planner sees its actual size.
    """

    def write_and_read(path: str) -> DataFrame:
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    return materialize_with(frame.sparkSession, write_and_read)


def materialize_with(
    spark: SparkSession, write_and_read: Callable[[str], DataFrame]
) -> DataFrame:
    """Like ``materialize``, but ``write_and_read`` writes to a new directory in a custom layout and reads it back."""
    path = new_scratch_dir(spark, "step")
    with shuffles_removed(spark):
        return _register_storage_paths(write_and_read(path), [path])


def transfer_storage_ownership(frame: DataFrame, *sources: DataFrame) -> DataFrame:
    """Make ``frame`` own the storage of the materialized ``sources`` it reads, so discarding it deletes their files."""
    return _register_storage_paths(
        frame,
        [path for source in sources for path in _materialized_paths.pop(source, [])],
    )


def _register_storage_paths(frame: DataFrame, paths: list[str]) -> DataFrame:
    _materialized_paths[frame] = paths
    if (transient_frames := _transient_frames.get()) is not None:
        transient_frames.append(frame)
    return frame


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Discard all DataFrames materialized inside the block or decorated function on exit."""
    frames: list[DataFrame] = []
    token = _transient_frames.set(frames)
    try:
        yield
    finally:
        _transient_frames.reset(token)
        discard(*frames)


def discard(*frames: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. Other DataFrames are ignored."""
    for frame in frames:
        for path in _materialized_paths.pop(frame, []):
            Location(frame.sparkSession, path).remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    Location(spark, f"{get_shared_dir(spark)}/{_RUN_DIR_NAME}").remove()


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` rather than truncating it beyond ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows
