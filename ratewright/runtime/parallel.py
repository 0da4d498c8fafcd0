"""Helpers for running independent Spark jobs concurrently and applying NumPy kernels to bounded buckets of rows."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.runtime.session import get_shuffle_partitions

MAX_CONCURRENT_JOBS = 6
# Approximate number of rows a task buffers before packing them into one Arrow IPC payload per bucket.
ROWS_BUNDLED_AT_ONCE = 1_000_000


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run ``jobs`` concurrently and return their results in order. The first failure is raised."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def choose_bucket_count(spark: SparkSession, work: int, work_per_bucket: int) -> int:
    """Return a bucket count that bounds the work per bucket and uses all cores if the workload is large enough."""
    min_buckets = work // work_per_bucket + 1
    max_useful_buckets = 8 * work // work_per_bucket + 1
    return max(
        min_buckets, min(max_useful_buckets, spark.sparkContext.defaultParallelism)
    )


def apply_to_buckets(
    rows: DataFrame,
    buckets: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``kernel`` once per value of the ``bucket`` column, which ranges from 0 to ``buckets - 1``.

    Buckets are assigned to partitions round-robin, because hash partitioning a few large groups leaves cores idle.
    """
    partitions = min(buckets, get_shuffle_partitions(rows.sparkSession))
    partitioned_df = rows.withColumn(
        "bucket", F.col("bucket").cast("int")
    ).repartitionById(partitions, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda table: kernel(table), from_arrow_schema(schema)
    )


def apply_to_packed_buckets(
    rows: DataFrame,
    partitions: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
    dealt: bool = False,
) -> DataFrame:
    """Call ``kernel`` once per value of the ``bucket`` column, which must not contain nulls.

    Rows are packed into compressed Arrow IPC payloads, so Spark does not shuffle or sort individual rows.
    Buckets are hash partitioned as in a bucketed table, or assigned round-robin if ``dealt`` is true.
    """
    # Packing is not worth the extra pass when the input fits in a single task.
    if partitions == 1:
        grouped = rows.repartition(1, "bucket").groupBy("bucket")
        return grouped.applyInArrow(
            lambda table: kernel(table), from_arrow_schema(schema)
        )

    def pack_by_bucket(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks().sort_by("bucket")
        bucket_ids, offsets, sizes = np.unique(
            table["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        payloads = []
        for offset, size in zip(offsets, sizes, strict=True):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), table.schema, options=options
            ) as writer:
                writer.write_table(table.slice(offset, size))
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {"bucket": bucket_ids.astype(np.int64), "bundle": payloads}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (
                n_buffered_rows := n_buffered_rows + len(batch)
            ) >= ROWS_BUNDLED_AT_ONCE:
                yield pack_by_bucket(pa.Table.from_batches(buffer))
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield pack_by_bucket(pa.Table.from_batches(buffer))

    def unpack_and_apply(packed_table: pa.Table) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(payload.as_py(), options=options).read_all()
            for payload in packed_table["bundle"]
        ]
        return kernel(pa.concat_tables(tables).combine_chunks())

    packed_df = rows.mapInArrow(pack_batches, "bucket bigint, bundle binary")
    if dealt:
        packed_df = packed_df.withColumn(
            "bucket", F.col("bucket").cast("int")
        ).repartitionById(partitions, "bucket")
    else:
        packed_df = packed_df.repartition(partitions, "bucket")
    return packed_df.groupBy("bucket").applyInArrow(
        unpack_and_apply, from_arrow_schema(schema)
    )
