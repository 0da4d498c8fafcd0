"""Run NumPy kernels over texts inside Spark tasks with bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.arrays import get_byte_buffers, run_start_mask
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import session_settings

# Approximate input size per kernel call. A single longer text is never split.
SLICE_BYTES = 2 << 20

_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` for consecutive slices of whole texts. Nulls become empty strings."""
    texts = texts.fill_null("")
    _, offsets = get_byte_buffers(texts)
    slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES)).tolist()
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield slice(start, end), texts[start:end]


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It receives size-bounded slices without nulls and must return one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, text_slice in iter_text_slices(texts):
                yield kernel(text_slice)

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    return kernel_udf((F.col(text) if isinstance(text, str) else text).cast("string"))


def materialize_low_memory(df: DataFrame) -> DataFrame:
    """Materialize an expensive step using small Arrow batches, and clean up its shuffle files on completion."""
    with session_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(df)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``factory(*args)`` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data whose size does not grow with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            _release_freed_memory()
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and their allocators retain memory from earlier stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
