"""Default Spark settings and helpers for inspecting or configuring a caller-provided session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock, RLock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Minimum split size for file scans. Spark's default of 4 MB would hold 600,000 ratings.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs repeat the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MIN_BYTES_PER_TASK = 512 << 10

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_settings_lock = RLock()
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also run without these defaults."""
    builder = SparkSession.builder.appName("ratewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block, one thread at a time, and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session configures it explicitly.

    Otherwise shuffle files remain until the driver runs garbage collection. Safe to use from concurrent threads.
    """
    with _cleanup_lock:
        if (
            owns_setting := spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@contextmanager
def narrow_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only for this thread's jobs in the block, unless the session sets a byte limit.

    Otherwise Spark checks the batch size after every row, which costs more than the conversion for narrow numeric rows.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_limit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources ``df`` reads, from plan statistics and without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = get_source_bytes(df)
    if (
        n_bytes < MIN_BYTES_PER_TASK
        or 2 * n_bytes
        >= n_cores * _get_sql_conf(df.sparkSession).filesOpenCostInBytes()
    ):
        return df
    return df.repartition(min(n_cores, n_bytes // MIN_BYTES_PER_TASK + 1))


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the JVM ``SQLConf``, which gives sizes in bytes where ``spark.conf`` gives strings such as ``10MB``."""
    return spark._jsparkSession.sessionState().conf()
