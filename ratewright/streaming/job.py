"""Base class for streaming jobs: checkpointing, triggers and exactly-once output.

Spark's checkpoint records which files belong to each micro-batch, and a ``Table`` commits each
batch ID only once. Replaying a batch after a restart therefore neither loses nor duplicates rows.
The checkpoint is stored in the job's output folder, next to the tables that depend on its batch IDs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.runtime.files import Location
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.runtime.session import session_settings, get_shuffle_partitions
from ratewright.sources.table import KeyedTable, Table

# State is kept off-heap in RocksDB, and each batch uploads only its changelog to the checkpoint.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # State eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_INITIAL_BATCH_ID = -1


class StreamJob(ABC):
    """A streaming query that reads files from ``inbox`` and maintains tables under ``output``.

    Subclasses set ``table_name`` for their main table, and define ``merge`` if that table takes upserts.
    ``source_options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit micro-batch size.
    """

    table_name: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, **source_options: object
    ):
        self.spark = spark
        self.inbox = str(inbox)
        self.output = str(output)
        self.source_options = source_options
        path = f"{output}/{self.table_name}"
        self.table = (
            KeyedTable(spark, path, self.merge) if self.merge else Table(spark, path)
        )
        self._checkpoint = f"{output}/_checkpoint"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch. Safe to call while the job is running."""
        return self.table.read()

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the query with a Spark trigger, such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the shuffle partition count and cannot change after the first start.
        """
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_stored)
        )
        writer = writer.option("checkpointLocation", self._checkpoint)
        n_partitions = str(state_partitions or get_shuffle_partitions(self.spark))
        with session_settings(
            self.spark,
            {**STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": n_partitions},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process every file that has arrived since the last run, and stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def has_run(self) -> bool:
        return Location(self.spark, self._checkpoint).exists()

    def create_tables(self) -> None:
        """Create empty output tables so that they can be read before any file has arrived."""
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.stream().schema
        ]
        self._write_stored(self.spark.range(0).select(*columns), _INITIAL_BATCH_ID)

    def _parquet_stream(self, folder: str, schema: str) -> DataFrame:
        Location(self.spark, folder).make_folder()
        reader = self.spark.readStream.schema(schema)
        return reader.options(recursiveFileLookup=True, **self.source_options).parquet(
            folder
        )

    def _write_stored(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing evaluates the batch exactly once and commits its state, even if its output is already written.
        # It also lets ``write`` run as a batch job with a known input size and adaptive query execution.
        with transient_scratch():
            self.write(materialize(batch_df), batch_id)
