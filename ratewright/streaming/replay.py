"""Backfill a streaming job by replaying stored tables as newly arriving files."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.runtime.files import Location
from ratewright.runtime.session import get_source_bytes
from ratewright.sources.lines import write_lines
from ratewright.streaming.job import StreamJob

DEFAULT_ARRIVAL_COUNT = 3
MIN_FILES_PER_ARRIVAL = 3
SOURCE_BYTES_PER_FILE = 128 << 20
# Maximum micro-batch input per state partition, unless the job sets its own limit.
BATCH_BYTES_PER_STATE_PARTITION = 16 << 20
SOURCE_BYTES_PER_STATE_PARTITION = 256 << 20
MAX_STATE_PARTITIONS = 20_000


@dataclass(frozen=True)
class Arrival:
    """Rows that land in an input folder together, and the function that writes them as files."""

    rows: DataFrame
    inbox: str
    write: Callable[[DataFrame, str], object]

    def land(self) -> None:
        self.write(self.rows, f"{self.inbox}/arrival-{uuid.uuid4().hex[:12]}")


def replay(job: StreamJob, *sources: Sequence[Arrival]) -> DataFrame:
    """Write the next arrival of each source and run ``job`` on it, until all sources are exhausted.

    The job is stopped while files are written, so it never reads a partial arrival. Its output folder
    must be new, as a second replay would redeliver every row. Upserts are compacted at the end.
    """
    if job.has_run():
        raise FileExistsError(
            f"A replay needs a new output folder, but a job has already run in {job.output}"
        )
    if not any(sources):
        job.create_tables()
    target_partitions = (
        sum(get_source_bytes(source[0].rows) for source in sources if source)
        // SOURCE_BYTES_PER_STATE_PARTITION
    )
    state_partitions = max(
        job.spark.sparkContext.defaultParallelism,
        min(target_partitions, MAX_STATE_PARTITIONS),
    )
    if "maxFilesPerTrigger" not in job.source_options:
        job.source_options.setdefault(
            "maxBytesPerTrigger", state_partitions * BATCH_BYTES_PER_STATE_PARTITION
        )
    for arrivals in zip_longest(*sources):
        for arrival in filter(None, arrivals):
            arrival.land()
        job.catch_up(state_partitions)
    if job.merge:
        job.table.compact()
    return job.result()


def build_row_arrivals(
    rows: DataFrame,
    time_col: Column,
    inbox: str,
    n_arrivals: int = DEFAULT_ARRIVAL_COUNT,
) -> list[Arrival]:
    """Split ``rows`` into Parquet arrivals by equal-width ranges of the integer column ``time_col``."""
    return [
        Arrival(chunk_df, inbox, _write_parquet)
        for chunk_df in _split_by_time_range(rows, time_col, n_arrivals)
    ]


def build_feed_arrivals(
    feed: DataFrame, inbox: str, n_arrivals: int = DEFAULT_ARRIVAL_COUNT
) -> list[Arrival]:
    """Split a stored feed into arrivals whose files are read in order of ``received_at`` and ``event_id``."""
    n_files = max(
        MIN_FILES_PER_ARRIVAL,
        get_source_bytes(feed) // n_arrivals // SOURCE_BYTES_PER_FILE,
    )
    write_fn = partial(
        _write_ordered_files, order=["received_at", "event_id"], files=n_files
    )
    return [
        Arrival(chunk_df, inbox, write_fn)
        for chunk_df in _split_by_time_range(
            feed, F.unix_micros("received_at"), n_arrivals
        )
    ]


def build_line_arrivals(
    lines: DataFrame, inbox: str, n_arrivals: int = DEFAULT_ARRIVAL_COUNT
) -> list[Arrival]:
    """Split ``(batch_no, line)`` rows into text file arrivals, ordered by batch number."""
    return [
        Arrival(chunk_df, inbox, write_lines)
        for chunk_df in _split_by_time_range(lines, F.col("batch_no"), n_arrivals)
    ]


def _split_by_time_range(
    rows: DataFrame, time_col: Column, n_ranges: int
) -> list[DataFrame]:
    min_time, max_time = rows.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    width = (max_time - min_time) // n_ranges + 1
    return [
        rows.where(time_col.between(start, start + width - 1))
        for start in range(min_time, max_time + 1, width)
    ]


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _write_ordered_files(
    rows: DataFrame, folder: str, order: Sequence[str], files: int
) -> None:
    """Write files range-partitioned by ``order``.

    Spark picks up files by modification time, so assign increasing times later than any file in the input folder.
    """
    spark = rows.sparkSession
    rows.repartitionByRange(files, *order).write.parquet(folder)
    part_files = [
        name for name in Location(spark, folder).children() if name.startswith("part-")
    ]
    latest_mtime = (
        max(
            mtime_ms
            for _, _, mtime_ms in Location(spark, folder.rpartition("/")[0]).listing()
        )
        // 1000
    )
    for mtime, name in enumerate(
        sorted(part_files, key=lambda name: int(name.split("-")[1])), latest_mtime + 1
    ):
        Location(spark, f"{folder}/{name}").set_modified(mtime)
