"""Parquet tables with atomic commits.

Data is first written to a new subfolder (a *part*). A small versioned JSON file in ``_commits``
then lists the parts that make up the table. A job that fails mid-write therefore leaves the previous
version in use, and nothing is ever overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.runtime.files import Location

MIN_PARTS_TO_COMPACT = 16
MAX_PARTS = 1024


@dataclass(frozen=True)
class _Commit:
    """Metadata of one table version. ``parts`` maps subfolders to sizes; ``batches`` holds inclusive ID ranges."""

    schema: dict
    parts: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    batches: Sequence[Sequence[int]] = ()
    properties: dict = field(default_factory=dict)
    has_upserts: bool = False

    def has_batch(self, batch_id: int) -> bool:
        return any(low <= batch_id <= high for low, high in self.batches)

    def with_batch(self, batch_id: int, part: dict[str, int]) -> "_Commit":
        ranges: list[list[int]] = []
        for low, high in sorted([*self.batches, [batch_id, batch_id]]):
            if ranges and low == ranges[-1][1] + 1:
                ranges[-1][1] = high
            else:
                ranges.append([low, high])
        return replace(self, parts=self.parts | part, batches=ranges)

    @property
    def worth_compacting(self) -> bool:
        """Whether compaction is due. Waiting until the deltas reach the base size limits write amplification."""
        base_size, *delta_sizes = self.parts.values()
        return len(self.parts) >= (
            MIN_PARTS_TO_COMPACT if sum(delta_sizes) >= base_size else MAX_PARTS
        )


class Snapshot:
    """A view of a table as of one commit, unaffected by later commits."""

    def __init__(self, spark: SparkSession, path: str, commit: _Commit):
        self.properties = commit.properties
        self.has_pending_upserts = commit.has_upserts and len(commit.parts) > 1
        self.folders = [f"{path}/{part}" for part in commit.parts]
        self._spark = spark
        self.schema = StructType.fromJson(commit.schema)
        self._partition_by = commit.partition_by

    def rows(self) -> DataFrame:
        return (
            self._spark.read.schema(self.schema)
            .parquet(*self.folders)
            .select(*self.schema.names)
        )

    def partition(self, value: str, *columns: str) -> DataFrame:
        """Read ``columns`` from one partition. Unlike a filter, this gives the planner the partition's actual size."""
        folder = Location(
            self._spark, f"{self.folders[0]}/{self._partition_by}={value}"
        )
        if not folder.exists():
            return self.rows().select(*columns).limit(0)
        return self._spark.read.schema(
            StructType([self.schema[name] for name in columns])
        ).parquet(str(folder))


class Table:
    """A versioned table that supports atomic replacement and idempotent appends by batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def snapshot(self) -> Snapshot:
        _, commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return Snapshot(self.spark, self.path, commit)

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        snapshot = self.snapshot()
        if snapshot.has_pending_upserts:
            raise ValueError(
                f"{self.path} has pending upserts; compact it, or read it through the job that keeps it"
            )
        return snapshot.rows()

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **properties: object
    ) -> DataFrame:
        """Replace the table with ``rows``, reset the committed batch IDs, and read the table back."""

        def write(folder: str) -> dict:
            rows.write.parquet(folder, partitionBy=partition_by)
            return properties

        return self.replace_with(write, rows.schema, partition_by)

    def replace_with(
        self,
        write_fn: Callable[[str], dict],
        schema: StructType,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Like ``replace``, but ``write_fn`` writes to a new folder and returns the properties, or raises to abort."""
        version, _ = self._latest()
        part, properties = self._new_part(write_fn)
        self._commit(
            version + 1,
            _Commit(schema.jsonValue(), part, partition_by, properties=properties),
        )
        return self.read()

    def has_batch(self, batch_id: int) -> bool:
        _, commit = self._latest()
        return commit is not None and commit.has_batch(batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, unless ``batch_id`` has already been committed."""
        self._add(rows, batch_id, has_upserts=False)

    def compact(self) -> None:
        """Rewrite the table as a single part, preserving its rows and committed batch IDs."""
        version, commit = self._latest()
        if commit and len(commit.parts) > 1:
            self._commit(
                version + 1,
                replace(commit, parts=self._new_part(self.read().write.parquet)[0]),
            )

    def _add(self, rows: DataFrame, batch_id: int, has_upserts: bool) -> None:
        version, commit = self._latest()
        commit = commit or _Commit(rows.schema.jsonValue())
        if commit.has_batch(batch_id):
            return
        if commit.partition_by:
            raise ValueError(f"{self.path} is partitioned and can only be replaced")
        expected_schema = StructType.fromJson(commit.schema).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{self.path} holds {expected_schema}, not {rows.schema.simpleString()}"
            )
        commit = replace(
            commit.with_batch(batch_id, self._new_part(rows.write.parquet)[0]),
            has_upserts=has_upserts,
        )
        self._commit(version + 1, commit)
        if commit.worth_compacting:
            self.compact()

    def _new_part[T](self, write_fn: Callable[[str], T]) -> tuple[dict[str, int], T]:
        folder = f"rows-{uuid.uuid4().hex[:16]}"
        result = write_fn(f"{self.path}/{folder}")
        return {folder: Location(self.spark, f"{self.path}/{folder}").size()}, result

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _commit(self, version: int, commit: _Commit) -> None:
        self._commit_file(version).create_text(json.dumps(asdict(commit)))

    def _latest(self) -> tuple[int, _Commit | None]:
        """Return the latest version and commit. Versions are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        version = upper_bound // 2 + bisect_left(
            candidates, True, key=lambda v: not self._commit_file(v).exists()
        )
        return version, (
            _Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else None
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    ``merge`` reduces any rows of the table's schema to one row per key, and must be associative
    and commutative. The cost of an upsert then depends only on the size of its batch:
    pending upserts are merged on read, and applied to the stored data during compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._merge = merge

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, unless ``batch_id`` has already been committed."""
        self._add(self._merge(rows), batch_id, has_upserts=True)

    def read(self) -> DataFrame:
        snapshot = self.snapshot()
        return (
            self._merge(snapshot.rows())
            if snapshot.has_pending_upserts
            else snapshot.rows()
        )
