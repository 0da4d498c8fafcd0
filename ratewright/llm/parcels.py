"""Shuffle entries in compressed blocks (parcels) when there are too many to shuffle as Spark rows.

An entry is a few 64-bit integers assigned to a bucket. The bucket count grows with the corpus, so with
one parcel per bucket, parcels would soon shrink to a single entry. Each input batch is therefore split
into at most ``FAN_OUT`` parcels, each covering a range of buckets. If there are more buckets than that,
an intermediate shuffle stage collects the parcels of each range and repacks them into narrower ranges.
Two intermediate stages support a hundred million buckets, with parcels as large as in a single-stage shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.arrays import lengths_to_offsets
from ratewright.runtime.session import get_shuffle_partitions

FAN_OUT = 512

# ``bucket`` is a bucket range id until the last stage. ``kind`` is a caller-defined tag that separates entry types.
PARCEL_ARROW_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("bucket", "kind", "size")]
    + [(name, pa.binary()) for name in ("base", "planes", "data")]
)
PARCEL_SPARK_SCHEMA = from_arrow_schema(PARCEL_ARROW_SCHEMA)

_ENTRIES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle plan for ``buckets`` buckets, with a fan-out of at most ``fan_out`` per stage."""

    buckets: int
    fan_out: int = FAN_OUT

    @property
    def widths(self) -> list[int]:
        """The number of buckets that a parcel covers at each stage. The last width is 1."""
        n_stages = next(n for n in count(1) if self.fan_out**n >= self.buckets)
        balanced_fan_out = next(n for n in count(1) if n**n_stages >= self.buckets)
        return [balanced_fan_out**n for n in reversed(range(n_stages))]

    def pack(
        self, bucket_ids: np.ndarray, columns: Sequence[np.ndarray], kind: int = 0
    ) -> pa.RecordBatch:
        """Encode the entries in ``columns`` as parcels for the first shuffle stage."""
        return _encode_parcels(
            bucket_ids.astype(np.int64, copy=False), columns, kind, self.widths[0]
        )


def shuffle_to_buckets(
    parcels: DataFrame,
    route: ShuffleRoute,
    extra_tasks: Mapping[int, int] | None = None,
) -> DataFrame:
    """Shuffle and repack parcels until each covers a single bucket. Each range is salted across tasks, which stream it.

    ``extra_tasks`` maps each skewed bucket to the additional tasks it needs. Its range gets them at every stage.
    """
    n_partitions = get_shuffle_partitions(parcels.sparkSession)
    for width, next_width in pairwise(route.widths):
        tasks_per_range = n_partitions * width // route.buckets + 1
        n_salts = tasks_per_range + extra_tasks_for_range(
            F.col("bucket"), extra_tasks or {}, width
        )
        salted = parcels.withColumn(
            "lane", F.col("bucket") * tasks_per_range + F.spark_partition_id() % n_salts
        )
        salted = salted.repartitionById(n_partitions, "lane").sortWithinPartitions(
            "bucket", "kind"
        )
        parcels = salted.mapInArrow(
            partial(repack, width, next_width), PARCEL_SPARK_SCHEMA
        )
    return parcels


def extra_tasks_for_range(
    range_id: Column, extra_tasks: Mapping[int, int], width: int = 1
) -> Column:
    """Return the total number of extra tasks needed by a range of ``width`` buckets."""
    tasks_by_range: Counter = Counter()
    for bucket, n_tasks in extra_tasks.items():
        tasks_by_range[bucket // width] += n_tasks
    map_args = ", ".join(map(str, chain.from_iterable(tasks_by_range.items())))
    return (
        F.zeroifnull(F.try_element_at(F.expr(f"map({map_args})"), range_id))
        if tasks_by_range
        else F.lit(0)
    )


def repack(
    width: int, narrower: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-encode sorted parcels that cover ``width`` buckets as parcels that cover ``narrower`` buckets."""
    for (range_id, kind), group in groupby(
        iter_parcels(batches), itemgetter("bucket", "kind")
    ):
        for parcel_batch in batch_parcels(group):
            *columns, bucket_offsets = unpack(parcel_batch)
            yield _encode_parcels(
                range_id * width + bucket_offsets, columns, kind, narrower
            )


def iter_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over parcels as dicts, the format that ``unpack`` expects."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def batch_parcels(parcels: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one or more parcels into batches small enough to unpack at once."""
    batch, n_entries = [], 0
    for parcel in parcels:
        if n_entries >= _ENTRIES_PER_BATCH:
            yield batch
            batch, n_entries = [], 0
        batch.append(parcel)
        n_entries += parcel["size"]
    yield batch


def unpack_by_kind(parcels: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each kind with its decoded entries, in ascending order of kind."""
    for kind, group in groupby(parcels.sort_by("kind").to_pylist(), itemgetter("kind")):
        yield kind, unpack(list(group))


def unpack(parcels: Sequence[dict]) -> np.ndarray:
    """Decode one or more parcels of the same kind into an array of shape ``(n_columns, n_entries)``."""
    sizes = [parcel["size"] for parcel in parcels]
    codec = pa.Codec("zstd")
    bases = np.frombuffer(
        b"".join(parcel["base"] for parcel in parcels), np.int64
    ).reshape(len(parcels), -1)
    values = np.repeat(bases.T, sizes, axis=1)
    planes = np.zeros((8 * len(values), sum(sizes)), np.uint8)
    for parcel, (start, end) in zip(
        parcels, pairwise(lengths_to_offsets(sizes).tolist()), strict=True
    ):
        data = codec.decompress(
            parcel["data"], len(parcel["planes"]) * (end - start), asbytes=True
        )
        planes[list(parcel["planes"]), start:end] = np.frombuffer(
            data, np.uint8
        ).reshape(-1, end - start)
    for plane_id in set(b"".join(parcel["planes"] for parcel in parcels)):
        values[plane_id // 8].view(np.uint8)[plane_id % 8 :: 8] ^= planes[plane_id]
    return values


def _encode_parcels(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray], kind: int, width: int
) -> pa.RecordBatch:
    """Encode one parcel per non-empty range. Entries are XORed with a base, split into byte planes and compressed."""
    if not len(bucket_ids):
        return pa.record_batch(
            [[]] * len(PARCEL_ARROW_SCHEMA), schema=PARCEL_ARROW_SCHEMA
        )
    if width > 1:
        bucket_ids, columns = bucket_ids // width, [*columns, bucket_ids % width]
    min_bucket = bucket_ids.min()
    order, sizes = np.argsort(
        (bucket_ids - min_bucket).astype(np.uint16), kind="stable"
    ), np.bincount(bucket_ids - min_bucket)
    base, plane_ids, planes = (
        np.array([column[0] for column in columns], np.int64),
        [],
        [],
    )
    for column_index, column in enumerate(columns):
        xor_deltas = column[order] ^ base[column_index]
        for byte in np.flatnonzero(
            np.bitwise_or.reduce(xor_deltas, keepdims=True).view(np.uint8)
        ).tolist():
            plane_ids.append(8 * column_index + byte)
            planes.append(xor_deltas.view(np.uint8)[byte::8])
    planes, codec = np.array(planes, np.uint8).reshape(-1, len(order)), pa.Codec(
        "zstd", 1
    )
    range_ids, sizes = np.flatnonzero(sizes) + min_bucket, sizes[sizes > 0]
    data = [
        codec.compress(planes[:, start:end].flatten(), asbytes=True)
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    kinds, bases, plane_lists = (
        [value] * len(data) for value in (kind, base.tobytes(), bytes(plane_ids))
    )
    return pa.record_batch(
        [range_ids.tolist(), kinds, sizes.tolist(), bases, plane_lists, data],
        schema=PARCEL_ARROW_SCHEMA,
    )
