"""Z-ordered tables that support point lookups on any clustering key without a full scan.

Each key is mapped to a quantile bucket, and the bits of the bucket indices are interleaved. Sorting
by this *Z-order* co-locates rows that are close in every key, which gives three levels of data skipping:

1. Partitions, one per *zone* (a coarse Z-order range), are pruned without opening a file.
2. Row groups are pruned by their min/max key statistics.
3. A Bloom filter per key and row group skips row groups whose range covers a value they do not contain.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched, product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.operators.intervals import (
    MAX_INTERVALS,
    approx_quantile_edges,
    with_interval,
)
from ratewright.operators.joins import lookup_join
from ratewright.runtime.parallel import choose_bucket_count
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.sources.checked import QualityChecks, WriteReport, publish_checked
from ratewright.sources.table import Table

ROWS_PER_FILE = 2_000_000
# Row groups are sized within these bounds so that a table has many of them.
MIN_GROUP_ROWS, MAX_GROUP_ROWS = 2_048, 250_000
# Maximum number of lookup values pushed down to the scan. More would touch most row groups anyway.
MAX_PUSHED_VALUES = 1_000

_TARGET_ROW_GROUPS = 1_024
_MAX_ZONE_BITS = 10
_MAX_KEYS = 4
# A longer IN list is pushed down to Parquet only as a min/max range.
_VALUES_PER_FILTER = 10
_ZONE, _ORDER, _TIE = "zone", "_z_order", "_tie"


class ClusteredTable:
    """A table Z-ordered by up to four numeric keys. Every write is validated by ``publish_checked``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    @transient_scratch()
    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        checks: QualityChecks = QualityChecks(),
        rows_per_file: int = ROWS_PER_FILE,
        keys_from: DataFrame | None = None,
        columns: Sequence[Column | str] = (),
        **properties: object,
    ) -> DataFrame:
        """Replace the table with ``rows`` and read it back. Hot keys and heavily duplicated rows span many files.

        Pass ``keys_from``, a materialized DataFrame with the same keys, to plan the layout from it and write
        ``rows`` only once. ``columns`` are selected after the sort, so derived columns are not shuffled.
        """
        if not 0 < len(keys) <= _MAX_KEYS or _ZONE in rows.columns:
            raise ValueError(
                f"A clustered table needs one to {_MAX_KEYS} keys, and no column named {_ZONE}"
            )
        if keys_from is None:
            # The input is sampled twice, so materialize it to avoid recomputation.
            rows = keys_from = materialize(rows)
        n_rows = keys_from.count()
        rows_per_group = min(
            max(n_rows // _TARGET_ROW_GROUPS, MIN_GROUP_ROWS),
            MAX_GROUP_ROWS,
            rows_per_file,
        )
        bits = min(
            _bits_per_key(n_rows / rows_per_group, len(keys)) + 2,
            MAX_INTERVALS.bit_length() - 1,
        )
        zone_bits = min(
            _bits_per_key(n_rows / rows_per_file, len(keys)),
            _MAX_ZONE_BITS // len(keys),
        )

        edges = dict(
            zip(
                keys,
                approx_quantile_edges(keys_from, keys, 1 << bits, n_rows),
                strict=True,
            )
        )
        indexed_df = _with_z_order(rows, edges, bits)
        indexed_df = indexed_df.withColumn(
            _ZONE, F.shiftright(_ORDER, (bits - zone_bits) * len(keys)).cast("int")
        )
        n_files = choose_bucket_count(rows.sparkSession, n_rows, rows_per_file)
        partitioned_df = indexed_df.withColumn(
            _TIE, F.spark_partition_id()
        ).repartitionByRange(n_files, _ORDER, _TIE)
        sorted_df = partitioned_df.sortWithinPartitions(_ZONE, _ORDER, *keys).drop(
            _ORDER, _TIE
        )
        if columns:
            sorted_df = sorted_df.select(*columns, _ZONE)

        buckets_per_zone = 1 << bits - zone_bits
        zone_edges = {
            key: key_edges[buckets_per_zone - 1 :: buckets_per_zone]
            for key, key_edges in edges.items()
        }
        options = _data_skipping_options(keys, rows_per_group)
        publish_checked(
            self._table,
            sorted_df,
            checks,
            _ZONE,
            options,
            zones=zone_edges,
            zone_bits=zone_bits,
            **properties,
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._table.read().drop(_ZONE)

    def rows_with(
        self, key: str, lookup_values: Iterable[float] | DataFrame
    ) -> DataFrame:
        """Return rows whose ``key`` is in an iterable or in that column of a DataFrame. Nulls never match."""
        snapshot = self._table.snapshot()
        df = snapshot.rows()
        zone_edges = snapshot.properties["zones"]
        bits = snapshot.properties["zone_bits"]
        if key not in zone_edges:
            raise ValueError(
                f"The table is clustered by {' and '.join(zone_edges)}, not by {key}"
            )
        if isinstance(lookup_values, DataFrame):
            distinct_keys_df = lookup_values.select(key).dropna().distinct()
            lookup_values = [
                row[0]
                for row in distinct_keys_df.limit(MAX_PUSHED_VALUES + 1).collect()
            ]
            if len(lookup_values) > MAX_PUSHED_VALUES:
                return lookup_join(
                    df, materialize(distinct_keys_df), key, "left_semi"
                ).drop(_ZONE)
        values = sorted({value for value in lookup_values if value is not None})
        key_buckets = {bisect_right(zone_edges[key], float(value)) for value in values}
        zone_coords = product(
            *(key_buckets if name == key else range(1 << bits) for name in zone_edges)
        )
        chunk_size = (
            _VALUES_PER_FILTER if len(values) <= MAX_PUSHED_VALUES else len(values)
        )
        key_filter = reduce(
            or_,
            (F.col(key).isin(*chunk) for chunk in batched(values, chunk_size)),
            F.lit(False),
        )
        return df.where(
            F.col(_ZONE).isin(
                [_interleave_bits(coords, bits) for coords in zone_coords]
            )
            & key_filter
        ).drop(_ZONE)

    @property
    def report(self) -> WriteReport:
        """The metrics collected during the last write."""
        report = WriteReport.of(self._table)
        return replace(
            report,
            missing={
                name: count for name, count in report.missing.items() if name != _ZONE
            },
        )

    @property
    def properties(self) -> dict:
        """The table properties recorded in the latest commit."""
        return self._table.snapshot().properties


def _bits_per_key(min_cells: float, n_keys: int) -> int:
    """Return the bits per key needed for a grid of at least ``min_cells`` cells."""
    return math.ceil(math.log2(max(min_cells, 1)) / n_keys)


def _with_z_order(df: DataFrame, edges: dict[str, list[float]], bits: int) -> DataFrame:
    bucket_cols = {key: f"_{key}_cell" for key in edges}
    for key, bucket_col in bucket_cols.items():
        df = with_interval(df, key, edges[key], bucket_col)
    z_value = _interleave_bits(
        [F.col(bucket_col).cast("bigint") for bucket_col in bucket_cols.values()], bits
    )
    return df.withColumn(_ORDER, z_value).drop(*bucket_cols.values())


def _interleave_bits[Number: (int, Column)](
    buckets: Sequence[Number], bits: int
) -> Number:
    """Interleave the lowest ``bits`` bits of each bucket index into a Z-order value."""
    return sum(
        (bucket % (2 << bit) - bucket % (1 << bit))
        * (1 << bit * (len(buckets) - 1) + key_index)
        for bit in range(bits)
        for key_index, bucket in enumerate(buckets)
    )


def _data_skipping_options(
    keys: Sequence[str], rows_per_group: int
) -> dict[str, object]:
    options = {"parquet.block.row.count.limit": rows_per_group}
    for key in keys:
        options |= {
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": rows_per_group,
        }
    return options
