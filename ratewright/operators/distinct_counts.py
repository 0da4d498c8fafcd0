"""Exact distinct id counts per value of several columns, using a single shuffle of the input.

Rows are hash-bucketed by id, so per-bucket counts can be summed. Hot keys have too many rows for
one task, so they use Spark's native aggregation, which partially aggregates before the shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ratewright.functions.statistics import sums
from ratewright.operators.joins import HOT_KEY_ROWS, split_hot_keys, union_by_name
from ratewright.runtime.parallel import (
    apply_to_buckets,
    choose_bucket_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

ROWS_PER_BUCKET = 1_000_000


def count_distinct_per_value(
    df: DataFrame, key: str, columns: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count distinct non-null ``key`` ids per value of each column, as ``(column_name, value, n_distinct)``.

    ``value`` is cast to string. The row with a null ``column_name`` holds the overall distinct count.
    ``df`` is scanned several times, so it should be materialized.
    """
    fields = {name: to_arrow_type(df.schema[name].dataType) for name in columns}
    schema = pa.schema(fields | {"column_name": pa.string(), "n_distinct": pa.int64()})
    n_buckets = choose_bucket_count(df.sparkSession, df.count(), ROWS_PER_BUCKET)
    regular_df, hot_df = split_hot_keys(
        df.select(key, *columns).where(F.isnotnull(key)), key, hot_key_rows=hot_key_rows
    )
    bucketed_df = regular_df.withColumn("bucket", F.pmod(F.xxhash64(key), n_buckets))
    partial_counts = [
        apply_to_buckets(
            bucketed_df,
            n_buckets,
            partial(_count_distinct_in_bucket, key, columns, schema),
            schema,
        )
    ]
    if hot_df is not None:
        count = F.count_distinct(key).alias("n_distinct")
        partial_counts += [
            hot_df.groupBy(name).agg(count).withColumn("column_name", F.lit(name))
            for name in columns
        ]
        partial_counts.append(hot_df.agg(count))
    counts = (
        union_by_name(partial_counts)
        .groupBy("column_name", *columns)
        .agg(*sums("n_distinct"))
    )
    value = F.coalesce(*[F.col(name).cast("string") for name in columns])
    return counts.select("column_name", value.alias("value"), "n_distinct")


def _count_distinct_in_bucket(
    key: str, columns: Sequence[str], schema: pa.Schema, bucket: pa.Table
) -> pa.Table:
    ids, id_codes = _dictionary_encode(bucket[key])
    tables = [schema.empty_table(), pa.table({"n_distinct": [len(ids)]})]
    for name in columns:
        values, value_codes = _dictionary_encode(bucket[name])
        pair_codes = np.sort(id_codes * len(values) + value_codes)
        counts = np.bincount(
            pair_codes[np.diff(pair_codes, prepend=-1) > 0] % len(values)
        )
        tables.append(
            pa.table(
                {
                    "column_name": pa.repeat(name, len(values)),
                    name: values,
                    "n_distinct": counts,
                }
            )
        )
    return (
        pa.concat_tables(tables, promote_options="permissive")
        .cast(schema)
        .combine_chunks()
    )


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values, including null, and each row's index into them. Normalizes -0.0 to 0.0."""
    if pa.types.is_floating(column.type):
        column = pc.add(column, pa.scalar(0.0, column.type))
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
