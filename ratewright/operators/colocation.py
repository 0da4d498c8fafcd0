"""Colocated joins that avoid shuffling data already bucketed by the join key.

Each bucket is read by one task, so hot keys are *salted* to spread them across buckets. The salt is
stored in ``<key>_slice`` and is 0 for all other keys. Lookup table rows are replicated per salt
value for hot keys only. Results never depend on the physical storage layout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.joins import (
    find_skewed_keys,
    join_on_keys,
    lookup_join,
    union_by_name,
)
from ratewright.runtime.scratch import materialize


def slice_column(key: str) -> str:
    """Return the name of the salt column for ``key``."""
    return f"{key}_slice"


def is_salted(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` is a batch DataFrame salted on ``key``, as ``colocated_join`` requires."""
    return slice_column(key) in df.columns and not df.isStreaming


def with_salt(
    df: DataFrame, key: str, rows_per_salt: int, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add a salt column that limits each (key, salt) pair to about ``rows_per_salt`` rows, or one input partition's rows.

    Pass ``keys_from`` if the DataFrame that the keys of ``df`` came from is cheaper to scan.
    """
    salt_col = slice_column(key)
    df = df.drop(salt_col)
    hot_keys = materialize(
        find_skewed_keys(
            df if keys_from is None else keys_from, [key], rows_per_salt
        ).toDF(key, salt_col)
    )
    # The partition ID spreads out duplicate rows and, unlike row position, is stable across task retries.
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    return lookup_join(df, hot_keys, key, match_nulls=True).withColumn(
        salt_col, F.zeroifnull(F.pmod(row_hash, salt_col)).cast("int")
    )


def colocated_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join the salted ``df`` to ``lookup`` on ``key``. If ``df`` is bucketed, only ``lookup`` is shuffled."""
    salt_col = slice_column(key)
    lookup = lookup.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    # Parquet statistics let this scan skip every row group without a hot key.
    nonzero_salts = df.where(F.col(salt_col) > 0).select(key, salt_col).distinct()
    return join_on_keys(
        df,
        union_by_name(
            [lookup.withColumn(salt_col, F.lit(0)), lookup.join(nonzero_salts, key)]
        ),
        [key, salt_col],
        how,
    )
