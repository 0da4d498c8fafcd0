"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.runtime.session import (
    broadcast_limit,
    get_shuffle_partitions,
    get_source_bytes,
)

# A key with more rows than this is spread over several tasks.
HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key at the hot-key threshold.
HOT_KEY_MIN_SAMPLES = 50
# Any key outside the top 1,000 holds under 0.1% of the rows; adaptive query execution splits those.
MAX_SALTED_KEYS = 1_000

# A join side within this multiple of the broadcast threshold fits in one task and is simply shuffled.
_BROADCAST_THRESHOLD_FACTOR = 3
# A hash table cannot spill, so hash joins are limited to this many stored bytes per shuffle partition.
_HASH_JOIN_BYTES_PER_PARTITION = 8 << 20
_SALT_COL = "_salt"

_hot_key_hash_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
    partitions: int | None = None,
    prefer_hash_join: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``. ``how`` is left, inner, left_semi or left_anti.

    Spark broadcasts a lookup table within the session's threshold, which makes skew harmless. A larger
    table is first filtered to the required keys if ``df`` is small. Otherwise the hot keys of
    ``df`` are salted, and only their lookup rows are replicated.

    ``match_nulls`` enables null-safe equality. ``keys_from`` is the DataFrame that the keys of ``df``
    came from, if that is cheaper to scan. ``partitions`` overrides the session's shuffle partition count
    when the table is too large to broadcast. In that case ``prefer_hash_join`` requests a shuffle hash
    join, which avoids a sort, provided the table is small enough per partition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    threshold = broadcast_limit(df.sparkSession)
    if not df.isStreaming and (lookup_bytes := get_source_bytes(lookup)) > threshold:
        source = df if keys_from is None else keys_from
        source_keys = source.select(*keys)
        key_bytes = get_source_bytes(source_keys)
        if (
            key_bytes <= threshold
            and lookup_bytes > _BROADCAST_THRESHOLD_FACTOR * threshold
        ):
            lookup = join_on_keys(
                lookup,
                source_keys.distinct(),
                keys,
                "left_semi",
                match_nulls=match_nulls,
            )
        elif key_bytes > _BROADCAST_THRESHOLD_FACTOR * threshold and (
            hot_hashes := _get_hot_key_hashes(source, keys, hot_key_rows)
        ):
            lookup = lookup.withColumns(
                {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
            )
            df, lookup = _salt_hot_keys(df, lookup, F.xxhash64(*keys).isin(hot_hashes))
            keys.append(_SALT_COL)
        if partitions:
            df, lookup = df.repartition(partitions, *keys), lookup.repartition(
                partitions, *keys
            )
        n_partitions = partitions or get_shuffle_partitions(df.sparkSession)
        if (
            prefer_hash_join
            and lookup_bytes <= n_partitions * _HASH_JOIN_BYTES_PER_PARTITION
        ):
            lookup = lookup.hint("shuffle_hash")
    return join_on_keys(df, lookup, keys, how, match_nulls=match_nulls).drop(_SALT_COL)


def stream_lookup_join(
    stream: DataFrame, lookup: DataFrame, key: str, popularity: str
) -> DataFrame:
    """Left-join a stream to a static ``lookup`` table, which Spark broadcasts if it is within the session's threshold.

    A stream cannot be sampled, so for a larger table the hot keys are inferred from its ``popularity``
    column: a key is salted if its popularity exceeds the average total per shuffle partition.
    """
    spark = stream.sparkSession
    if get_source_bytes(lookup) <= broadcast_limit(spark):
        return join_on_keys(stream, lookup, [key])
    avg_per_partition = (
        lookup.agg(F.sum(popularity)).first()[0] or 0
    ) / get_shuffle_partitions(spark)
    hot_keys = (
        lookup.where(F.col(popularity) > avg_per_partition)
        .orderBy(F.desc(popularity))
        .limit(MAX_SALTED_KEYS)
    )
    stream, lookup = _salt_hot_keys(
        stream, lookup, F.col(key).isin([row[key] for row in hot_keys.collect()])
    )
    return join_on_keys(stream, lookup, [key, _SALT_COL]).drop(_SALT_COL)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``left``, with optional null-safe equality."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"`{left_key}` {operator} `{right_key}`"
            for left_key, right_key in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys with more than about ``rows_per_slice`` rows, and the number of ``slices`` each needs.

    The counts are estimated from a sample. They only affect partitioning, never a result.
    """
    fraction = min(1.0, HOT_KEY_MIN_SAMPLES / rows_per_slice)
    slices = F.ceil(F.count("*") / (fraction * rows_per_slice)).cast("int")
    sampled = df.select(*keys).sample(fraction, seed=1)
    return sampled.groupBy(*keys).agg(slices.alias("slices")).where("slices > 1")


def split_hot_keys(
    df: DataFrame,
    key: str,
    keys_from: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and hot-key rows (None if there are no hot keys)."""
    hot_hashes = _get_hot_key_hashes(
        df if keys_from is None else keys_from, [key], hot_key_rows
    )
    is_hot = F.xxhash64(key).isin(hot_hashes)
    return (df.where(~is_hot), df.where(is_hot)) if hot_hashes else (df, None)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> list[int]:
    """Return the hot-key hashes, cached per DataFrame so that iterative jobs do not rescan the ratings at every step."""
    cache = _hot_key_hash_cache.setdefault(df, {})
    cache_key = (*keys, hot_key_rows)
    if cache_key not in cache:
        hot_keys = find_skewed_keys(
            df.select(F.xxhash64(*keys).alias("hash")), ["hash"], hot_key_rows
        )
        cache[cache_key] = [
            row.hash
            for row in hot_keys.orderBy(F.desc("slices"))
            .limit(MAX_SALTED_KEYS)
            .collect()
        ]
    return cache[cache_key]


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    # Salting by input partition also separates identical rows, and is deterministic across task retries.
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    row_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return df.withColumn(_SALT_COL, row_salt), lookup.withColumn(
        _SALT_COL, F.explode(all_salts)
    )
