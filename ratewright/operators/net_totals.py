"""Compute regularized effects per key and aggregate their residuals with a single shuffle of the rows.

A task that holds all rows for a key fits its effect and subtracts it in the same pass, so the effects
need not be joined back. Hot keys are too large for one task, so their rows are pre-aggregated by group.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ratewright.functions.statistics import sums
from ratewright.operators.joins import (
    HOT_KEY_ROWS,
    lookup_join,
    split_hot_keys,
    union_by_name,
)
from ratewright.runtime.parallel import (
    apply_to_buckets,
    apply_to_packed_buckets,
    choose_bucket_count,
    run_in_parallel,
    register_pickle_by_value,
)
from ratewright.runtime.scratch import transfer_storage_ownership, discard, materialize
from ratewright.runtime.session import narrow_arrow_rows

register_pickle_by_value(__name__)

ROWS_PER_BUCKET = 1_000_000


def fit_effects_with_residual_totals(
    rows: DataFrame,
    key: str,
    by: Sequence[str],
    values: Sequence[str],
    lam: float,
    *,
    gross: Sequence[str] = (),
    keys_from: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Fit regularized effects per key and sum the residuals per group.

    Returns two materialized DataFrames: ``(<key>, n, <value>_effect)`` and ``(<by>, n, <value>_net)``.

    Each column in ``values`` is fitted independently and must not contain nulls. Those also listed in
    ``gross`` get an unadjusted sum per group as well. No effect is subtracted from rows with a null key.
    Pass the keys' source DataFrame as ``keys_from`` if it is cheaper to scan than ``rows``.
    """
    spark = rows.sparkSession
    key_source = rows if keys_from is None else keys_from
    effect_cols, residual_cols = (
        [f"{name}_{suffix}" for name in values] for suffix in ("effect", "net")
    )
    fields = {name: to_arrow_type(rows.schema[name].dataType) for name in (key, *by)}
    fields |= {"is_id": pa.bool_(), "n": pa.int64()} | dict.fromkeys(
        [*effect_cols, *residual_cols, *gross], pa.float64()
    )
    schema = pa.schema(fields)
    num_buckets = choose_bucket_count(spark, key_source.count(), ROWS_PER_BUCKET)

    non_hot_rows, hot_rows = split_hot_keys(
        rows.select(key, *by, *values), key, key_source, hot_key_rows
    )
    bucketed = non_hot_rows.withColumn("bucket", F.pmod(F.xxhash64(key), num_buckets))
    fit_bucket = partial(_fit_bucket_totals, key, by, values, gross, lam, schema)
    bucket_results = materialize(
        apply_to_buckets(bucketed, num_buckets, fit_bucket, schema)
    )
    intermediates = [bucket_results]
    effect_dfs = [bucket_results.where("is_id")]
    total_dfs = [bucket_results.where("NOT is_id")]
    if hot_rows is not None:
        hot_totals = materialize(
            hot_rows.groupBy(key, *by).agg(F.count("*").alias("n"), *sums(*values))
        )
        effect_exprs = [
            (F.sum(name) / (F.sum("n") + lam)).alias(f"{name}_effect")
            for name in values
        ]
        hot_effects = materialize(
            hot_totals.groupBy(key).agg(*sums("n"), *effect_exprs)
        )
        residual_exprs = {
            f"{name}_net": F.col(name) - F.col("n") * F.zeroifnull(f"{name}_effect")
            for name in values
        }
        intermediates += [hot_totals, hot_effects]
        effect_dfs.append(hot_effects)
        total_dfs.append(
            lookup_join(hot_totals, hot_effects.drop("n"), key).withColumns(
                residual_exprs
            )
        )
    effects, residual_totals = run_in_parallel(
        spark,
        partial(materialize, union_by_name(effect_dfs).select(key, "n", *effect_cols)),
        partial(
            materialize,
            union_by_name(total_dfs)
            .groupBy(*by)
            .agg(*sums("n", *residual_cols, *gross)),
        ),
    )
    discard(*intermediates)
    return effects, residual_totals


def fit_effects_with_residual_cells(
    rows: DataFrame,
    key: str,
    other_key: str,
    lam: float,
    *,
    keys_from: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Fit a regularized effect per key on the ``value`` column and average the residuals per key pair.

    Returns two materialized DataFrames: ``(<key>, n, effect)`` and ``(<key>, <other_key>, value)``.
    Otherwise behaves like ``fit_effects_with_residual_totals``.
    """
    key_source = rows if keys_from is None else keys_from
    fields = {
        name: to_arrow_type(rows.schema[name].dataType) for name in (key, other_key)
    }
    schema = pa.schema(fields | {"value": pa.float64(), "n": pa.int64()})
    num_buckets = choose_bucket_count(
        rows.sparkSession, key_source.count(), ROWS_PER_BUCKET
    )

    non_hot_rows, hot_rows = split_hot_keys(
        rows.select(key, other_key, "value"), key, key_source, hot_key_rows
    )
    bucketed = non_hot_rows.withColumn("bucket", F.pmod(F.xxhash64(key), num_buckets))
    with narrow_arrow_rows(rows.sparkSession):
        bucket_results = materialize(
            apply_to_packed_buckets(
                bucketed,
                num_buckets,
                partial(_fit_bucket_cells, lam, schema),
                schema,
                dealt=True,
            )
        )
    backing_dfs, intermediates = [bucket_results], []
    effect_dfs = [
        bucket_results.where("n IS NOT NULL").select(
            key, "n", F.col("value").alias("effect")
        )
    ]
    if hot_rows is not None:
        hot_totals = materialize(
            hot_rows.groupBy(key, other_key).agg(
                F.count("*").alias("n"), *sums("value")
            )
        )
        hot_effects = materialize(
            hot_totals.groupBy(key).agg(
                *sums("n"), (F.sum("value") / (F.sum("n") + lam)).alias("effect")
            )
        )
        mean_residual = (F.col("value") / F.col("n") - F.zeroifnull("effect")).alias(
            "value"
        )
        backing_dfs.append(
            materialize(
                lookup_join(hot_totals, hot_effects.drop("n"), key).select(
                    key, other_key, mean_residual
                )
            )
        )
        intermediates += [hot_totals, hot_effects]
        effect_dfs.append(hot_effects)
    effects = materialize(union_by_name(effect_dfs))
    discard(*intermediates)
    return effects, transfer_storage_ownership(
        union_by_name([bucket_results.where("n IS NULL").drop("n"), *backing_dfs[1:]]),
        *backing_dfs,
    )


def _fit_bucket_cells(lam: float, schema: pa.Schema, bucket: pa.Table) -> pa.Table:
    """Return one row per key with its effect as ``value``, and one per pair with its mean residual and a null ``n``."""
    key, other_key = schema.names[:2]
    encoded_keys = (
        bucket[key].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    encoded_other_keys = (
        bucket[other_key].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    unique_keys = encoded_keys.dictionary
    codes = encoded_keys.indices.to_numpy().astype(np.int64)
    value = bucket["value"].to_numpy()
    n = np.bincount(codes)
    effect = np.bincount(codes, value) / (n + lam)
    residuals = (
        value
        - np.where(unique_keys.is_valid().to_numpy(zero_copy_only=False), effect, 0.0)[
            codes
        ]
    )

    pairs, pair_codes = np.unique(
        codes * len(encoded_other_keys.dictionary)
        + encoded_other_keys.indices.to_numpy(),
        return_inverse=True,
    )
    key_indices, other_indices = np.divmod(pairs, len(encoded_other_keys.dictionary))
    mean_residuals = np.bincount(pair_codes, residuals) / np.bincount(pair_codes)
    per_pair = pa.table(
        {
            key: unique_keys.take(key_indices),
            other_key: encoded_other_keys.dictionary.take(other_indices),
            "value": mean_residuals,
        }
    )
    tables = [
        schema.empty_table(),
        pa.table({key: unique_keys, "value": effect, "n": n}),
        per_pair,
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _fit_bucket_totals(
    key: str,
    by: Sequence[str],
    values: Sequence[str],
    gross: Sequence[str],
    lam: float,
    schema: pa.Schema,
    bucket: pa.Table,
) -> pa.Table:
    """Return one row of effects per key and one row of residual totals per group in the bucket."""
    encoded_keys = (
        bucket[key].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    unique_keys = encoded_keys.dictionary
    codes = encoded_keys.indices.to_numpy().astype(np.intp)
    n = np.bincount(codes)
    is_non_null = unique_keys.is_valid().to_numpy(zero_copy_only=False)
    per_key = {key: unique_keys, "n": n, "is_id": np.ones(len(n), bool)}
    agg_inputs = {"n": np.ones(len(codes), np.int64)} | {
        name: bucket[name] for name in gross
    }
    for name in values:
        value = bucket[name].to_numpy()
        per_key[f"{name}_effect"] = effect = np.bincount(codes, value) / (n + lam)
        agg_inputs[f"{name}_net"] = value - np.where(is_non_null, effect, 0.0)[codes]

    grouped = pa.table({name: bucket[name] for name in by} | agg_inputs).group_by(
        list(by), use_threads=False
    )
    totals = grouped.aggregate([(name, "sum") for name in agg_inputs])
    totals = totals.rename_columns({f"{name}_sum": name for name in agg_inputs})
    tables = [
        schema.empty_table(),
        pa.table(per_key),
        totals.append_column("is_id", pa.repeat(False, len(totals))),
    ]
    return (
        pa.concat_tables(tables, promote_options="permissive")
        .cast(schema)
        .combine_chunks()
    )
