"""Helpers for joining operator results back to the caller's DataFrame while preserving its other columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.operators.joins import join_on_keys, lookup_join
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import broadcast_limit

# Shuffling full texts is expensive, so lookup tables with up to this many rows and array elements are broadcast.
MAX_BROADCAST_ENTRIES = 500_000

_BYTES_PER_ENTRY = 16


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long")


def row_key() -> Column:
    """Return a non-null join key built from the document id and a hash of its text."""
    return F.struct(
        doc_id().alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a column, replacing columns of the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_materialized(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table whose first column is unique and matches ``key``.

    The table's other columns are added, replacing those of the same name. A small table is
    broadcast, unless the session disables broadcasts. A larger one is joined with hot keys salted.
    """
    keyed_lookup = lookup_df.withColumnRenamed(lookup_df.columns[0], "_key")
    packed = df.select(F.struct("*").alias("_row"), key.alias("_key"))
    if (
        broadcast_limit(df.sparkSession) >= 0
        and _count_entries(lookup_df) <= MAX_BROADCAST_ENTRIES
    ):
        joined = join_on_keys(packed, F.broadcast(keyed_lookup), ["_key"], how)
    else:
        joined = lookup_join(packed, keyed_lookup, "_key", how)
    added_cols = joined.columns[2:]
    original_cols = [
        F.col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return joined.select(*original_cols, *added_cols)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each non-null id. Only rows with duplicate ids are shuffled."""
    duplicate_ids = materialize(
        documents.select(doc_id()).dropna().groupBy("doc_id").count().where("count > 1")
    )
    if duplicate_ids.isEmpty():
        return documents
    longest = F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias(
        "longest"
    )
    deduplicated = (
        join_materialized(documents, doc_id(), duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(longest)
    )
    return join_materialized(documents, doc_id(), duplicate_ids, "left_anti").union(
        deduplicated.select("longest.*")
    )


def rewrite_texts(
    documents: DataFrame,
    key: Column,
    spans_df: DataFrame,
    rewrite: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``text`` with ``rewrite(text, spans)`` for documents in the materialized ``(key, spans)`` table.

    If there is an ``n_chars`` column, it is recomputed for those documents. Everything else is unchanged.
    """
    spans_col = temp_column_name()
    has_spans = F.col(spans_col).isNotNull()
    df = join_materialized(documents, key, spans_df.toDF("key", spans_col))
    text = F.col("text").cast("string")
    df = df.withColumn(
        "text", F.when(has_spans, rewrite(text, F.col(spans_col))).otherwise(text)
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
        )
    return df.drop(spans_col)


def _count_entries(df: DataFrame) -> int:
    """Estimate in-memory size as a count of rows, array elements and string chunks.

    Size on disk is a poor proxy because repetitive results compress well.
    """
    entry_counts = [
        F.size(name) for name, sql_type in df.dtypes if sql_type.startswith("array")
    ]
    entry_counts += [
        F.octet_length(name) / _BYTES_PER_ENTRY
        for name, sql_type in df.dtypes
        if sql_type == "string"
    ]
    return df.agg(F.sum(sum(map(F.zeroifnull, entry_counts), F.lit(1)))).first()[0] or 0
