"""Similarity self-join on shared keys that never materializes candidate pairs.

Records that share a key are candidates. Shuffling a record to each of its keys would replicate it many
times, and a hot key would overload one task. Instead, each record is indexed in one *block* of bounded
size, chosen by its most frequent key so that similar records are mostly co-located. It also probes
each later block with which it shares a key. A *tile* is a block plus a bounded subset of its probe
records, so every candidate pair is compared in exactly one tile, regardless of skew. Each tile joins
on the keys, verifies the candidates, and emits only link counts and a spanning forest.

Counting links requires verifying every candidate pair, which is quadratic in a group of near duplicates.
Components alone are cheaper: once most records with a key are connected, only the rest keep probing.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.arrays import from_lists, offsets_to_row_indices, concat_ranges
from ratewright.operators.graph import connected_components, find_local_components
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import get_shuffle_partitions

# Takes a record's index in a tile, its candidates, and the position of the first shared key in the
# record's keys and in each candidate's keys. Returns the candidates that match the record.
VerifyFn = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

BLOCK_RECORDS = 1_024

# When sizing blocks, a record's weight increases by one each time it holds this many more values.
_VALUES_PER_RECORD = 512
_SPLIT_BLOCK_ID_OFFSET = 1 << 62
_SALTS_PER_BLOCK = 7
_LINK_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("id", "n_links", "root")]
)


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Group ``items`` by non-null ``fingerprint``, returning the minimum ``id`` as representative and ``n_copies``."""
    fingerprinted = items.where(F.col("fingerprint").isNotNull())
    return fingerprinted.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )


def link_on_shared_keys(
    records: DataFrame,
    verifier: Callable[[pa.Table], VerifyFn],
    block_records: int = BLOCK_RECORDS,
) -> DataFrame:
    """Return ``(id, n_links, component_id)`` for each linked record. ``component_id`` is the component's minimum id.

    ``records`` must be materialized and have a unique ``id``, ``n_copies`` (the weight of a link to the
    record), distinct ``keys``, ``n_numbers`` (its size) and any columns that ``verifier`` reads from a tile.
    """
    index_records = _build_index_records(records, block_records)
    postings = _explode_salted_keys(index_records)
    probes = _find_probe_blocks(
        postings, postings.select("key", "block").distinct(), "own_block < block"
    )
    link_counts = _verify_tiles(
        _build_tiles(records, index_records, probes, block_records), verifier
    )
    per_record = union_by_name(
        [link_counts, _assign_component_ids(link_counts)]
    ).groupBy("id")
    return per_record.agg(
        F.sum("n_links").alias("n_links"), F.max("component_id").alias("component_id")
    )


def connect_on_shared_keys(
    records: DataFrame,
    verifier: Callable[[pa.Table], VerifyFn],
    block_records: int = BLOCK_RECORDS,
) -> DataFrame:
    """Return the same ``(id, component_id)`` as ``link_on_shared_keys`` without verifying every link in a component.

    In the first pass, each record probes only the last block of each of its keys. In the second, for keys
    that span further blocks, records outside the key's most frequent component probe all of its blocks.
    """
    index_records = _build_index_records(records, block_records)
    postings = _explode_salted_keys(index_records)
    key_blocks = materialize(postings.select("key", "block").distinct())
    key_stats = key_blocks.groupBy("key").agg(
        F.max("block").alias("block"), F.count("*").alias("n_blocks")
    )
    probes = _find_probe_blocks(
        postings, key_stats.where("n_blocks > 1"), "own_block < block"
    )
    first_pass = _verify_tiles(
        _build_tiles(records, index_records, probes, block_records), verifier
    )

    labels = connected_components(first_pass.selectExpr("id AS a", "root AS b")).toDF(
        "id", "label"
    )
    pending = _salted_key_join(
        postings, key_stats.where("n_blocks > 2").select("key")
    ).join(labels, "id", "left")
    pending = materialize(pending.withColumn("label", F.coalesce("label", "id")))
    most_frequent_label = F.max_by("label", F.struct("count", "label")).alias(
        "commonest"
    )
    top_labels = (
        pending.groupBy("key", "label").count().groupBy("key").agg(most_frequent_label)
    )
    probes = _find_probe_blocks(
        materialize(_salted_key_join(pending, top_labels).where("label != commonest")),
        key_blocks,
        "own_block != block",
    )
    second_pass = _verify_tiles(
        _build_tiles(records, index_records, probes, block_records, hosts_meet=False),
        verifier,
    )
    return _assign_component_ids(union_by_name([first_pass, second_pass]))


def propagate_to_duplicates(
    items: DataFrame, duplicate_groups: DataFrame, linked: DataFrame
) -> DataFrame:
    """Add each item's group ``component_id``, and ``n_links`` if present. Exact duplicates count as linked."""
    group_columns = {"component_id": F.coalesce("component_id", "id")}
    singleton_columns = {"component_id": F.col("id")}
    if "n_links" in linked.columns:
        group_columns["n_links"], singleton_columns["n_links"] = F.zeroifnull(
            "n_links"
        ) + F.col("n_copies") - 1, F.lit(0)
    group_results = (
        duplicate_groups.join(linked, "id", "left")
        .withColumns(group_columns)
        .select("fingerprint", *group_columns)
    )
    has_fingerprint = F.col("fingerprint").isNotNull()
    grouped_items = lookup_join(
        items.where(has_fingerprint), group_results, "fingerprint"
    )
    return union_by_name(
        [grouped_items, items.where(~has_fingerprint).withColumns(singleton_columns)]
    ).drop("fingerprint")


def _build_index_records(records: DataFrame, block_records: int) -> DataFrame:
    """Return ``(id, weight, shared_keys, block)`` for each record that shares a key with another."""
    weight = (F.floor(F.col("n_numbers") / _VALUES_PER_RECORD) + 1).alias("weight")
    postings = records.select("id", weight, F.explode("keys").alias("key"))
    key_counts = postings.groupBy("key").count().where("count > 1")
    per_record = lookup_join(postings, key_counts, "key", "inner").groupBy(
        "id", "weight"
    )
    blocking_key = F.max_by("key", F.struct("count", "key")).alias("home")
    keyed_records = materialize(
        per_record.agg(blocking_key, F.collect_list("key").alias("shared_keys"))
    )
    index_records = materialize(_assign_blocks(keyed_records, block_records))
    discard(keyed_records)
    return index_records


def _assign_blocks(keyed_records: DataFrame, block_records: int) -> DataFrame:
    """Assign each record to a block by its blocking key (``home``).

    Small keys are hashed into shared blocks. A hot key is split across dedicated blocks, which sort
    last so that their records probe the fewest other blocks.
    """
    n_shared_blocks = (
        keyed_records.agg(F.sum("weight")).first()[0] or 0
    ) // block_records + 1
    hot_keys = (
        keyed_records.groupBy("home")
        .agg((F.sum("weight") / block_records).alias("blocks"))
        .where("blocks > 0.25")
    )
    salt = F.pmod(F.xxhash64("id"), F.ceil("blocks"))
    split_block = (
        F.shiftrightunsigned(F.xxhash64("home", salt), 2) + _SPLIT_BLOCK_ID_OFFSET
    )
    block = F.when(
        F.col("blocks").isNull(), F.pmod(F.xxhash64("home"), F.lit(n_shared_blocks))
    ).otherwise(split_block)
    return lookup_join(keyed_records, hot_keys, "home").select(
        "id", "weight", "shared_keys", block.alias("block")
    )


def _explode_salted_keys(index_records: DataFrame) -> DataFrame:
    """Return one row per record and shared key, salted within its block so that few rows share a ``(key, lane)``."""
    salt = F.hash("block", F.pmod(F.xxhash64("id"), F.lit(_SALTS_PER_BLOCK)))
    return index_records.select(
        "id",
        "weight",
        "block",
        salt.alias("lane"),
        F.explode("shared_keys").alias("key"),
    )


def _salted_key_join(postings: DataFrame, key_lookup: DataFrame) -> DataFrame:
    """Join ``postings`` to ``key_lookup`` on ``key``, replicating lookup rows per salt to avoid skew from hot keys."""
    salted_lookup = lookup_join(
        postings.select("key", "lane").distinct(),
        key_lookup,
        "key",
        "inner",
        keys_from=postings,
    )
    return postings.join(salted_lookup, ["key", "lane"])


def _find_probe_blocks(
    postings: DataFrame, key_blocks: DataFrame, condition: str
) -> DataFrame:
    joined = _salted_key_join(
        postings, key_blocks.selectExpr("key", "block AS visited")
    )
    joined = joined.withColumnRenamed("block", "own_block").withColumnRenamed(
        "visited", "block"
    )
    return materialize(
        joined.where(condition).select("id", "weight", "block").distinct()
    )


def _build_tiles(
    records: DataFrame,
    index_records: DataFrame,
    probes: DataFrame,
    block_records: int,
    hosts_meet: bool = True,
) -> DataFrame:
    """Replicate each record to every tile ``(block, turn)`` that needs it.

    Index records are flagged ``at_home`` and are compared with each other only in turn 0, which is
    skipped if ``hosts_meet`` is false.
    """
    tile_counts = probes.groupBy("block").agg(
        F.least(F.ceil(F.sum("weight") / block_records), F.count("*")).alias("turns")
    )
    assignments = union_by_name(
        df.select("id", "block", F.lit(df is index_records).alias("at_home"))
        for df in (index_records, probes)
    )
    assignments = lookup_join(
        assignments, tile_counts, "block", "left" if hosts_meet else "inner"
    ).fillna({"turns": 1})
    probe_tile = F.array(F.pmod(F.xxhash64("id", "block"), F.col("turns")))
    tile_index = F.explode(
        F.when(F.col("at_home"), F.sequence(F.lit(0), F.col("turns") - 1)).otherwise(
            probe_tile
        )
    )
    tiles = assignments.select("id", "block", "at_home", tile_index.alias("turn")).join(
        records.drop("n_numbers"), "id"
    )
    return tiles if hosts_meet else tiles.withColumn("turn", F.col("turn") + 1)


def _verify_tiles(
    tiles: DataFrame, verifier: Callable[[pa.Table], VerifyFn]
) -> DataFrame:
    grouped_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "block", "turn"
    ).groupBy("block", "turn")
    return materialize(
        grouped_tiles.applyInArrow(
            lambda tile: _join_tile(tile, verifier),
            from_arrow_schema(_LINK_COUNTS_SCHEMA),
        )
    )


def _assign_component_ids(link_counts: DataFrame) -> DataFrame:
    labels = connected_components(link_counts.selectExpr("id AS a", "root AS b")).toDF(
        "id", "label"
    )
    return lookup_join(
        labels, labels.groupBy("label").agg(F.min("id").alias("component_id")), "label"
    ).drop("label")


def _join_tile(tile: pa.Table, verifier: Callable[[pa.Table], VerifyFn]) -> pa.Table:
    """Join a tile's probe records to its index records on their keys. In turn 0, also self-join the index records."""
    tile = tile.sort_by(
        [("at_home", "descending"), ("id", "ascending")]
    ).combine_chunks()
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_indexed = int(tile["at_home"].to_numpy().sum())
    keys, offsets = from_lists(tile["keys"])
    row_indices = offsets_to_row_indices(offsets)
    key_order = np.argsort(keys[: offsets[n_indexed]], kind="stable")
    starts, ends = (
        np.searchsorted(keys[key_order], keys, side) for side in ("left", "right")
    )
    # Compare each index record only with earlier ones, so that each pair is evaluated once.
    ends[key_order] = (
        np.arange(len(key_order)) if tile["turn"][0].as_py() == 0 else starts[key_order]
    )

    verify = verifier(tile)
    n_links = np.zeros(len(ids), np.int64)
    adjacency = {0: np.zeros(0, np.int64)}
    for record in np.unique(row_indices[ends > starts]).tolist():
        key_slice = slice(offsets[record], offsets[record + 1])
        match_counts = ends[key_slice] - starts[key_slice]
        key_matches = key_order[concat_ranges(starts[key_slice], match_counts)]
        candidates, first_match = _unique_with_first_index(
            row_indices[key_matches], n_indexed
        )
        record_pos = np.searchsorted(np.cumsum(match_counts), first_match, "right")
        adjacency[record] = neighbours = verify(
            record,
            candidates,
            record_pos,
            key_matches[first_match] - offsets[candidates],
        )
        n_links[record] += n_copies[neighbours].sum()
        n_links[neighbours] += n_copies[record]

    edge_sources = np.repeat(
        list(adjacency), [len(neighbours) for neighbours in adjacency.values()]
    )
    members, roots = find_local_components(
        edge_sources, np.concatenate(list(adjacency.values()))
    )
    return pa.table(
        [ids[members], n_links[members], ids[roots]], schema=_LINK_COUNTS_SCHEMA
    )


def _unique_with_first_index(
    values: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the first index of each, without sorting. All values must be below ``limit``."""
    first_index = np.full(limit, len(values))
    np.minimum.at(first_index, values, np.arange(len(values)))
    unique_values = np.flatnonzero(first_index < len(values))
    return unique_values, first_index[unique_values]
