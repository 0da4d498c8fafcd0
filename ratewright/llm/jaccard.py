"""Exact self-join of documents on the Jaccard similarity of their word shingles (PPJoin+, Xiao et al., 2008).

Text is split on ASCII whitespace, with A to Z lower-cased. Each document becomes the set of 64-bit
hashes of its distinct shingles; a text shorter than one shingle is treated as a single shingle.

Shingles are sorted by ascending frequency. Two similar sets must share one of their first few, the
*prefix*. Shingles unique to one document sort first and match nothing, so a document whose prefix
contains only those is pruned after a single count over the corpus. The rest are deduplicated by set
and joined on their prefixes. Each candidate pair is evaluated once, at its first shared shingle, and
must pass the length, positional and suffix filters before its overlap is computed.

Templated documents produce *twins*: sets of equal size that differ only in their unique shingles.
Twins have the same overlap with every other set, so only one representative per group is joined.

Edge cases: null, empty or blank text has an empty set and matches nothing. Rows with a null id are
not compared. Rows with the same id are treated as one document, using the largest of their sets.
Frequency ties are broken by shingle hash, which does not affect the result.
Texts are never truncated, empty input yields no rows, and other columns are ignored.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from ratewright.llm.frames import join_materialized, doc_id, deduplicate_by_id
from ratewright.llm.key_join import (
    BLOCK_RECORDS,
    connect_on_shared_keys,
    group_exact_duplicates,
    link_on_shared_keys,
    propagate_to_duplicates,
)
from ratewright.llm.shingles import count_shared_shingles, shingle_set
from ratewright.llm.tasks import materialize_low_memory
from ratewright.operators.joins import lookup_join
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import repartition_if_small

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_SUFFIX_PARTS = 8
_MIN_TWIN_GROUP_SIZE = 16


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_records: int = BLOCK_RECORDS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked when their Jaccard similarity is at least ``min_percent`` percent.
    ``n_links`` is the number of other documents linked directly, and ``component_id`` is the minimum id
    in the document's connected component. If ``count_links`` is false, ``n_links`` is omitted; the
    components are the same, and large groups of near duplicates are much cheaper to process.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = repartition_if_small(
        documents.select(doc_id().alias("id"), F.col("text").cast("string")).dropna(
            subset=["id"]
        )
    )
    set_size = F.col("fingerprint.size")
    is_candidate = (set_size > 0) & (100 * F.col("n_shared") >= min_percent * set_size)
    shingle_counts = count_shared_shingles(texts, shingle_words)
    items = materialize_low_memory(
        shingle_counts.select(
            "id",
            set_size.alias("n_shingles"),
            F.when(is_candidate, F.col("fingerprint")).alias("fingerprint"),
        )
    )
    duplicate_groups = materialize(
        group_exact_duplicates(items).select("id", "fingerprint", "n_copies")
    )
    records = _build_prefix_records(texts, duplicate_groups, shingle_words, min_percent)
    join_fn = partial(
        link_on_shared_keys if count_links else connect_on_shared_keys,
        verifier=partial(OverlapVerifier, min_percent=min_percent),
        block_records=block_records,
    )
    twins = _find_twin_groups(records, min_percent)
    linked = (
        join_fn(records)
        if twins.isEmpty()
        else _join_with_collapsed_twins(records, twins, join_fn)
    )
    discard(records)
    return propagate_to_duplicates(items, duplicate_groups, linked).withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep only the rows that have the minimum id in their component or a null id. Rows are returned unchanged.

    Among rows with the same id, the one with the longest text is kept.
    """
    duplicates = jaccard_join(
        documents, shingle_words, min_percent, count_links=False
    ).where("doc_id != component_id")
    return join_materialized(
        deduplicate_by_id(documents),
        doc_id(),
        materialize(duplicates.select("doc_id")),
        "left_anti",
    )


class OverlapVerifier:
    """Applies the PPJoin+ filters and the exact overlap check to the records of one tile.

    A record lists only the shingles it shares with another record. Unique shingles would sort first,
    so omitting them does not change the number of shingles at or after any shared one.
    """

    def __init__(self, tile: pa.Table, min_percent: int):
        (shingles, self._bounds), (frequencies, _) = from_lists(
            tile["shingles"]
        ), from_lists(tile["frequencies"])
        order = np.lexsort((shingles, frequencies))
        self._ranks = np.empty(len(order), np.int32)
        self._ranks[order] = np.cumsum(run_start_mask(shingles[order])) - 1
        self._by_record = offsets_to_row_indices(self._bounds) << 32 | self._ranks
        self._is_own = np.zeros(len(order), np.int32)
        self._listed = np.diff(self._bounds)
        self._sizes = tile["size"].to_numpy()
        self._percent = min_percent

    def __call__(
        self,
        record: int,
        candidates: np.ndarray,
        record_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        record_size = self._sizes[record]
        candidate_sizes = self._sizes[candidates]
        min_overlap = -(
            -self._percent * (record_size + candidate_sizes) // (100 + self._percent)
        )
        passes_length = 100 * np.minimum(
            record_size, candidate_sizes
        ) >= self._percent * np.maximum(record_size, candidate_sizes)
        passes_position = (
            np.minimum(
                self._listed[record] - record_pos,
                self._listed[candidates] - candidate_pos,
            )
            >= min_overlap
        )
        remaining = np.flatnonzero(passes_length & passes_position)
        if len(remaining):
            max_overlap = self._suffix_bound(
                record,
                candidates[remaining],
                record_pos[remaining],
                candidate_pos[remaining],
            )
            remaining = remaining[max_overlap >= min_overlap[remaining]]
        if len(remaining):
            remaining = remaining[
                self._overlaps(record, candidates[remaining]) >= min_overlap[remaining]
            ]
        return candidates[remaining]

    def _own(self, record: int) -> np.ndarray:
        return self._ranks[self._bounds[record] : self._bounds[record + 1]]

    def _suffix_bound(
        self,
        record: int,
        candidates: np.ndarray,
        record_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at the same pivots and summing each part's shorter length."""
        record_ranks = self._own(record)
        record_splits = (
            np.arange(_SUFFIX_PARTS + 1) * len(record_ranks) // _SUFFIX_PARTS
        )
        pivots = np.append(record_ranks, record_ranks[-1] + 1)[record_splits]
        candidate_splits = (
            np.searchsorted(self._by_record, candidates[:, None] << 32 | pivots)
            - self._bounds[candidates, None]
        )
        record_lengths = np.diff(np.maximum(record_splits, record_pos[:, None]))
        candidate_lengths = np.diff(
            np.maximum(candidate_splits, candidate_pos[:, None])
        )
        return np.minimum(record_lengths, candidate_lengths).sum(axis=1)

    def _overlaps(self, record: int, candidates: np.ndarray) -> np.ndarray:
        self._is_own[self._own(record)] = 1
        is_shared = self._is_own[
            self._ranks[
                concat_ranges(self._bounds[candidates], self._listed[candidates])
            ]
        ]
        self._is_own[self._own(record)] = 0
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._listed[candidates])[:-1]
        )


def _build_prefix_records(
    texts: DataFrame, duplicate_groups: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each duplicate group's shared shingles by ascending frequency, with those in its prefix as ``keys``."""
    shingled = join_materialized(
        texts, F.col("id"), duplicate_groups, "inner"
    ).withColumn("set", shingle_set("text", shingle_words))
    shingle_sets = materialize_low_memory(
        shingled.where("set.fingerprint = fingerprint").select("id", "set.shingles")
    )
    postings = shingle_sets.select("id", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    sorted_shingles = F.sort_array(
        F.collect_set(F.struct("frequency", "shingle"))
    ).alias("shared")
    ranked = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .groupBy("id")
        .agg(sorted_shingles)
        .join(duplicate_groups, "id")
    )
    shared_prefix_length = (
        F.size("shared")
        - F.expr(f"({min_percent} * fingerprint.size + 99) div 100").cast("int")
        + 1
    )
    records = ranked.where(shared_prefix_length > 0).select(
        "id",
        "n_copies",
        "fingerprint.size",
        F.size("shared").alias("n_numbers"),
        F.slice("shared.shingle", 1, shared_prefix_length).alias("keys"),
        F.col("shared.shingle").alias("shingles"),
        F.col("shared.frequency").alias("frequencies"),
    )
    materialized_records = materialize_low_memory(records)
    discard(shingle_sets)
    return materialized_records


def _find_twin_groups(records: DataFrame, min_percent: int) -> DataFrame:
    """Return the members of each large group of mutually linked twins, with the group's minimum id and row count."""
    twin_key = F.struct(
        "size", F.xxhash64("shingles"), F.xxhash64("size", "shingles")
    ).alias("alike")
    eligible = records.where(
        (100 + min_percent) * F.col("n_numbers").cast("long")
        >= 2 * min_percent * F.col("size")
    )
    keyed_records = materialize(
        eligible.select("id", F.col("n_copies").alias("n_own"), twin_key)
    )
    aggregates = (
        F.min("id").alias("head"),
        F.sum("n_own").alias("n_all"),
        F.count("*").alias("n"),
    )
    groups = (
        keyed_records.groupBy("alike")
        .agg(*aggregates)
        .where(F.col("n") >= _MIN_TWIN_GROUP_SIZE)
    )
    return materialize(
        lookup_join(keyed_records, groups, "alike", "inner").drop("alike", "n")
    )


def _join_with_collapsed_twins(
    records: DataFrame, twins: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    annotated = join_materialized(records, F.col("id"), twins).withColumn(
        "n_copies", F.coalesce("n_all", "n_copies")
    )
    representatives = materialize(
        annotated.where("head IS NULL OR head = id").select(records.columns)
    )
    linked = materialize(join_fn(representatives))
    discard(representatives)
    inherited_columns = {"component_id": F.coalesce("component_id", "head")}
    if "n_links" in linked.columns:
        inherited_columns["n_links"] = (
            F.zeroifnull("n_links") + F.col("n_all") - F.col("n_own")
        )
    twin_results = lookup_join(
        twins, linked.withColumnRenamed("id", "head"), "head"
    ).withColumns(inherited_columns)
    return linked.join(twins, "id", "left_anti").unionByName(
        twin_results.select(linked.columns)
    )
