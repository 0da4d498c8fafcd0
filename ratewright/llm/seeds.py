"""Match the word n-gram (seed) at every position in a corpus with its first occurrence.

There is one seed per word, so seeds and their matches are shuffled in parcels rather than as rows. A bucket
skewed by a very frequent seed is salted across several tasks: each receives all of the bucket's first
occurrences and a share of its duplicates.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import mix64, concat_ranges, run_start_mask
from ratewright.llm.parcels import (
    PARCEL_SPARK_SCHEMA,
    ShuffleRoute,
    unpack_by_kind,
    iter_parcels,
    extra_tasks_for_range,
    batch_parcels,
    shuffle_to_buckets,
    unpack,
)
from ratewright.llm.tasks import iter_text_slices
from ratewright.llm.words import SPLIT_ON_WHITESPACE, split_words
from ratewright.operators.joins import MAX_SALTED_KEYS
from ratewright.runtime.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 6 << 20

_FILTER_BITS = 21
# A bucket is skewed if it holds at least this many times the seeds of an average task.
_SKEW_THRESHOLD_TASKS = 3
# One bucket's worth of sampled data is enough to detect skew across this many tasks.
_TASKS_PER_SAMPLED_BUCKET = 64


def word_seeds(
    texts: DataFrame, length: int, min_text_words: int, route: ShuffleRoute
) -> DataFrame:
    """Generate parcels with one seed per n-gram of ``length`` words. Document ids must be unique."""
    return texts.mapInArrow(
        partial(_generate_word_seeds, length, min_text_words, route),
        PARCEL_SPARK_SCHEMA,
    )


def pack_seeds(
    route: ShuffleRoute,
    length: int,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    """Pack seeds into parcels. The input must be sorted by ascending document id.

    Buckets are paired: a seed's first occurrence in this batch goes to the even bucket, and its duplicates to the odd one.
    """
    bucket_ids = 2 * (
        (hashes >> np.uint64(32)) * np.uint64(route.buckets) >> np.uint64(32)
    ).view(np.int64)
    candidates = _find_duplicate_candidates(hashes.view(np.int64))
    bucket_ids[candidates] += 1
    bucket_ids[
        np.minimum.reduceat(
            candidates, np.flatnonzero(run_start_mask(hashes[candidates]))
        )
    ] -= 1
    return _with_paired_buckets(route).pack(
        bucket_ids, [hashes.view(np.int64), doc_ids, positions], length
    )


def sample_for_skew(df: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Sample enough texts or parcels to detect skewed buckets. The sample affects only partitioning, never results."""
    n_sampled_buckets = _num_match_tasks(df, route) // _TASKS_PER_SAMPLED_BUCKET + 1
    return df.sample(min(1.0, n_sampled_buckets / route.buckets), seed=1)


def crowded_buckets(sampled_seeds: DataFrame, route: ShuffleRoute) -> dict[int, int]:
    """Estimate from sampled parcels how many extra tasks each of the most skewed buckets needs."""
    n_tasks = _num_match_tasks(sampled_seeds, route)
    if n_tasks < _SKEW_THRESHOLD_TASKS:
        return {}
    sizes = shuffle_to_buckets(sampled_seeds, _with_paired_buckets(route)).select(
        F.shiftright("bucket", 1).alias("bucket"), "size"
    )
    sizes = sizes.rollup("bucket").agg(F.sum("size").alias("size"))
    largest_buckets = dict(
        sizes.orderBy(F.desc("size")).limit(MAX_SALTED_KEYS + 1).collect()
    )
    total_size = largest_buckets.pop(None, 0)
    tasks_by_bucket = {
        bucket: size * n_tasks // total_size for bucket, size in largest_buckets.items()
    }
    return {
        bucket: n_required - 1
        for bucket, n_required in tasks_by_bucket.items()
        if n_required >= _SKEW_THRESHOLD_TASKS
    }


def match_first_occurrences(
    seeds: DataFrame, route: ShuffleRoute, extra_tasks: Mapping[int, int]
) -> DataFrame:
    """Match each seed of a single length with its first occurrence, if that has a lower ``doc_id``.

    ``extra_tasks`` comes from ``crowded_buckets``. Returns parcels in which all matches of a document share
    the same ``bucket``. Decode them with ``unpack_match_runs``.
    """
    partitioned_seeds = _partition_seeds(
        seeds, route, extra_tasks
    ).sortWithinPartitions("bucket")
    return shuffle_to_buckets(
        partitioned_seeds.mapInArrow(
            partial(_match_parcels, route), PARCEL_SPARK_SCHEMA
        ),
        route,
    )


def unpack_match_runs(parcels: pa.Table) -> list[np.ndarray]:
    """Decode a bucket's matches and merge them into runs, returning one array per seed length, shortest first."""
    return [
        merge_matches_into_runs(matches, length)
        for length, matches in unpack_by_kind(parcels)
    ]


def merge_matches_into_runs(matches: np.ndarray, length: int) -> np.ndarray:
    """Merge consecutive matches into runs, sorted by document and position.

    The result has five rows: document id, source id, position, source position and run length.
    """
    doc_ids, source_ids, positions, source_positions = matches = matches[
        :, np.lexsort((matches[2], matches[0]))
    ]
    run_starts = np.flatnonzero(
        run_start_mask(
            doc_ids,
            source_ids,
            positions - source_positions,
            positions - np.arange(len(doc_ids)),
        )
    )
    return np.vstack(
        (matches[:, run_starts], np.diff(run_starts, append=len(doc_ids)) + length - 1)
    )


def _num_match_tasks(df: DataFrame, route: ShuffleRoute) -> int:
    return min(route.buckets, get_shuffle_partitions(df.sparkSession))


def _partition_seeds(
    seeds: DataFrame, route: ShuffleRoute, extra_tasks: Mapping[int, int]
) -> DataFrame:
    """Repartition parcels for matching. Even buckets are replicated to every salt (``lane``); odd buckets are split across them."""
    bucketed = shuffle_to_buckets(
        seeds,
        _with_paired_buckets(route),
        {2 * bucket + 1: n_tasks for bucket, n_tasks in extra_tasks.items()},
    )
    bucket_pair = F.shiftright("bucket", 1)
    n_extra_tasks = extra_tasks_for_range(bucket_pair, extra_tasks)
    # Salt by partition id: a partition's entries are stable across task retries, unlike those of a repacked parcel.
    salt = F.spark_partition_id() % (n_extra_tasks + 1)
    salts = F.when(
        F.col("bucket") % 2 == 0, F.sequence(F.lit(0), n_extra_tasks)
    ).otherwise(F.array(salt))
    salted = bucketed.withColumn("lane", salts).withColumn("lane", F.explode("lane"))
    return salted.repartitionById(
        _num_match_tasks(seeds, route), bucket_pair + F.col("lane")
    )


def _with_paired_buckets(route: ShuffleRoute) -> ShuffleRoute:
    return replace(route, buckets=2 * route.buckets)


def _generate_word_seeds(
    length: int,
    min_text_words: int,
    route: ShuffleRoute,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = split_words(texts, SPLIT_ON_WHITESPACE)
            doc_ids = batch["doc_id"][rows].to_numpy()
            id_order = np.argsort(doc_ids)
            seed_counts = np.where(
                words.counts >= max(min_text_words, length),
                words.counts - length + 1,
                0,
            )[id_order]
            positions = concat_ranges(np.zeros_like(seed_counts), seed_counts)
            hashes = words.run_hashes(
                positions + np.repeat(words.bounds[id_order], seed_counts), length
            )
            yield pack_seeds(
                route,
                length,
                hashes,
                np.repeat(doc_ids[id_order], seed_counts),
                positions,
            )


def _match_parcels(
    route: ShuffleRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each odd bucket against its even bucket. Only the even one is held in memory, so frequent seeds are streamed."""
    for (bucket, length, salt), group in groupby(
        iter_parcels(batches), itemgetter("bucket", "kind", "lane")
    ):
        if bucket % 2 == 0:
            first_occurrences, duplicates = _split_first_occurrences(
                unpack(list(group))
            )
            if salt == 0:
                yield _pack_matches(duplicates, first_occurrences, route, length)
        else:
            yield from (
                _pack_matches(unpack(parcel_batch), first_occurrences, route, length)
                for parcel_batch in batch_parcels(group)
            )


def _split_first_occurrences(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split seeds into first occurrences (lowest document id, then position) and duplicates."""
    candidates = _find_duplicate_candidates(seeds[0])
    group_starts = np.flatnonzero(run_start_mask(seeds[0, candidates]))
    is_first = np.ones(len(candidates), bool)
    for column in seeds[1:, candidates]:
        group_min = np.minimum.reduceat(
            np.where(is_first, column, np.iinfo(np.int64).max), group_starts
        )
        is_first &= column == np.repeat(
            group_min, np.diff(group_starts, append=len(candidates))
        )
    is_duplicate = np.zeros(seeds.shape[1], bool)
    is_duplicate[candidates[~is_first]] = True
    return seeds.compress(~is_duplicate, axis=1), seeds.compress(is_duplicate, axis=1)


def _pack_matches(
    seeds: np.ndarray, first_occurrences: np.ndarray, route: ShuffleRoute, length: int
) -> pa.RecordBatch:
    hashes, doc_ids, positions = seeds
    first_occurrences = first_occurrences.take(
        _find_candidate_indices(first_occurrences[0], hashes), axis=1
    )
    source_ids, source_positions = first_occurrences[1:].take(
        np.searchsorted(first_occurrences[0], hashes), axis=1
    )
    match_indices = np.flatnonzero(source_ids < doc_ids)
    columns = [
        column[match_indices]
        for column in (doc_ids, source_ids, positions, source_positions)
    ]
    return route.pack(
        mix64(columns[0].view(np.uint64)) % route.buckets, columns, length
    )


def _find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Apply ``_find_candidate_indices`` to the duplicated hashes. A full argsort would be several times slower."""
    sorted_hashes = np.sort(hashes)
    return _find_candidate_indices(
        hashes, sorted_hashes[~run_start_mask(sorted_hashes)]
    )


def _find_candidate_indices(
    hashes: np.ndarray, target_hashes: np.ndarray
) -> np.ndarray:
    """Return all indices of the target hashes, plus a few false positives, sorted by hash."""
    mask = (1 << _FILTER_BITS) - 1
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[target_hashes & mask] = True
    indices = np.flatnonzero(bitmap.take(hashes & mask))
    return indices[np.argsort(hashes[indices])]
