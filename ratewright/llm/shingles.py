"""Word shingles of documents, and a count over the whole corpus of how many each shares with any other."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    bounds_of,
    mix,
    owners_of,
    ranges,
    row_sums,
    starts_run,
    to_lists,
    to_struct,
)
from ratewright.llm.parcels import PARCEL_ROWS, PARCELS, Route, by_kind, relay
from ratewright.llm.tasks import map_texts, text_slices
from ratewright.llm.words import AT_SPACES, distinct_per_text, split_words
from ratewright.runtime.parallel import apply_to_buckets, bucket_count

TEXT_BYTES_PER_BUCKET = 12 << 20

_DIGEST = ("size", "sum", "mixed_sum")
_COUNTS = pa.schema([(name, pa.int64()) for name in ("id", "n_shared", *_DIGEST)])
# The kinds of entries: a tag with its owner, a tag that is known to repeat, and a row of ``_COUNTS``.
_OWNED, _REPEATED, _COUNTED = range(3)


def shingle_set(text: str, shingle_words: int) -> Column:
    """A struct of a text's distinct ``shingles`` and their ``fingerprint``, whose first field is their ``size``."""

    def sets_of(texts: pa.Array) -> pa.Array:
        shingles, bounds = _shingles(texts, shingle_words)
        fingerprint = to_struct(**_digest(shingles, bounds))
        return to_struct(
            shingles=to_lists(shingles.view(np.int64), bounds), fingerprint=fingerprint
        )

    return map_texts(
        text,
        sets_of,
        "shingles array<long>, fingerprint struct<size: long, sum: long, mixed_sum: long>",
    )


def count_shared(
    texts: DataFrame, shingle_words: int, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Per ``id`` of ``texts``: the ``fingerprint`` of its set, and ``n_shared``.

    ``n_shared`` is never below the number of the set's shingles that occur in another row. Most
    shingles of a corpus occur once, so they travel packed, as a bucket number and a four-byte tag.
    Equal tags of different shingles only raise the count. A shingle that repeats within a slice of
    the input travels once, so no bucket is hot. Of rows with one id, the largest set is described.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    route = Route(bucket_count(texts.sparkSession, n_bytes, bucket_bytes))
    parcels = relay(
        texts.mapInArrow(partial(_parcels, shingle_words, route), PARCEL_ROWS), route
    )
    returned = relay(
        apply_to_buckets(
            parcels, route.buckets, partial(_count_bucket, route), PARCELS
        ),
        route,
    )
    counts = apply_to_buckets(returned, route.buckets, _sum_per_owner, _COUNTS)
    return counts.select("id", F.struct(*_DIGEST).alias("fingerprint"), "n_shared")


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, AT_SPACES)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = words.run_hashes(
        ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    return distinct_per_text(hashes, bounds_of(counts))


def _digest(shingles: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    sums = [
        row_sums(values.view(np.int64), bounds) for values in (shingles, mix(shingles))
    ]
    return dict(zip(_DIGEST, [np.diff(bounds), *sums], strict=True))


def _parcels(
    shingle_words: int, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            yield from _pack(
                batch["id"][rows].to_numpy(), *_shingles(texts, shingle_words), route
            )


def _pack(
    ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, route: Route
) -> Iterator[pa.RecordBatch]:
    """The parcels of one slice.

    Shingles that repeat within it are counted for their owners at once. Each count takes the first hop
    that its shingles would have taken. What arrives there then means the same however the rows were
    sliced, so a task may be run again while others keep its first output.
    """
    repeated = _repeated(shingles)
    owners = owners_of(bounds)
    lone = shingles[~repeated]
    shared = np.unique(shingles[repeated], return_counts=True)[0]
    yield route.pack(
        _bucket_of(lone, route), [_tag_of(lone), ids[owners[~repeated]]], _OWNED
    )
    yield route.pack(_bucket_of(shared, route), [_tag_of(shared)], _REPEATED)

    homes = _home_of(ids, route)
    width = route.widths[0]
    hops = (
        owners[repeated] * route.buckets
        + _bucket_of(shingles[repeated], route) // width * width
    )
    hops, n_shared = np.unique(hops, return_counts=True)
    sharing, first = np.divmod(hops, route.buckets)
    counts = np.zeros((len(_COUNTS), len(hops)), np.int64)
    counts[:2] = ids[sharing], n_shared
    digests = [ids, np.zeros_like(ids), *_digest(shingles, bounds).values()]
    buckets = np.append(
        first + homes[sharing] % np.minimum(width, route.buckets - first), homes
    )
    yield route.pack(buckets, np.hstack((counts, digests)), _COUNTED)


def _bucket_of(hashes: np.ndarray, route: Route) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(route.buckets) >> np.uint64(32)).view(
        np.int64
    )


def _home_of(ids: np.ndarray, route: Route) -> np.ndarray:
    return _bucket_of(mix(ids.view(np.uint64)), route)


def _tag_of(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & 0xFFFFFFFF


def _count_bucket(route: Route, parcels: pa.Table) -> pa.Table:
    """Parcels that tell each owner how many of its shingles met another in the bucket, or were counted before."""
    entries = {
        kind: np.zeros((width, 0), np.int64)
        for kind, width in enumerate((2, 1, len(_COUNTS)))
    }
    (tags, owners), (repeated,), counted = (entries | dict(by_kind(parcels))).values()
    sharing = np.unique(
        owners[_repeated(np.append(tags, repeated))[: len(tags)]], return_counts=True
    )
    counts = np.zeros((len(_COUNTS), len(sharing[0])), np.int64)
    counts[:2] = sharing
    counts = np.hstack((counts, counted))
    return pa.table(route.pack(_home_of(counts[0], route), counts))


def _sum_per_owner(parcels: pa.Table) -> pa.Table:
    ((_, counts),) = by_kind(parcels)
    counts = counts[:, np.lexsort(counts[[3, 2, 0]])]
    firsts = np.flatnonzero(starts_run(counts[0]))
    largest = counts[:, np.append(firsts[1:], counts.shape[1]) - 1]
    largest[1] = np.add.reduceat(counts[1], firsts)
    return pa.table(list(largest), schema=_COUNTS)


def _repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    again = np.flatnonzero(~starts_run(values[order]))
    repeated = np.zeros(len(values), bool)
    repeated[order[again]] = repeated[order[again - 1]] = True
    return repeated
