"""Exact BM25 ranking of all documents for a set of query items, using integer arithmetic.

Text is tokenized on non-alphanumeric ASCII characters, and A to Z are lower-cased.

1. *Vectorize.* One scan reduces each text to its length and its term frequencies over the query vocabulary.
2. *Count.* Spark aggregates these vectors into corpus statistics, which determine term weights and term order.
3. *Search.* Each task builds a tree per bounded batch of its vectors and searches it by branch and bound.
   Neither texts nor postings are shuffled, so frequent terms and duplicates do not create hot keys.
4. *Merge.* Each task emits its top ``k`` per item, and Spark merges them into the global top ``k``.

Items are processed in blocks of bounded size, with one scan per block, so the broadcast size is bounded.

Edge cases: a null or empty text has no terms, so such a document is never returned and such an item has no
results. Texts are never truncated. Every document row counts toward the statistics; duplicate rows are
ranked separately, and rows with a null id are not ranked. Ties are broken by ascending id. Items are
deduplicated by id, which may be null, keeping the maximum text. If either input is empty, the result
is empty. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.arrays import (
    from_lists,
    offsets_to_row_indices,
    to_list_array,
    to_struct_array,
)
from ratewright.llm.fp_tree import BranchAndBound, Items, build_tree
from ratewright.llm.frames import doc_id
from ratewright.llm.tasks import map_texts, materialize_low_memory, cache_per_worker
from ratewright.llm.words import SPLIT_ON_PUNCTUATION, extract_word_bytes
from ratewright.operators.joins import union_by_name
from ratewright.operators.ranking import top_k_per_group, with_exclusive_cumsum
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import repartition_if_small

TOP_K = 20
BLOCK_BYTES = 2 << 20

# Bytes counted toward the block size for each of an item's k results.
_BYTES_PER_RESULT = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring: the sum of ``weight * saturation`` over an item's terms, including repeated terms.

    ``k1`` is given in tenths and ``b`` in percent, so that tied scores compare exactly equal.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency of each term, in thousandths."""
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def length_factor(self, n_terms: int, n_documents: int, total_terms: int) -> int:
        """Return the length normalization factor, which is 100 for a document of average length."""
        return (
            100 - self.b_percent + self.b_percent * n_terms * n_documents // total_terms
        )

    def saturation(self, tf: np.ndarray, length_factor: int) -> np.ndarray:
        """Return ``tf / (tf + k1 * length_factor / 100)``, in millionths."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * length_factor)


class _QueryBlock(NamedTuple):
    """The query items and corpus statistics a search task needs. ``ranks`` maps term ids to frequency ranks."""

    item_ids: pa.ChunkedArray
    items: Items
    ranks: np.ndarray
    n_documents: int
    all_terms: int


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` positive scores of each ``(item_id, text)``."""
    if k < 1:
        raise ValueError("At least one document must be asked for")
    texts = repartition_if_small(documents.select(doc_id(), "text"))
    candidates = union_by_name(
        _search_block(texts, block, k, scoring)
        for block in _blocks(items, k, block_bytes)
    )
    ranked = top_k_per_group(candidates, ["item_id"], [F.desc("score"), "doc_id"], k)
    return ranked.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _blocks(items: DataFrame, k: int, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items as Arrow tables that exceed ``block_bytes`` by at most one item."""
    deduplicated = items.groupBy("item_id").agg(
        F.coalesce(F.max(F.col("text").cast("string")), F.lit("")).alias("text")
    )
    item_bytes = F.octet_length("text").cast("long") + k * _BYTES_PER_RESULT
    if (deduplicated.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield deduplicated.toArrow()
        return
    bucketed = with_exclusive_cumsum(deduplicated, ["item_id"], {"before": item_bytes})
    bucketed = materialize(
        bucketed.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    for (block_id,) in bucketed.select("block").distinct().collect():
        yield bucketed.where(F.col("block") == block_id).toArrow()


def _search_block(
    texts: DataFrame, items: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    """Return each partition's top ``k`` per item as materialized ``(item_id, doc_id, score)`` rows."""
    spark = texts.sparkSession
    item_texts = items["text"].combine_chunks()
    vocabulary = extract_word_bytes(item_texts, SPLIT_ON_PUNCTUATION)[0].unique()
    get_vocabulary = cache_per_worker(spark, lambda terms: terms, vocabulary)
    vector = map_texts(
        "text",
        lambda batch: _term_vectors(batch, get_vocabulary()),
        "n long, terms array<int>, tfs array<int>",
    )
    vectors = materialize_low_memory(
        texts.select("doc_id", vector.alias("vector")).select("doc_id", "vector.*")
    )

    n_documents, total_terms = vectors.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()
    term_counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))

    query_vectors = _term_vectors(item_texts, vocabulary)
    (terms, offsets), (query_tfs, _) = from_lists(
        query_vectors.field("terms")
    ), from_lists(query_vectors.field("tfs"))
    weighted_items = Items(
        np.arange(len(items)),
        ranks[terms],
        query_tfs * scoring.weights(doc_freqs, n_documents)[terms],
        offsets,
    )
    block_args = (
        items["item_id"],
        tuple(weighted_items.where(np.diff(offsets) > 0)),
        ranks,
        n_documents,
        total_terms,
    )
    get_block = cache_per_worker(
        spark,
        lambda ids, fields, *rest: _QueryBlock(ids, Items(*fields), *rest),
        *block_args,
    )

    schema = pa.schema(
        [
            ("item_id", items["item_id"].type),
            ("doc_id", pa.int64()),
            ("score", pa.int64()),
        ]
    )
    searchable = vectors.where("doc_id IS NOT NULL AND size(terms) > 0")
    candidates = materialize_low_memory(
        searchable.mapInArrow(
            partial(_search_partition, get_block, k, scoring), from_arrow_schema(schema)
        )
    )
    discard(vectors)
    return candidates


def _term_vectors(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's total term count ``n`` and the ids and frequencies of its in-vocabulary terms."""
    words, word_offsets = extract_word_bytes(texts, SPLIT_ON_PUNCTUATION)
    term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    row_term_keys, tfs = np.unique(
        (offsets_to_row_indices(word_offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    term_offsets = np.searchsorted(row_term_keys >> 32, np.arange(len(word_offsets)))
    terms, tfs = (
        to_list_array(values.astype(np.int32), term_offsets)
        for values in (row_term_keys, tfs)
    )
    return to_struct_array(n=np.diff(word_offsets), terms=terms, tfs=tfs)


def _search_partition(
    get_block: Callable[[], _QueryBlock],
    k: int,
    scoring: Bm25,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build and search one tree per batch, using results from earlier trees to prune later ones."""
    block = get_block()
    searcher = BranchAndBound(block.items, len(block.ranks), k, scoring.saturation)
    for batch in filter(len, batches):
        (terms, offsets), (tfs, _) = from_lists(batch["terms"]), from_lists(
            batch["tfs"]
        )
        length_factors = [
            scoring.length_factor(n, block.n_documents, block.all_terms)
            for n in batch["n"].to_pylist()
        ]
        searcher.search(
            build_tree(
                batch["doc_id"].to_pylist(),
                length_factors,
                block.ranks[terms],
                tfs,
                offsets,
            )
        )
    item_indices, doc_ids, scores = (
        np.array(list(searcher.found()), np.int64).reshape(-1, 3).T
    )
    yield from pa.table(
        {
            "item_id": block.item_ids.take(item_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    ).to_batches()
