"""Find and remove exact and near-duplicate passages across documents.

Text is split into words on ASCII whitespace, with A to Z lowercased.

1. *Seed.* Generate word n-grams (seeds) at every position, in three lengths: one short enough that every
   passage has an unedited seed, one twice as long, which rarely matches by chance, and one of ``min_words``.
2. *Join.* Match each seed only with its first occurrence, in the document with the lowest id. The number
   of pairs is therefore linear, not quadratic, in the number of documents that share a passage.
3. *Chain.* Chain the matches of each document pair in order, with a gap penalty.
4. *Retry.* Where chains find only partial copies, join and chain pairs of distant seeds in the same way,
   which bypasses any number of partial copies (see ``near_misses``).
5. *Align.* Fetch and align only the pages (fixed-size blocks of words) around each candidate chain.

Every word of an exact duplicate of ``min_words`` words is covered by a long seed, and so by a reported
passage, regardless of which documents contain parts of it. A near duplicate can be missed only if nearly
all its seeds first occur elsewhere, and either a single partial copy contains all of them or they cover
less than half of ``min_words``.

Edge cases: null or empty texts have no passages, and duplicates within one document are not reported.
Texts are never truncated. Rows with a null id are skipped. If rows share an id, the longest text is used.
A seed that occurs several times in its source is matched at the first position, and ties between chains
go to the earliest. Empty input gives empty output, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from ratewright.llm.chaining import GAP_COST, Anchor, align_chain, find_best_chains
from ratewright.llm.frames import (
    join_materialized,
    doc_id,
    deduplicate_by_id,
    rewrite_texts,
    row_key,
)
from ratewright.llm.near_misses import NearMisses, split_pair_matches
from ratewright.llm.parcels import (
    PARCEL_ARROW_SCHEMA,
    ShuffleRoute,
    batch_parcels,
    unpack,
)
from ratewright.llm.seeds import (
    TEXT_BYTES_PER_BUCKET,
    crowded_buckets,
    sample_for_skew,
    match_first_occurrences,
    unpack_match_runs,
    pack_seeds,
    merge_matches_into_runs,
    word_seeds,
)
from ratewright.llm.spans import merge_spans, remove_word_spans
from ratewright.llm.tasks import map_texts, materialize_low_memory
from ratewright.llm.words import SPLIT_ON_WHITESPACE, split_words
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.parallel import (
    apply_to_buckets,
    choose_bucket_count,
    run_in_parallel,
)
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import repartition_if_small

_PAGE_WORDS = 128
# Minimum context fetched on each side of a chain, so that the alignment can extend beyond it.
_MARGIN_WORDS = 96
_ALIGNMENT_FIELDS = ("start", "end", "source_start", "source_end", "n_edits")
_CHAINS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("source_doc_id", pa.int64()),
        ("chain", pa.int32()),
        ("anchors", pa.list_(pa.int32())),
    ]
)
_CHAINS_AND_SEEDS_SCHEMA = pa.unify_schemas([_CHAINS_SCHEMA, PARCEL_ARROW_SCHEMA])

# (doc_id, source_doc_id, shared anchors)
_Chain = tuple[int, int, list[Anchor]]


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage thresholds: at least ``min_words`` words and at most ``1 - min_identity`` word edits per word.

    Shorter duplicates are not padded to reach ``min_words``: an extension at either end needs two words per edit.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "A passage needs at least one word, and an identity above 0 and up to 1"
            )

    @property
    def seed_words(self) -> int:
        """The longest unedited run that every passage must contain, even if its edits are evenly spaced."""
        return ceil((self.min_words - self._edits) / (self._edits + 1))

    @property
    def min_span(self) -> int:
        """The minimum span of a passage's unedited seeds, given that each edit breaks at most ``seed_words`` seeds."""
        return max(
            self.seed_words, ceil(self.min_words - self.seed_words * self._edits)
        )

    @property
    def min_source_words(self) -> int:
        """The minimum number of words in a text that can be the source of a passage."""
        return ceil(self.min_words - self._edits)

    @property
    def _edits(self) -> Fraction:
        return self.min_words * (1 - Fraction(str(self.min_identity)))


def find_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that duplicates text from a source document with a lower id.

    The columns are ``doc_id``, ``source_doc_id``, ``start``, ``end``, ``source_start``,
    ``source_end``, ``n_edits`` and ``identity``. Positions are zero-based word offsets, end-exclusive.
    Passages with different sources may overlap.
    """
    return _compute_passages(_prepare_texts(documents), search)


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate passage from ``text``. No rows are dropped."""
    texts = _prepare_texts(documents)
    spans = materialize(merge_spans(_compute_passages(texts, search), "doc_id"))
    keyed_spans = join_materialized(
        texts.select(row_key().alias("key")), F.col("key.doc_id"), spans, "inner"
    )
    return rewrite_texts(
        documents,
        row_key(),
        materialize(keyed_spans),
        lambda text, word_spans: remove_word_spans(text, word_spans, r"\s"),
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return repartition_if_small(
        deduplicate_by_id(
            documents.select(doc_id(), F.col("text").cast("string")).dropna()
        )
    )


def _compute_passages(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    route = ShuffleRoute(
        choose_bucket_count(texts.sparkSession, n_bytes, TEXT_BYTES_PER_BUCKET)
    )
    matches = _find_seed_matches(texts, search, route)
    first_pass = apply_to_buckets(
        union_by_name(matches),
        route.buckets,
        partial(_chain_first_pass, search, route),
        _CHAINS_AND_SEEDS_SCHEMA,
    )
    first_pass = materialize_low_memory(first_pass)
    discard(*matches)
    pair_seeds = first_pass.select(PARCEL_ARROW_SCHEMA.names).where("size IS NOT NULL")
    pair_matches = match_first_occurrences(
        pair_seeds, route, crowded_buckets(sample_for_skew(pair_seeds, route), route)
    )
    second_pass = apply_to_buckets(
        pair_matches, route.buckets, partial(_chain_second_pass, search), _CHAINS_SCHEMA
    )
    required_pages = materialize_low_memory(
        _list_required_pages(
            union_by_name(
                [
                    first_pass.select(_CHAINS_SCHEMA.names).where("chain IS NOT NULL"),
                    second_pass,
                ]
            )
        )
    )
    discard(first_pass)
    alignments = _fetch_excerpts(required_pages, texts).select(
        "doc_id", "source_doc_id", _compute_alignments(search).alias("found")
    )
    fields = [
        F.col("alignment")[index].alias(name)
        for index, name in enumerate(_ALIGNMENT_FIELDS)
    ]
    passages = alignments.withColumn("alignment", F.explode("found")).select(
        "doc_id", "source_doc_id", *fields
    )
    max_length = F.greatest(
        F.col("end") - F.col("start"), F.col("source_end") - F.col("source_start")
    )
    return _drop_nested_passages(passages).withColumn(
        "identity", 1 - F.col("n_edits") / max_length
    )


def _find_seed_matches(
    texts: DataFrame, search: PassageSearchConfig, route: ShuffleRoute
) -> list[DataFrame]:
    """Materialize the matches for each seed length. Lengths run sequentially so only one set of seeds is on disk at a time."""
    seed_lengths = sorted(
        {
            search.seed_words,
            min(2 * search.seed_words, search.min_words),
            search.min_words,
        }
    )
    generate_seeds = partial(
        word_seeds, min_text_words=search.min_source_words, route=route
    )
    sample = materialize(sample_for_skew(texts, route))
    extra_tasks_per_length = run_in_parallel(
        texts.sparkSession,
        *[
            partial(crowded_buckets, generate_seeds(sample, n), route)
            for n in seed_lengths
        ],
    )
    discard(sample)
    return [
        materialize_low_memory(
            match_first_occurrences(generate_seeds(texts, length), route, extra_tasks)
        )
        for length, extra_tasks in zip(
            seed_lengths, extra_tasks_per_length, strict=True
        )
    ]


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another of the same document pair, since several chains can align the same words."""
    order = ["start", F.desc("end"), "n_edits", "source_start", "source_end"]
    preceding_rows = (
        Window.partitionBy("doc_id", "source_doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", F.max("end").over(preceding_rows))
        .where("reach IS NULL OR reach < end")
        .drop("reach")
    )


def _chain_first_pass(
    search: PassageSearchConfig, route: ShuffleRoute, parcels: pa.Table
) -> pa.Table:
    """Return the chains for a bucket's documents, plus parcels of pair seeds around their near misses."""
    short_seed_runs, *long_seed_runs = unpack_match_runs(parcels)
    chains = _build_chains(
        _drop_repetitive_runs(
            np.hstack([short_seed_runs, *long_seed_runs]), search.min_words
        ),
        search.min_span,
    )
    doc_anchors = [(doc, anchors) for doc, _, anchors in chains]
    near_misses = NearMisses(
        short_seed_runs,
        doc_anchors,
        search.seed_words,
        search.min_words,
        search.min_identity,
    )
    chains += [
        (doc, source, [anchor])
        for doc, source, *anchor in near_misses.continuations().T.tolist()
    ]
    seeds = [
        pack_seeds(route, search.seed_words, *batch)
        for batch in near_misses.pair_seeds()
    ]
    return pa.concat_tables(
        [
            _chains_to_table(chains, 1),
            pa.Table.from_batches(seeds, PARCEL_ARROW_SCHEMA),
        ],
        promote_options="default",
    )


def _chain_second_pass(search: PassageSearchConfig, parcels: pa.Table) -> pa.Table:
    """Build chains from pair seed matches. These rarely occur by chance, so even a single match is worth aligning."""
    matches = np.hstack(
        [
            split_pair_matches(unpack(batch))
            for batch in batch_parcels(parcels.to_pylist())
        ]
    )
    return _chains_to_table(
        _build_chains(
            merge_matches_into_runs(matches, search.seed_words), search.seed_words
        ),
        -1,
    )


def _drop_repetitive_runs(runs: np.ndarray, min_words: int) -> np.ndarray:
    """Drop redundant runs from repetitive text, which matches the same source passage at every position.

    Among such runs that start within one window of their own length, the first and last cover all the words.
    """
    doc_ids, source_ids, positions, source_positions, lengths = runs
    is_group_start = run_start_mask(
        doc_ids, source_ids, source_positions, lengths, positions // lengths
    )
    return runs[
        :, is_group_start | np.append(is_group_start[1:], True) | (lengths < min_words)
    ]


def _build_chains(runs: np.ndarray, min_span: int) -> list[_Chain]:
    """Build the candidate chains for every document pair."""
    runs = runs[:, np.lexsort(runs[2::-1])]
    is_pair_start = run_start_mask(runs[0], runs[1])
    pair_offsets = np.append(np.flatnonzero(is_pair_start), len(is_pair_start))
    chains = []
    for pair_id in _filter_candidate_pairs(
        np.cumsum(is_pair_start) - 1, *runs[2:], min_span
    ):
        pair_runs = runs[:, pair_offsets[pair_id] : pair_offsets[pair_id + 1]]
        chains += [
            (*pair_runs[:2, 0].tolist(), anchors)
            for anchors in find_best_chains(pair_runs[2:].T.tolist(), min_span)
        ]
    return chains


def _chains_to_table(chains: list[_Chain], sign: int) -> pa.Table:
    rows = [
        (
            doc,
            source,
            sign * chain_id,
            [value for anchor in anchors for value in anchor],
        )
        for chain_id, (doc, source, anchors) in enumerate(chains, 1)
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_CHAINS_SCHEMA)))


def _filter_candidate_pairs(
    pair_ids: np.ndarray,
    positions: np.ndarray,
    source_positions: np.ndarray,
    lengths: np.ndarray,
    min_span: int,
) -> np.ndarray:
    """Keep pairs with a long run, or two runs close enough to outweigh the gap penalty. Most pairs match only by chance."""
    max_distance = 2 * min_span + min_span / GAP_COST
    is_candidate = lengths >= min_span
    active_runs = np.arange(len(pair_ids))
    lookahead = 1
    while len(
        active_runs := active_runs[
            ~is_candidate[active_runs] & (active_runs + lookahead < len(pair_ids))
        ]
    ):
        next_runs = active_runs + lookahead
        distance = positions[next_runs] - positions[active_runs]
        is_near = (pair_ids[next_runs] == pair_ids[active_runs]) & (
            distance < max_distance
        )
        is_candidate[active_runs] = is_near & (
            distance
            + np.abs(source_positions[next_runs] - source_positions[active_runs])
            < max_distance
        )
        active_runs = active_runs[is_near]
        lookahead = lookahead + 1
    return np.unique(pair_ids[is_candidate])


def _list_required_pages(chains: DataFrame) -> DataFrame:
    """Return one row per page around each chain in either document. Only a chain's first row has its ``anchors``."""

    def pages_for_side(side: int, id_col: str) -> Column:
        start = F.col("anchors")[side]
        end = F.element_at("anchors", side - 3) + F.element_at("anchors", -1)
        padded_bounds = [
            F.greatest(start - _MARGIN_WORDS, F.lit(0)),
            end + _MARGIN_WORDS,
        ]
        return F.transform(
            F.sequence(
                *[
                    F.floor(position / _PAGE_WORDS).cast("int")
                    for position in padded_bounds
                ]
            ),
            lambda page, index: F.struct(
                F.lit(side).alias("side"),
                F.col(id_col).alias("owner"),
                page.alias("page"),
                index.alias("number"),
            ),
        )

    required_pages = chains.select(
        "*",
        F.inline(
            F.concat(pages_for_side(0, "doc_id"), pages_for_side(1, "source_doc_id"))
        ),
    )
    is_first = (F.col("side") == 0) & (F.col("number") == 0)
    return required_pages.withColumn(
        "anchors", F.when(is_first, F.col("anchors"))
    ).drop("number")


def _fetch_excerpts(required_pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each chain's ``anchors`` with the surrounding word hashes and their start offset in both documents."""
    required_ids = materialize(required_pages.select("owner").distinct())
    pages_col = map_texts("text", _paginate_word_hashes, "array<array<int>>")
    paged_texts = join_materialized(
        texts, doc_id(), required_ids, "left_semi"
    ).withColumn("pages", pages_col)
    pages = paged_texts.select(
        F.col("doc_id").alias("owner"), F.posexplode("pages").alias("page", "words")
    )

    def aggregate_excerpt(side: int, name: str) -> list[Column]:
        side_page = F.when(F.col("side") == side, F.struct("page", "words"))
        words = F.flatten(F.sort_array(F.collect_list(side_page))["words"])
        return [
            words.alias(name),
            (F.min(side_page["page"]) * _PAGE_WORDS).alias(f"{name}_from"),
        ]

    pages_by_chain = lookup_join(
        required_pages, pages, ["owner", "page"], "inner"
    ).groupBy("doc_id", "source_doc_id", "chain")
    anchors = F.first("anchors", ignorenulls=True).alias("anchors")
    return pages_by_chain.agg(
        anchors, *aggregate_excerpt(0, "own"), *aggregate_excerpt(1, "source")
    )


def _paginate_word_hashes(texts: pa.Array) -> pa.Array:
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    page_counts = -(-words.counts // _PAGE_WORDS)
    page_starts = np.repeat(
        words.bounds[:-1], page_counts
    ) + _PAGE_WORDS * concat_ranges(np.zeros_like(page_counts), page_counts)
    return to_list_array(
        to_list_array(
            words.hashes.astype(np.int32), np.append(page_starts, words.bounds[-1])
        ),
        lengths_to_offsets(page_counts),
    )


def _compute_alignments(search: PassageSearchConfig) -> Column:
    def align_row(
        anchors: list[int],
        doc_words: list[int],
        source_words: list[int],
        doc_offset: int,
        source_offset: int,
    ) -> list:
        chain = [
            (start - doc_offset, source_start - source_offset, length)
            for start, source_start, length in _iter_triples(anchors)
        ]
        alignments = align_chain(
            chain, doc_words, source_words, search.min_words, search.min_identity
        )
        return [
            (
                start + doc_offset,
                end + doc_offset,
                source_start + source_offset,
                source_end + source_offset,
                n_edits,
            )
            for start, end, source_start, source_end, n_edits in alignments
        ]

    def align_batch(*columns: pa.Array) -> pa.Array:
        anchors, doc_words, source_words, doc_offsets, source_offsets = columns
        alignments = map(
            align_row,
            _iter_lists(anchors),
            _iter_lists(doc_words),
            _iter_lists(source_words),
            doc_offsets.to_pylist(),
            source_offsets.to_pylist(),
        )
        return pa.array(list(alignments), pa.list_(pa.list_(pa.int64())))

    align_udf = F.arrow_udf(align_batch, "array<array<long>>").asNondeterministic()
    return align_udf("anchors", "own", "source", "own_from", "source_from")


def _iter_lists(list_array: pa.Array) -> Iterator[list[int]]:
    values, offsets = from_lists(list_array)
    return (values[start:end].tolist() for start, end in pairwise(offsets.tolist()))


def _iter_triples(values: list[int]) -> Iterator[tuple[int, int, int]]:
    return zip(values[::3], values[1::3], values[2::3], strict=True)
