import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.arrays import lengths_to_offsets
from ratewright.llm.fp_tree import BranchAndBound, Items, build_tree
from ratewright.llm.lexical_search import Bm25, rank_documents
from tests.llm.plain import split_words

ITEMS_SCHEMA = "item_id string, text string"
SPARSE_VECTORS = st.lists(
    st.dictionaries(st.integers(0, 5), st.integers(1, 3), min_size=1),
    min_size=1,
    max_size=25,
)


def reference_ranking(documents, items, k):
    doc_tfs = [
        (doc, Counter(split_words(text)))
        for doc, text in documents
        if split_words(text)
    ]
    n_docs = len(doc_tfs)
    n_tokens = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freq = Counter(t for _, tfs in doc_tfs for t in tfs)

    def score(terms, tfs):
        length_norm = 100 - 25 + 25 * tfs.total() * n_docs // n_tokens
        weights = (
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            for term in terms
        )
        return sum(
            w * (10**9 * tfs[term] // (1000 * tfs[term] + 12 * length_norm))
            for w, term in zip(weights, terms)
        )

    ranking = []
    for item, terms in ((item, split_words(text)) for item, text in items):
        top_k = sorted(
            (-score(terms, tfs), doc) for doc, tfs in doc_tfs if doc is not None
        )[:k]
        ranking += [
            (item, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranking


def flatten_vectors(vectors):
    terms, values = np.array(
        [entry for vector in vectors for entry in vector.items()]
    ).T
    return terms, values, lengths_to_offsets([len(vector) for vector in vectors])


def run_search(vectors, length_norms, queries, k):
    searcher = BranchAndBound(
        Items(np.arange(len(queries)), *flatten_vectors(queries)),
        500,
        k,
        Bm25().saturation,
    )
    searcher.search(
        build_tree(
            [-doc for doc in range(len(vectors))],
            length_norms,
            *flatten_vectors(vectors),
        )
    )
    return searcher


@settings(deadline=None, max_examples=200)
@given(SPARSE_VECTORS, SPARSE_VECTORS, st.integers(1, 4))
def test_branch_and_bound_matches_exhaustive_search(vectors, queries, k):
    length_norms = [75 + doc * doc % 3 * 40 for doc in range(len(vectors))]
    expected = []
    for item, weights in enumerate(queries):
        scores = [
            sum(
                w * Bm25().saturation(tfs.get(term, 0), length_norm)
                for term, w in weights.items()
            )
            for tfs, length_norm in zip(vectors, length_norms, strict=True)
        ]
        expected += [
            (item, -doc, score)
            for score, doc in sorted(zip(scores, range(len(length_norms))))[-k:]
            if score
        ]
    assert sorted(run_search(vectors, length_norms, queries, k).found()) == sorted(
        expected
    )


def test_documents_with_common_frequent_terms_share_a_tree_prefix():
    root = build_tree(
        [7, 8, 9],
        [90, 80, 100],
        *flatten_vectors([{5: 1, 0: 2, 1: 1}, {2: 4}, {0: 1, 1: 3, 4: 1}]),
    )
    branch, unshared_leaf = root.children
    assert [leaf.min_doc_id for leaf in (*branch.children, unshared_leaf)] == [9, 7, 8]
    assert (dict(zip(branch.terms, branch.max_tf, strict=True)), branch.min_m) == (
        {0: 2, 1: 3, 4: 1, 5: 1},
        90,
    )


def test_search_prunes_most_documents():
    rng = random.Random(1)
    vectors = [
        Counter(int(500 ** rng.random()) - 1 for _ in range(25)) for _ in range(3_020)
    ]
    assert (
        run_search(vectors[20:], [100] * 3_000, vectors[:20], 5).n_scored
        < 3_000 * 20 / 2
    )
