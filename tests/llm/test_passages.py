import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewright.llm import chaining, passages
from ratewright.llm.parcels import ShuffleRoute, unpack
from ratewright.llm.seeds import (
    _partition_seeds,
    crowded_buckets,
    sample_for_skew,
    match_first_occurrences,
    word_seeds,
)
from tests.brute_force import group_by
from tests.llm.texts import DOCS_SCHEMA, make_random_text
from tests.support import collect_dicts


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for y, (diagonal, up) in zip(b, pairwise(prev_row), strict=True):
            row.append(min(diagonal + (x != y), up + 1, row[-1] + 1))
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_edit_distance(a, b):
    assert chaining.edit_distance(a, b) == reference_edit_distance(a, b)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)),
        max_size=40,
    ).map(sorted)
)
def test_fenwick_tree_chain_scores_match_quadratic_recurrence(anchors):
    expected = []
    for x, y, length in anchors:
        gains = [
            score - chaining.GAP_COST * (x - a - n + y - b - n)
            for score, (a, b, n) in zip(expected, anchors, strict=False)
            if a + n <= x and b + n <= y
        ]
        expected.append(length + max([0, *gains]))
    assert chaining.compute_chain_scores(anchors)[0] == expected


@pytest.mark.parametrize(
    ("identity", "seed_words", "min_span"), [(0.8, 4, 10), (0.9, 8, 10), (1.0, 50, 50)]
)
def test_seed_parameters_are_derived_from_passage_thresholds(
    identity, seed_words, min_span
):
    config = passages.PassageSearchConfig(50, identity)
    assert (config.seed_words, config.min_span) == (seed_words, min_span)


def apply_word_edits(text, seed, n_edits):
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"changed{seed}"
    return " ".join(words)


def brute_force_repeated_words(texts, config=passages.PassageSearchConfig()):
    """Return each document's word positions in repeated passages by chaining and aligning all pairwise seed matches."""
    words = [text.split() for text in texts]
    repeated = defaultdict(set)
    seeds = [
        group_by(
            range(len(tokens) - 3),
            lambda pos, tokens=tokens: tuple(tokens[pos : pos + 4]),
        )
        for tokens in words
    ]
    for source, doc in combinations(range(len(texts)), 2):
        shared_seeds = seeds[doc].keys() & seeds[source].keys()
        matches = [
            (*positions, 4)
            for seed in shared_seeds
            for positions in product(seeds[doc][seed], seeds[source][seed])
        ]
        for chain in chaining.find_best_chains(matches, config.min_span):
            for start, end, *_ in chaining.align_chain(
                chain, words[doc], words[source], 50, config.min_identity
            ):
                repeated[doc].update(range(start, end))
    return repeated


@pytest.mark.parametrize("fan_out", [512, 4])
def test_hot_seed_is_split_across_tasks_without_losing_matches(spark, fan_out):
    texts = [
        f"{make_random_text(doc, 40, 10**6)} {'again ' * 50}{make_random_text(doc % 7, 6, 10**5)}"
        for doc in range(400)
    ]
    documents = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA).repartition(24)
    route = ShuffleRoute(8, fan_out)
    skewed_buckets = crowded_buckets(
        word_seeds(sample_for_skew(documents, route), 4, 0, route), route
    )
    seeds = word_seeds(documents, 4, 0, route)

    def get_max_partition_size(bucket_splits):
        partition_sizes = (
            _partition_seeds(seeds, route, bucket_splits)
            .groupBy(F.spark_partition_id())
            .sum("size")
        )
        return max(size for _, size in partition_sizes.collect())

    assert len(skewed_buckets) == 1
    assert get_max_partition_size(skewed_buckets) < 0.6 * get_max_partition_size({})

    first_occurrences, expected = {}, []
    for doc, words in enumerate(map(str.split, texts)):
        for pos in range(len(words) - 3):
            source, source_pos = first_occurrences.setdefault(
                tuple(words[pos : pos + 4]), (doc, pos)
            )
            expected += [[doc, source, pos, source_pos]] * (source < doc)
    assert sorted(
        unpack(
            collect_dicts(match_first_occurrences(seeds, route, skewed_buckets))
        ).T.tolist()
    ) == sorted(expected)
