import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import jaccard
from ratewright.runtime.scratch import materialize
from tests.llm.plain import connected_components
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, make_random_text


def shingles(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, len(sets[doc_id]), cluster_id, degree)
        for doc_id, (degree, cluster_id) in connected_components(
            list(sets), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def corpus():
    texts = [
        apply_random_edits(make_random_text(group, 60 + 40 * group), (group, i), i % 6)
        for group in range(4)
        for i in range(25)
    ]
    texts += [
        " ".join(make_random_text("drift", 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += (
        [make_random_text(i, 12, vocabulary=3) for i in range(40)]
        + [make_random_text("copy", 30)] * 30
        + [make_random_text("copy", 30).upper()]
    )
    texts += [
        f"{make_random_text(i, 50)} {make_random_text('footer', 20)}"
        for i in range(100, 120)
    ] + EDGE_CASE_TEXTS * 2
    ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), len(texts))
    return list(zip(ids, texts, strict=True))


def test_suffix_filter_prunes_pairs_that_pass_length_and_position_filters(monkeypatch):
    shingle_lists = [[0, *range(1, 40)], [0, *range(100, 139)]]
    verifier = jaccard.OverlapVerifier(
        pa.table(
            {"shingles": shingle_lists, "frequencies": [[2] * 40] * 2, "size": [40, 40]}
        ),
        80,
    )
    monkeypatch.setattr(verifier, "_overlaps", None)
    assert len(verifier(0, np.array([1]), np.array([0]), np.array([0]))) == 0
