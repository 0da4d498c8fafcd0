import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.arrays import lengths_to_offsets
from ratewright.llm.memo import SpanCache
from ratewright.llm.tasks import SLICE_BYTES, iter_text_slices
from ratewright.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    locate_words,
    split_words,
)
from tests.llm.texts import make_random_text

PATTERNS = {
    SPLIT_ON_WHITESPACE: rb"[^\x20\x09-\x0D]+",
    SPLIT_ON_PUNCTUATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(st.sampled_from([*" \t\x1caAéÉ.\x00😀", "abcdefgh", "ABCDEFG"])).map(
    "".join
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.sampled_from(list(PATTERNS)))
def test_word_hashes_are_consistent_and_collision_free(texts, rule):
    expected = [re.findall(PATTERNS[rule], text.encode().lower()) for text in texts]
    words = split_words(pa.array(["sliced off", *texts])[1:], rule)
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(
        zip(
            (word for doc_words in expected for word in doc_words),
            words.hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


def test_slices_are_bounded_and_keep_texts_intact():
    texts = [None, "a" * 3 * SLICE_BYTES, *["b" * (SLICE_BYTES // 4)] * 8, ""]
    slices = [
        text_slice.to_pylist() for _, text_slice in iter_text_slices(pa.array(texts))
    ]
    assert [text for text_slice in slices for text in text_slice] == [
        text or "" for text in texts
    ]
    assert [len(text_slice) for text_slice in slices] == [2, 4, 4, 1]


def test_span_cache_avoids_recomputation_and_handles_overflow():
    computed = []

    def encode_words(words):
        computed.extend(words)
        return np.frombuffer("".join(words).encode(), np.uint8), lengths_to_offsets(
            [len(word) for word in words]
        )

    cache = SpanCache(encode_words, slot_bits=6)
    for text, max_computed in (
        (make_random_text(1, 500, vocabulary=10), 10),
        (f"{make_random_text(2, 500)} {'x' * 999}", 511),
        ("", 511),
    ):
        values, offsets = cache.values_of(
            *locate_words(pa.array([text]), SPLIT_ON_WHITESPACE)[:3]
        )
        assert [
            bytes(part.tolist()).decode() for part in np.split(values, offsets)[1:-1]
        ] == text.split()
        assert len(computed) <= max_computed
