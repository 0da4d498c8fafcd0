import random
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from ratewright.llm.bin_search import best_fit_decreasing, improve_packing
from ratewright.llm.corpus import resolve_tokenizer_path
from ratewright.llm.tokenizing import CachingEncoder

WORD_TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u2003aBΣİJ\u0301\u030c'sdll1.!😀漢\x00",
    "<|endoftext|>",
    "abcdefghi",
]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    encoder = CachingEncoder(Path(resolve_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize(
    ("bins", "fewest"),
    [
        pytest.param([[6], [4]], 1, id="move"),
        pytest.param([[4, 4], [3, 3, 3], [3]], 2, id="two for one"),
        pytest.param([[5, 4], [5, 3], [3]], 2, id="one for one"),
    ],
)
def test_moves_and_swaps_reduce_bin_count(bins, fewest):
    lengths = [length for items in bins for length in items]
    item_ids = iter(range(len(lengths)))
    assert (
        len(
            improve_packing(
                [[next(item_ids) for _ in items] for items in bins], lengths, 10
            )
        )
        == fewest
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_load(lengths):
    before = [[item] for item in range(len(lengths))]
    after = improve_packing(before, lengths, 30)
    loads = [sum(lengths[item] for item in items) for items in after]
    assert sorted(item for items in after for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < load <= 30 for load in loads)
    assert sum(load**2 for load in loads) >= sum(length**2 for length in lengths)


def min_bin_count(lengths, capacity, loads=()):
    """Return the optimal bin count by exhaustive search."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted([*loads[:i], load + lengths[0], *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
    }
    return min(
        min_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def can_be_improved(bins, lengths, capacity):
    candidates = [
        (
            bin_id,
            sum(lengths[item] for item in items),
            sum(lengths[item] for item in subset),
        )
        for bin_id, items in enumerate(bins)
        for count in range(3)
        for subset in combinations(items, count)
    ]
    return any(
        target != source
        and 0 < size_in - size_out <= capacity - target_load
        and target_load + size_in - size_out > source_load
        for (target, target_load, size_out), (source, source_load, size_in) in product(
            candidates, repeat=2
        )
    )


def test_local_search_is_near_optimal():
    rng, extra_bins = random.Random(2), []
    for _ in range(300):
        lengths = [rng.randint(15, 60) for _ in range(9)]
        extra_bins.append(
            len(improve_packing(best_fit_decreasing(lengths, 100), lengths, 100))
            - min_bin_count(lengths, 100)
        )
    assert set(extra_bins) <= {0, 1}
    assert sum(extra_bins) <= 3


@pytest.mark.parametrize("seed", range(5))
def test_local_search_stops_at_lower_bound_or_local_optimum(seed):
    lengths = random.Random(seed).choices(range(260, 700), k=150)
    bins = improve_packing([[item] for item in range(len(lengths))], lengths, 1_000)
    assert len(bins) == -(-sum(lengths) // 1_000) or not can_be_improved(
        bins, lengths, 1_000
    )
