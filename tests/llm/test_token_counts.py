import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from ratewright.llm.corpus import resolve_tokenizer_path
from ratewright.llm.token_counts import UnigramCounter, with_token_counts

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def build_reference_unigram(scores, byte_fallback):
    max_score = max(scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", max_score) for byte in range(256 * byte_fallback)
    ]
    return Unigram(
        [("<unk>", max_score), *scores.items(), *byte_pieces], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé😀 ", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -15.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aaabbé😀 z", max_size=20), min_size=1, max_size=3),
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    counter = UnigramCounter(scores, byte_fallback)
    tokenizer = build_reference_unigram(scores, byte_fallback)
    expected = [len(tokenizer.tokenize(text)) for text in texts]
    assert [counter.count(text) for text in texts] == expected
    assert counter.count_all(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cde": -1.0, "abc": -1.5, "de": -1.5}
    assert (
        UnigramCounter(scores, True).count("abcde")
        == len(build_reference_unigram(scores, True).tokenize("abcde"))
        == 3
    )
