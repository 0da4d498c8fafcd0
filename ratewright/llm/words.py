"""Vectorized tokenization and word hashing, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    to_binary_array,
)

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_split_rule(is_delimiter: Callable[[int], bool]) -> bytes:
    return bytes(_SPACE if is_delimiter(byte) else byte for byte in range(256))


# A split rule is a translation table that maps delimiter bytes to spaces. Non-ASCII characters are never
# delimiters. The last two rules also lowercase ASCII letters.
SPLIT_ON_WHITESPACE_CASED = _build_split_rule(
    lambda byte: byte == _SPACE or 0x09 <= byte <= 0x0D
)
SPLIT_ON_WHITESPACE = SPLIT_ON_WHITESPACE_CASED.lower()
SPLIT_ON_PUNCTUATION = _build_split_rule(
    lambda byte: byte < 0x80 and not chr(byte).isalnum()
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes of each word. ``n_bytes`` must be at most 7."""
        return mix64(
            self.first_bytes & _LOW_BYTE_MASKS[n_bytes] | np.uint64(n_bytes << 56)
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute the rolling hash of each word n-gram, in constant time per n-gram."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(n_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )


def split_words(texts: pa.Array, rule: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` with one of this module's split rules. ``texts`` must not contain nulls."""
    data, starts, lengths, bounds = locate_words(texts, rule)
    return TokenizedTexts(*hash_spans(data, starts, lengths), bounds, starts)


def find_paragraph_starts(texts: pa.Array, words: TokenizedTexts) -> set[int]:
    """Return the indices of words separated from the previous word by two or more newlines."""
    next_word_indices = np.searchsorted(
        words.offsets, np.flatnonzero(_pad_with_spaces(texts)[0] == ord("\n"))
    )
    return set(next_word_indices[~run_start_mask(next_word_indices)].tolist())


def extract_word_bytes(texts: pa.Array, rule: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the words as a binary array, along with each text's word bounds."""
    data, _, lengths, bounds = locate_words(texts, rule)
    return (
        to_binary_array(
            np.frombuffer(data.translate(None, b" "), np.uint8),
            lengths_to_offsets(lengths),
        ),
        bounds,
    )


def locate_words(
    texts: pa.Array, rule: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as one byte string, each word's offset and length in it, and each text's word bounds."""
    padded, text_bounds = _pad_with_spaces(texts)
    data = padded.tobytes().translate(rule)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2].copy()
    return data, starts, edges[1::2] - starts, np.searchsorted(starts, text_bounds)


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each span of ``data``, and the span's first eight bytes as an integer."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    first_bytes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _hash_chunks(first_bytes, lengths)

    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    bytes_left = np.repeat(lengths[long_indices], n_extra_chunks) - chunk_offsets
    chunks = (
        uint64_windows[np.repeat(starts[long_indices], n_extra_chunks) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    hashes[long_indices] = mix64(
        hashes[long_indices]
        + row_sums(_hash_chunks(chunks, bytes_left), lengths_to_offsets(n_extra_chunks))
    )
    return hashes, first_bytes


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values and their bounds. ``values`` is reordered in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[bounds]


def _pad_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return get_byte_buffers(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )


def _hash_chunks(chunks: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    return mix64(chunks + bytes_left.view(np.uint64) * np.uint64(_HASH_BASE))
