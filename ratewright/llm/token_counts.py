"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi
recurrence tracks only the best score and its token count, so it needs no lattice or
backtracking. It follows the same rules as the tokenizer:

- Ties between paths are broken in favour of the longest last piece.
- An out-of-vocabulary character can be consumed as unknown, scored at the minimum piece score minus 10.
- Unknown characters count as one token per UTF-8 byte if the vocabulary has byte pieces, and otherwise
  as one token per consecutive run.

Scores are summed in double precision. Texts are split into segments wherever no piece can span two
adjacent bytes, and the count for each distinct segment is cached per worker.
"""

from collections.abc import Mapping
from heapq import merge
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ratewright.llm.arrays import get_byte_buffers, row_sums
from ratewright.llm.memo import SpanCache
from ratewright.llm.tasks import map_texts, cache_per_worker

UNKNOWN_PENALTY = 10.0

_SPACE_MARKER = "▁"


def with_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's best segmentation, excluding special tokens.

    The SentencePiece model at ``model_path`` is read on the driver and defines the normalisation,
    pieces and scores. Null or empty texts have 0 tokens. Each row is counted independently and
    without truncation, so ids may be null or duplicated. Empty input returns an empty DataFrame.
    """
    model = Path(model_path).read_bytes()
    get_tokenizer = cache_per_worker(documents.sparkSession, _load_model, model)

    def count_tokens(texts: pa.Array) -> pa.Array:
        processor, counter = get_tokenizer()
        normalised = [
            processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(counter.count_all(pa.array(normalised, pa.large_string())))

    return documents.withColumn("n_tokens", map_texts("text", count_tokens, "long"))


def read_piece_scores(
    processor: SentencePieceProcessor,
) -> tuple[dict[str, float], bool]:
    """Return the score of each non-special piece and whether the model supports byte fallback."""
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    return scores, any(map(processor.is_byte, ids))


class UnigramCounter:
    """Counts the tokens in the best segmentation of normalised texts."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._known = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._may_cut = self._cuts(scores).ravel()
        self._parts = SpanCache(
            lambda segments: (
                np.array([*map(self.count, segments)]),
                np.arange(len(segments) + 1),
            )
        )

    def count(self, text: str) -> int:
        """Count one text's tokens with the Viterbi recurrence. Matches are ordered by end position, then longest first."""
        matches = self._automaton.iter(text)
        if not self._known.issuperset(text):
            unknown_matches = (
                (position, self._unknown(char))
                for position, char in enumerate(text)
                if char not in self._known
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                if not n_tokens:
                    n_tokens = last_index not in unknown_ends
                    unknown_ends.add(end)
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[end - length] + n_tokens,
                )
        return token_counts[-1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text by summing the cached counts of its segments."""
        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        counts, _ = self._parts.values_of(
            data.tobytes(), segment_offsets[:-1], np.diff(segment_offsets)
        )
        return row_sums(
            counts.astype(np.int64), np.searchsorted(segment_offsets, offsets)
        )

    def _unknown(self, char: str) -> tuple[int, float, int]:
        """Return ``(length, score, n_tokens)`` for an unknown character. An ``n_tokens`` of 0 means one token per run."""
        return 1, self._unknown_score, len(char.encode()) if self._byte_fallback else 0

    def _cuts(self, scores: Mapping[str, float]) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that are a token boundary in every segmentation."""
        can_split = np.ones((256, 256), bool)
        if not self._byte_fallback:
            ends_unknown_run = np.array(
                [byte < 0x80 and chr(byte) in self._known for byte in range(256)]
            )
            can_split = ends_unknown_run[:, None] | ends_unknown_run
        can_split[:, 0x80:0xC0] = False
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in scores), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return can_split


def _load_model(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    scores, byte_fallback = read_piece_scores(processor)
    scores_with_spaces = {
        piece.replace(_SPACE_MARKER, " "): score for piece, score in scores.items()
    }
    return processor, UnigramCounter(scores_with_spaces, byte_fallback)
