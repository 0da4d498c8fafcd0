"""Tokenize documents into chunks of token ids that fit in a training sequence."""

import json
import os
from array import array
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from ratewright.llm.frames import doc_id
from ratewright.llm.memo import SpanCache
from ratewright.llm.tasks import map_texts, cache_per_worker
from ratewright.llm.words import SPLIT_ON_WHITESPACE_CASED, locate_words

ID_TYPE = np.dtype("<u4")

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_ENCODE_BATCH_SIZE = 128

# Tokenizer settings under which each word is tokenized independently of its context.
_LOCAL_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids``.

    Each document is encoded as its tokens followed by ``end_id``. Only documents longer than ``max_length``
    are split, into full chunks plus a remainder. ``ids`` holds little-endian unsigned 32-bit integers. The
    tokenizer's JSON file is read on the driver and broadcast to the executors.

    A null or empty text produces one chunk containing only ``end_id``. Each row is treated as a separate
    document, even if its id is null or duplicated.
    """
    if max_length < 1:
        raise ValueError("A piece needs room for at least one token")
    get_encoder = cache_per_worker(
        documents.sparkSession,
        CachingEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_length)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            np.repeat(doc_lengths, chunk_counts) - chunk_indices * max_length,
            max_length,
        )
        packed_ids = to_binary_array(
            ids, lengths_to_offsets(chunk_lengths) * ID_TYPE.itemsize
        ).cast(pa.binary())
        chunks = to_struct_array(
            piece=chunk_indices.astype(np.int32),
            start=chunk_indices * max_length,
            length=chunk_lengths,
            ids=packed_ids,
        )
        return to_list_array(chunks, lengths_to_offsets(chunk_counts))

    encoded = documents.select(
        doc_id(), map_texts("text", encode_and_chunk, _CHUNKS_SCHEMA).alias("pieces")
    )
    return encoded.select("doc_id", F.inline("pieces"))


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, caching them per word when its settings allow."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        use_word_cache = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._words = SpanCache(self._encode_each) if use_word_cache else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if self._words is None:
            return self._encode_each(texts.to_pylist())
        data, starts, lengths, text_offsets = locate_words(
            texts, SPLIT_ON_WHITESPACE_CASED
        )
        ids, word_offsets = self._words.values_of(data, starts, lengths)
        return ids, word_offsets[text_offsets]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for batch in batched(texts, _ENCODE_BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)


def _supports_per_word_encoding(settings: dict) -> bool:
    normalizer = settings.get("normalizer")
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_step in _WHITESPACE_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in remaining_steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in settings.get("added_tokens", [])
        )
    )
