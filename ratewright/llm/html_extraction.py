"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A page is a sequence of leaf blocks, each represented by its tag path and hashed words. A
bidirectional LSTM reads the sequence and classifies every block as main content or boilerplate,
using the whole page as context. The model is trained on a bounded number of pages and then
applied to every page in full, without a shuffle.

Edge cases: null or empty HTML and pages without main content yield an empty string. Malformed markup
is parsed much as a browser would. Rows are processed independently, so ids may be null or duplicated.
Pages are never truncated, and empty input yields no rows.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import from_lists, to_list_array
from ratewright.llm.html_blocks import (
    compute_block_features,
    joined_text,
    extract_blocks,
)
from ratewright.llm.html_examples import generate_synthetic_example, label_from_markup
from ratewright.llm.lstm import BiLstm, train
from ratewright.llm.tasks import map_texts

MAX_SAMPLED_PAGES = 200
SYNTHETIC_PAGES = 1_400
# Longer pages are split into training segments of this many blocks.
SEGMENT_BLOCKS = 200

_HIDDEN_SIZE = 24
_EPOCHS = 7


def fit_block_labeller(
    pages: DataFrame,
    max_sampled: int = MAX_SAMPLED_PAGES,
    n_synthetic: int = SYNTHETIC_PAGES,
    seed: int = 1,
    segment_blocks: int = SEGMENT_BLOCKS,
) -> BiLstm:
    """Train on ``n_synthetic`` synthetic pages and up to ``max_sampled`` segments of real pages with article markup.

    Pages are sampled regardless of size. Labels and features are computed per whole page on the executors.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            if example := label_from_markup(extract_blocks(html)):
                features = compute_block_features([example[0]])[0]
                labels = np.array(example[1], np.float32)
                segment_offsets = np.append(
                    np.arange(0, len(labels), segment_blocks), len(labels)
                )
                sample_keys = np.random.default_rng(
                    [seed, zlib.crc32(html.encode())]
                ).random(len(segment_offsets) - 1)
                columns = [
                    sample_keys,
                    to_list_array(
                        features.ravel(), segment_offsets * features.shape[1]
                    ),
                    to_list_array(labels, segment_offsets),
                ]
                yield pa.record_batch(columns, ["lot", "features", "labels"])

    sample_modulus = pages.count() // (2 * max_sampled + 1) + 1
    sampled_pages = (
        pages.select("html")
        .dropna()
        .where(F.xxhash64("html", F.lit(seed)) % sample_modulus == 0)
        .distinct()
    )
    segments = sampled_pages.mapInArrow(
        build_segments, "lot double, features array<float>, labels array<float>"
    )
    segments = segments.orderBy("lot").limit(max_sampled).toArrow()
    (real_features, _), (real_labels, real_offsets) = from_lists(
        segments["features"]
    ), from_lists(segments["labels"])

    synthetic_examples = [
        example
        for i in range(n_synthetic)
        if (example := generate_synthetic_example((seed, i)))[0]
    ]
    features, offsets = compute_block_features(
        [blocks for blocks, _ in synthetic_examples]
    )
    features = np.vstack((features, real_features.reshape(-1, features.shape[1])))
    labels = np.concatenate(
        [*(labels for _, labels in synthetic_examples), real_labels], dtype=np.float32
    )
    return train(
        features,
        np.append(offsets, offsets[-1] + real_offsets[1:]),
        labels,
        _HIDDEN_SIZE,
        _EPOCHS,
        seed,
    )


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html`` in page order, one per line."""
    return pages.withColumn(
        "text",
        map_texts("html", lambda htmls: extract_main_texts(htmls, labeller), "string"),
    )


def extract_main_texts(htmls: pa.Array, labeller: BiLstm) -> pa.Array:
    """Return the main text of each page in a batch. Blocks with a probability of exactly 0.5 are excluded."""
    pages = [extract_blocks(html) for html in htmls.to_pylist()]
    features, offsets = compute_block_features(pages)
    is_main = np.split(labeller.logits(features, offsets) > 0, offsets[1:-1])
    return pa.array(map(joined_text, pages, is_main), pa.string())
