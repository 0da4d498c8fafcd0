"""Segment concatenated names, such as ``cheapflights``, into their most likely words (Norvig, 2009).

The unigram model covers every word in a corpus, so it is stored as a DataFrame and never broadcast in full.
Short substrings of each distinct name are joined to it, and Viterbi decoding selects among the matches.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.grids import create_literal_table
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.scratch import materialize

# Longer strings are assumed to contain multiple words.
MAX_WORD_BYTES = 24
# Minimum probability assigned to each word in ``known_words``.
KNOWN_WORD_SHARE = 1e-4

# An unknown word gets the probability of a word seen once, divided by 10 for each of its bytes.
_COST_PER_UNKNOWN_BYTE = math.log(10)


@dataclass(frozen=True)
class WordModel:
    """Unigram model. ``costs`` maps ``word`` to ``cost`` (negative log probability); duplicates use the lowest cost."""

    costs: DataFrame
    unknown_cost: float

    def segment(self, names: DataFrame) -> DataFrame:
        """Return ``(name, words)`` for each distinct non-empty ``name`` of any length. The words concatenate to the name."""
        keyed_names = (
            names.select("name")
            .where("name != ''")
            .distinct()
            .withColumn("key", F.unhex(F.md5("name")))
        )
        keyed_names = materialize(keyed_names)
        positions = keyed_names.selectExpr("key", "binary(name) AS data")
        positions = positions.selectExpr(
            "*", "explode(sequence(1, length(data))) AS at"
        )
        windows = positions.selectExpr(
            "key", "at - 1 AS start", f"substring(data, at, {MAX_WORD_BYTES}) AS head"
        )
        substrings = windows.selectExpr(
            "*", "explode(sequence(1, length(head))) AS size"
        )
        substrings = substrings.selectExpr(
            "key", "start + size AS end", "start", "substring(head, 1, size) AS word"
        )
        matches = lookup_join(
            substrings,
            self.costs.withColumn("word", F.col("word").cast("binary")),
            "word",
            "inner",
        )
        lattices = union_by_name(
            [
                keyed_names,
                matches.select("key", F.array("end", "start", "cost").alias("edge")),
            ]
        ).groupBy("key")
        lattices = lattices.agg(
            F.max("name").alias("name"), F.collect_list("edge").alias("edges")
        )
        unknown_cost = self.unknown_cost

        def decode_batch(name_batch: pa.Array, edge_batch: pa.Array) -> pa.Array:
            pairs = zip(name_batch.to_pylist(), edge_batch.to_pylist(), strict=True)
            return pa.array(
                [segment_min_cost(name, edges, unknown_cost) for name, edges in pairs],
                pa.list_(pa.string()),
            )

        return lattices.select(
            "name",
            F.arrow_udf(decode_batch, "array<string>")("name", "edges").alias("words"),
        )


def fit_word_model(words: DataFrame, known_words: Iterable[str] = ()) -> WordModel:
    """Fit a model on a ``word`` column with one row per occurrence. ``known_words`` are treated as common even if unseen."""
    counts = materialize(
        words.where(F.octet_length("word").between(1, MAX_WORD_BYTES))
        .groupBy("word")
        .count()
    )
    unknown_cost = math.log((counts.agg(F.sum("count")).first()[0] or 0) + 2)
    observed_costs = counts.select(
        "word", (unknown_cost - F.log("count")).alias("cost")
    )
    known_costs = [(word, -math.log(KNOWN_WORD_SHARE)) for word in known_words]
    return WordModel(
        union_by_name(
            [
                observed_costs,
                create_literal_table(
                    words.sparkSession, known_costs, "word string, cost double"
                ),
            ]
        ),
        unknown_cost,
    )


def segment_min_cost(
    name: str, edges: Iterable[Sequence[float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation, given an ``(end, start, cost)`` edge in byte offsets for each known word.

    Any substring may also be treated as an unknown word. Ties are broken in favour of the longer last word.
    """
    data = name.encode()
    pending_edges = sorted(edges, reverse=True)
    best, unknown_start = [(0.0, 0)], 0
    for end in range(1, len(data) + 1):
        unknown_run_cost = best[unknown_start][0] + _COST_PER_UNKNOWN_BYTE * (
            end - unknown_start
        )
        candidates = [(unknown_run_cost + unknown_cost, unknown_start)]
        while pending_edges and pending_edges[-1][0] == end:
            _, start, cost = pending_edges.pop()
            candidates.append((best[int(start)][0] + cost, int(start)))
        best.append(min(candidates))
        if best[end][0] < unknown_run_cost:
            unknown_start = end

    words, end = [], len(data)
    while end:
        words.append(data[best[end][1] : end].decode())
        end = best[end][1]
    return words[::-1]
