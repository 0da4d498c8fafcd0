"""Merging spans of a text and cutting them out, with built-in functions only. Ends are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """One row per text with ``spans``, the sorted union of its rows' ``start`` to ``end``, and ``aggregates``.

    Spans that overlap or touch become one. A row with a null ``start`` adds no span.
    """
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reach_before = F.max("end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = F.greatest(reach_before, "end")
    marked = rows.withColumns(
        {
            "opens": F.when(
                F.coalesce(F.col("start") > reach_before, F.lit(True)), F.col("start")
            ),
            "closes": F.when(
                F.coalesce(F.lead("start").over(in_order) > reach, F.lit(True)), reach
            ),
        }
    )
    edges = [
        F.sort_array(F.collect_list("opens")).alias("start"),
        F.sort_array(F.collect_list("closes")).alias("end"),
    ]
    merged = marked.groupBy(key).agg(*edges, *aggregates)
    return merged.withColumn("spans", F.arrays_zip("start", "end")).drop("start", "end")


def total_span_length(spans: Column) -> Column:
    """The total length of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """``text`` without the words in sorted, disjoint ``spans``, nor the separators that follow these words.

    ``separators`` is the inside of a regular expression's character class.
    """

    def remainder(words: Column) -> Column:
        kept = _map_span_gaps(
            spans, F.size(words), lambda start, length: F.slice(words, start, length)
        )
        return F.array_join(F.flatten(kept), "")

    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.concat(
        F.regexp_extract(text, f"^[{separators}]*", 0), evaluate_once(words, remainder)
    )


def replace_byte_spans(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with ``replacement`` in place of each of the sorted, disjoint ``spans`` of its UTF-8 bytes."""

    def rejoined(data: Column) -> Column:
        kept = _map_span_gaps(
            spans,
            F.length(data),
            lambda start, length: F.substring(data, start, length).cast("string"),
        )
        return F.array_join(kept, replacement)

    return evaluate_once(text.cast("binary"), rejoined)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, without computing ``value`` again wherever ``use`` mentions it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _map_span_gaps(
    spans: Column, size: Column, take: Callable[[Column, Column], Column]
) -> Column:
    """``take(start from 1, length)`` for the stretches before, between and after the spans."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), size)
    return F.zip_with(starts, ends, lambda start, end: take(start + 1, end - start))
