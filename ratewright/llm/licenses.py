"""Detect license texts, notices and names in documents by template matching, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.llm.arrays import to_list_array, to_struct_array
from ratewright.llm.frames import with_struct_fields
from ratewright.llm.license_templates import EVIDENCE_SCORES, TEMPLATES, Template
from ratewright.llm.tasks import map_texts, cache_per_worker
from ratewright.llm.template_automata import TemplateAutomaton, parse_template
from ratewright.llm.words import (
    SPLIT_ON_PUNCTUATION,
    find_paragraph_starts,
    split_words,
)

_SCAN_SCHEMA = (
    "n_words long, licenses array<struct<label: string, evidence: string, start: long, end: long>>, "
    "license_score double"
)


def with_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_score`` to every row.

    Text is tokenized on non-alphanumeric ASCII characters. ``licenses`` lists ``(label, evidence, start, end)``
    for every word at which a template match begins, sorted by start and then by template order.
    Matches may overlap. Word positions are zero-based and ``end`` is exclusive. ``license_score``
    is the highest evidence score among the matches, from 0 to 1.

    A null or empty text has no words, no licenses and a score of 0. Rows are scanned independently, so ids
    may be null or duplicated. Each text is scanned in full, in linear time. Empty input gives an empty result.
    """
    for template in templates:
        parse_template(template.markup)
    get_automaton = cache_per_worker(
        documents.sparkSession,
        TemplateAutomaton,
        [template.markup for template in templates],
    )
    labels = pa.array([template.label for template in templates], pa.string())
    evidence = pa.array([template.evidence for template in templates], pa.string())
    template_scores = np.array(
        [EVIDENCE_SCORES[template.evidence] for template in templates]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        matches = get_automaton().matches(words, find_paragraph_starts(texts, words))
        text_indices, template_indices, starts, ends = (
            np.array(list(matches), np.int64).reshape(-1, 4).T
        )
        match_structs = to_struct_array(
            label=labels.take(template_indices),
            evidence=evidence.take(template_indices),
            start=starts,
            end=ends,
        )
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_indices, template_scores[template_indices])
        matches_per_text = to_list_array(
            match_structs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )
        return to_struct_array(
            n_words=words.counts, licenses=matches_per_text, license_score=scores
        )

    return with_struct_fields(documents, map_texts("text", scan_batch, _SCAN_SCHEMA))
