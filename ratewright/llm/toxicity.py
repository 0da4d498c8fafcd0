"""Score document toxicity with ordinal regression on sparse text features.

Features are lower-cased words and their stems. Spark selects the terms that are over-represented in
toxic examples. Each feature value is the square root of the term's relative frequency, so length
alone cannot make a text toxic. The model is fitted on at most ``max_examples`` labelled documents and has
one weight per selected term. Scoring makes a single pass over each full text and needs no shuffle.

Edge cases: a null or empty text has no features, so it gets grade 0 and is never flagged as toxic. Labels
with a null id or grade, or with no matching document, are ignored. If an id has multiple labels, the
highest is used. Duplicate document rows form one training example, but each row is scored. Toxic examples
tied on intensity get the lower grade. With fewer than two distinct grades, including no labels at all, no
model can be fitted and every document gets severity 0. Empty input returns an empty DataFrame.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    HashIndex,
    from_lists,
    offsets_to_row_indices,
    to_list_array,
    to_struct_array,
)
from ratewright.llm.frames import join_materialized, doc_id, with_struct_fields
from ratewright.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from ratewright.llm.tasks import map_texts
from ratewright.llm.words import (
    SPLIT_ON_PUNCTUATION,
    TokenizedTexts,
    distinct_per_text,
    split_words,
)
from ratewright.runtime.scratch import materialize, transient_scratch
from ratewright.runtime.session import repartition_if_small

MAX_EXAMPLES = 20_000
MAX_PROBABILITY = 0.5
REG_PARAM = 0.01

_STEM_BYTES = (5, 7)
# Critical value of the log-likelihood ratio test (G-test) at p = 0.001.
_MIN_TEST_STATISTIC = 10.83
# Added to each text's word count so that a single word does not dominate a very short text.
_SMOOTHING_WORDS = 50
_PREDICTION_SCHEMA = (
    "expected_severity double, p_toxic double, severity_grade int, toxic boolean"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes, their weights, and the ascending thresholds between grades."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    thresholds: np.ndarray = field(default_factory=lambda: np.array([np.inf]))

    def verdict(
        self, text: Column | str, max_probability: float = MAX_PROBABILITY
    ) -> Column:
        """Return a struct of the expected grade, the probability of a grade above 0, the median grade and the ``toxic`` flag."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            features = _build_features(texts, self.terms)
            exceedance_probs = exceedance_probabilities(
                features.times(self.weights), self.thresholds
            )
            has_features = np.bincount(features.rows, minlength=len(texts)) > 0
            return to_struct_array(
                expected_severity=exceedance_probs.sum(axis=1),
                p_toxic=exceedance_probs[:, 0],
                severity_grade=(exceedance_probs > 0.5).sum(axis=1, dtype=np.int32)
                * has_features,
                toxic=(exceedance_probs[:, 0] > max_probability) & has_features,
            )

        return map_texts(text, predict_batch, _PREDICTION_SCHEMA)


@transient_scratch()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    toxic_levels: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and an integer column ``grade`` whose minimum value means clean.

    Distinct grades are renumbered from 0. If the labels are binary, the toxic examples are split into
    ``toxic_levels`` equal-sized grades by their proportion of offensive terms. The training set
    is the ``max_examples`` labelled documents with the lowest id hashes.
    """
    examples = _build_training_examples(documents, labels, grade, max_examples)
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return ToxicityModel()
    terms, log_ratios = _select_toxic_terms(
        examples,
        min(grade_counts),
        1 - grade_counts[min(grade_counts)] / sum(grade_counts.values()),
    )
    features, grades = _collect_features(examples, terms)
    # Scale by the log-count ratio so the most discriminative terms are penalised least (Wang and Manning, 2012).
    features = replace(features, values=features.values * log_ratios[features.columns])
    if len(grade_counts) == 2:
        grades = _grade_by_intensity(features, grades > min(grade_counts), toxic_levels)
    weights, thresholds = fit_ordinal(
        features, np.unique(grades, return_inverse=True)[1], REG_PARAM
    )
    return ToxicityModel(terms, weights * log_ratios, thresholds)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, max_probability: float = MAX_PROBABILITY
) -> DataFrame:
    """Add ``expected_severity``, ``p_toxic``, ``severity_grade`` and ``toxic`` to every row."""
    return with_struct_fields(documents, model.verdict("text", max_probability))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_probability: float = MAX_PROBABILITY
) -> DataFrame:
    """Filter out documents that the model classifies as toxic, leaving the remaining rows unchanged."""
    return documents.where(~model.verdict("text", max_probability)["toxic"])


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, grade: str, max_examples: int
) -> DataFrame:
    max_grades = (
        labels.groupBy(doc_id().alias("doc_id"))
        .agg(F.max(F.col(grade).cast("long")).alias("grade"))
        .dropna()
    )
    matched_labels = max_grades.join(documents.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = join_materialized(
        documents.select(doc_id(), F.col("text").cast("string")),
        doc_id(),
        sampled_labels,
        "inner",
    )
    return repartition_if_small(
        materialize(texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text")))
    )


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    words = split_words(pc.utf8_lower(texts), SPLIT_ON_PUNCTUATION)
    return words, [words.hashes, *map(words.stem_hashes, _STEM_BYTES)]


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    words, hash_arrays = _extract_terms(texts)
    terms, offsets = distinct_per_text(
        np.column_stack(hash_arrays).ravel(), words.bounds * len(hash_arrays)
    )
    return to_list_array(terms.view(np.int64), offsets)


def _build_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words, hash_arrays = _extract_terms(texts)
    matches = map(HashIndex(terms).find, hash_arrays)
    cell_keys = np.concatenate(
        [words.owners[positions] << 32 | columns for positions, columns in matches]
    )
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    rows, columns = np.divmod(cell_keys, 1 << 32)
    return SparseRows(
        rows,
        columns,
        np.sqrt(counts / (words.counts[rows] + _SMOOTHING_WORDS)),
        (len(texts), len(terms)),
    )


def _select_toxic_terms(
    examples: DataFrame, clean_grade: int, toxic_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms that are significantly over-represented in toxic examples, with their log-count ratios."""
    is_toxic = (F.col("grade") > clean_grade).alias("is_toxic")
    doc_terms = examples.select(
        is_toxic,
        map_texts("text", _extract_distinct_terms, "array<long>").alias("terms"),
    )
    term_counts = (
        doc_terms.select("is_toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
        )
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    clean_fraction = 1 - toxic_fraction
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(observed / (fraction * (n_toxic + n_clean))))
        for observed, fraction in ((n_toxic, toxic_fraction), (n_clean, clean_fraction))
    )
    selected_terms = (
        term_counts.where(
            (n_toxic > toxic_fraction * (n_toxic + n_clean))
            & (g_statistic > _MIN_TEST_STATISTIC)
        )
        .select(
            "term",
            F.log(
                (n_toxic / toxic_fraction + 1) / (n_clean / clean_fraction + 1)
            ).alias("leaning"),
        )
        .toArrow()
        .sort_by("term")
    )
    return (
        selected_terms["term"].to_numpy().astype(np.uint64),
        selected_terms["leaning"].to_numpy(),
    )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and grades to the driver. Each example has one entry per distinct selected term it contains."""

    def vectorize(texts: pa.Array) -> pa.Array:
        features = _build_features(texts, terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        columns = features.columns.astype(np.int32)
        values = features.values.astype(np.float32)
        return to_struct_array(
            columns=to_list_array(columns, offsets),
            values=to_list_array(values, offsets),
        )

    vectors = with_struct_fields(
        examples,
        map_texts("text", vectorize, "columns array<int>, values array<float>"),
    )
    table = vectors.drop("text").toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = from_lists(table["columns"]), from_lists(
        table["values"]
    )
    features = SparseRows(
        offsets_to_row_indices(offsets),
        columns.astype(np.int64),
        values,
        (len(table), len(terms)),
    )
    return features, table["grade"].to_numpy()


def _grade_by_intensity(
    features: SparseRows, is_toxic: np.ndarray, n_levels: int
) -> np.ndarray:
    intensity = np.bincount(features.rows, features.values**2, len(is_toxic))
    bin_edges = np.quantile(intensity[is_toxic], np.arange(1, n_levels) / n_levels)
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, intensity), 0)
