import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewright.llm import toxicity
from ratewright.llm.corpus import Corpus
from ratewright.llm.ordinal import SparseRows, fit_ordinal
from tests.llm.texts import make_random_text
from tests.support import collect_dicts

# Synthetic insults used as test data.
INSULTS = ["grobnik", "snarfle", "blatherskite", "wazzock"]


def make_toxic_text(seed, grade):
    return " ".join(
        [
            make_random_text(seed, 100, vocabulary=300),
            *random.Random(seed).choices(INSULTS, k=3 * grade**2),
        ]
    )


def test_ordinal_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.standard_normal((20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseRows(*features.nonzero(), features[features != 0], features.shape),
        grades,
        penalty=0.01,
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_holdout_accuracy_on_corpus(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    is_holdout = F.col("doc_id") % 4 == 0
    model = toxicity.fit_toxicity(
        corpus.documents, corpus.labels.where(~is_holdout), toxic_levels=2
    )
    ground_truth = corpus.labels.where(is_holdout).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    scored = collect_dicts(
        toxicity.with_toxicity(
            corpus.documents.join(ground_truth, "doc_id"), model
        ).drop("text")
    )
    assert np.mean([row["toxic"] for row in scored if row["truth"]]) > 0.85
    assert np.mean([row["toxic"] for row in scored if not row["truth"]]) < 0.01
    assert {row["severity_grade"] for row in scored} == {0, 1, 2}
