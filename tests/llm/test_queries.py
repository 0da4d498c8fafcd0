"""Check full-table queries against SQL or Python reference implementations on typical, edge-case and empty corpora."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from ratewright.llm import queries
from tests.llm.plain import check_sequence_lengths
from tests.support import collect_dicts

LICENSE_FAMILIES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def test_typical_corpus_packs_into_minimum_sequence_count(spark, data_root):
    lengths = check_sequence_lengths(
        collect_dicts(queries.sequence_packing(spark, str(data_root / "sf0.01"))), 4096
    )
    assert len(lengths) == -(-sum(lengths) // 4096)
