import subprocess
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from ratewright.llm import seeds, shingles
from ratewright.llm.parcels import (
    PARCEL_ARROW_SCHEMA,
    ShuffleRoute,
    iter_parcels,
    repack,
    unpack,
)

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@pytest.fixture(scope="module")
def one_slice(data_root):
    documents = pq.read_table(
        data_root / "sf0.1" / "documents.parquet", columns=["doc_id", "text"]
    )[:700]
    return (
        documents.append_column("id", documents["doc_id"]).combine_chunks().to_batches()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), NUMBERS, NUMBERS)),
    st.sampled_from([2, 5, 512]),
)
def test_routing_preserves_entries_and_bucket_assignments(entries, fan_out):
    route, (buckets, *columns) = (
        ShuffleRoute(100, fan_out),
        np.array(entries, np.int64).reshape(-1, 3).T,
    )
    parcels = [
        route.pack(buckets[offset::2], [column[offset::2] for column in columns])
        for offset in (0, 1)
    ]
    for widths in pairwise(route.widths):
        assert all(len(batch) <= fan_out for batch in parcels)
        parcels = list(
            repack(
                *widths,
                pa.Table.from_batches(parcels, PARCEL_ARROW_SCHEMA)
                .sort_by("bucket")
                .to_batches()
            )
        )
    actual = [
        (parcel["bucket"], *entry)
        for parcel in iter_parcels(parcels)
        for entry in unpack([parcel]).T.tolist()
    ]
    assert sorted(actual) == sorted(entries)


def test_seed_parcels_stay_compact_from_512_mib_to_100_tib(one_slice):
    routes = [
        ShuffleRoute(size // seeds.TEXT_BYTES_PER_BUCKET)
        for size in (1 << 29, 30 << 30, 1 << 40, 100 << 40)
    ]
    outputs = [
        pa.Table.from_batches(seeds._generate_word_seeds(8, 0, route, one_slice))
        for route in routes
    ]
    assert max(parcels.nbytes for parcels in outputs) < 1.5 * outputs[0].nbytes
    assert min(np.mean(parcels["size"]) for parcels in outputs) > 500


def test_shingle_parcels_stay_compact_from_512_mib_to_100_tib(one_slice):
    routes = [
        ShuffleRoute(size // shingles.TEXT_BYTES_PER_BUCKET)
        for size in (1 << 29, 30 << 30, 1 << 40, 100 << 40)
    ]
    outputs = [
        pa.Table.from_batches(shingles._generate_shingle_parcels(5, route, one_slice))
        for route in routes
    ]
    # Each tag is only four bytes, and the remainder of its bucket address adds two bytes of overhead.
    assert max(parcels.nbytes for parcels in outputs) < 2 * outputs[0].nbytes
    assert min(np.mean(parcels["size"]) for parcels in outputs) > 250


def test_route_unpickles_on_workers_without_the_library(tmp_path):
    script = "import pickle, sys; assert pickle.load(sys.stdin.buffer).widths == [1]"
    subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=cloudpickle.dumps(ShuffleRoute(3)),
        cwd=tmp_path,
        check=True,
    )
