"""Pack document chunks (pieces) into as few fixed-length training sequences as possible.

The packing search shuffles only piece lengths, not token ids. Pieces are hash-partitioned into groups
of bounded size, regardless of their source document. Each task packs its group with best-fit decreasing
and improves the result by swap-based local search. Every group is left with some unused capacity, so the
least-filled sequences of several groups are merged and repacked, level by level, until one group remains.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from ratewright.llm.bin_search import best_fit_decreasing, improve_packing
from ratewright.llm.frames import temp_column_name
from ratewright.llm.tasks import materialize_low_memory
from ratewright.llm.tokenizing import tokenize_into_chunks
from ratewright.operators.joins import union_by_name
from ratewright.runtime.parallel import apply_to_buckets
from ratewright.runtime.scratch import materialize

SEQUENCE_TOKENS = 4096
EOS_ID = 1
PIECES_PER_GROUP = 40_000

# Number of groups merged per level. Each forwards at most 1 / _FAN_IN of the group size to the next level.
_FAN_IN = 16
_PLACEMENT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("row", "length", "bucket", "sequence_id", "offset")
    ]
    + [("settled", pa.bool_())]
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Return the rows of ``tokenize_into_chunks`` with ``sequence_id`` and ``offset`` columns added."""
    return pack_pieces(
        tokenize_into_chunks(documents, tokenizer_path, capacity, eos_id), capacity
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``. Offsets are contiguous from 0.

    Every row, including duplicates, is placed exactly once, and pieces of equal length are processed in
    input order. Sequence ids are arbitrary. Empty input gives empty output. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``.
    """
    row_id_col = temp_column_name()
    indexed_pieces = materialize_low_memory(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    lengths = indexed_pieces.select(
        F.col(row_id_col).alias("row"), F.col("length").cast("long")
    )
    n_pieces, n_valid = lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    n_groups = n_pieces // group_size + 1
    pending = lengths.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(n_groups)))
    level_placements = []
    while True:
        pack_fn = partial(
            _pack_group,
            capacity=capacity,
            pass_on=group_size // _FAN_IN if n_groups > 1 else 0,
        )
        placements = materialize(
            apply_to_buckets(pending, n_groups, pack_fn, _PLACEMENT_SCHEMA)
        )
        level_placements.append(
            placements.where("settled").select(
                F.col("row").alias(row_id_col), "sequence_id", "offset"
            )
        )
        if n_groups == 1:
            return indexed_pieces.join(
                union_by_name(level_placements), row_id_col
            ).drop(row_id_col)
        pending = placements.where("NOT settled").withColumn(
            "bucket", F.floor(F.col("bucket") / _FAN_IN)
        )
        n_groups = -(-n_groups // _FAN_IN)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_group(group: pa.Table, capacity: int, pass_on: int) -> pa.Table:
    """Bin-pack one group, leaving its least-filled sequences (up to ``pass_on`` pieces) unsettled for the next level."""
    was_packed = "sequence_id" in group.column_names
    group = group.sort_by(
        [(name, "ascending") for name in ["sequence_id"] * was_packed + ["row"]]
    )
    row_ids, lengths = group["row"].to_numpy(), group["length"].to_numpy()
    sizes = lengths.tolist()
    bins = best_fit_decreasing(sizes, capacity)
    if was_packed:
        sequence_starts = np.flatnonzero(
            run_start_mask(group["sequence_id"].to_numpy())
        )
        bins = min(
            [
                items.tolist()
                for items in np.split(np.arange(len(row_ids)), sequence_starts[1:])
            ],
            bins,
            key=len,
        )
    bins = sorted(
        improve_packing(bins, sizes, capacity),
        key=lambda items: sum(sizes[item] for item in items),
    )

    order = np.concatenate([sorted(items) for items in bins])
    row_ids, lengths, bin_offsets = (
        row_ids[order],
        lengths[order],
        lengths_to_offsets([len(items) for items in bins]),
    )
    bin_indices = offsets_to_row_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths)
    is_settled = (bin_offsets[1:] > pass_on) | (
        row_sums(lengths, bin_offsets) == capacity
    )
    bin_starts = bin_offsets[bin_indices]
    columns = [
        row_ids,
        lengths,
        group["bucket"],
        row_ids[bin_starts],
        token_offsets[:-1] - token_offsets[bin_starts],
        is_settled[bin_indices],
    ]
    return pa.table(columns, schema=_PLACEMENT_SCHEMA)
