"""NumPy helpers for hashes and for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# The multipliers and shifts of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Empty rows sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten Arrow lists into values and offsets. Null lists become empty, and null numbers become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat bytes and row offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class HashIndex:
    """Index over a small set of uniformly distributed hashes, for bulk membership lookups."""

    _SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[hashes >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in the original set."""
        candidate_indices = np.flatnonzero(
            self._maybe[(hashes >> self._SHIFT).view(np.int64)]
        )
        sorted_indices = np.minimum(
            np.searchsorted(self._sorted, hashes[candidate_indices]),
            len(self._sorted) - 1,
        )
        is_match = self._sorted[sorted_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], self._order[sorted_indices[is_match]]
