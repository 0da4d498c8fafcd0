"""Memoization of an expensive per-word function in a fixed-size hash table."""

from collections.abc import Callable

import numpy as np

from ratewright.llm.arrays import lengths_to_offsets, concat_ranges
from ratewright.llm.words import hash_spans

RaggedArray = tuple[np.ndarray, np.ndarray]

SLOT_BITS = 21


class SpanCache:
    """A cache for ``compute``, which maps strings to lists of unsigned 32-bit integers, as values and offsets.

    Entries are keyed by a 64-bit hash of the string. The table uses about 32 bytes per slot and is
    cleared when its load factor exceeds 0.75.
    """

    def __init__(
        self, compute: Callable[[list[str]], RaggedArray], slot_bits: int = SLOT_BITS
    ):
        self._compute = compute
        self._shift = np.uint64(64 - slot_bits)
        self._size = 1 << slot_bits
        self._clear()

    def values_of(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Return the values for each span of the UTF-8 ``data``, computing only the cache misses."""
        hashes = np.maximum(hash_spans(data, starts, lengths)[0], np.uint64(1))
        values = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int32)]
        for batch_start in range(0, len(hashes), self._size // 8):
            batch = slice(batch_start, batch_start + self._size // 8)
            if 4 * self._n_keys > 3 * self._size or self._n_values > 4 * self._size:
                self._clear()
            slots, misses = self._find_or_claim(hashes[batch])
            spans = zip(
                starts[batch][misses].tolist(),
                lengths[batch][misses].tolist(),
                strict=True,
            )
            self._learn(
                slots[misses],
                [
                    data[start : start + length].decode(errors="replace")
                    for start, length in spans
                ],
            )
            value_starts, value_counts = self._extents.take(slots, axis=0).T
            values.append(self._values[concat_ranges(value_starts, value_counts)])
            counts.append(value_counts)
        return np.concatenate(values), lengths_to_offsets(np.concatenate(counts))

    def _clear(self) -> None:
        self._keys = np.zeros(self._size, np.uint64)
        self._extents = np.zeros((self._size, 2), np.int32)
        self._values = np.empty(5 * self._size, np.uint32)
        self._n_keys = self._n_values = 0

    def _find_or_claim(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert each hash by linear probing. Return the slots and one input index per newly inserted hash."""
        slots = (hashes >> self._shift).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != hashes)
        inserted = [pending[:0]]
        while len(pending):
            probe_slots = slots[pending]
            pending_hashes = hashes[pending]
            is_empty = self._keys[probe_slots] == 0
            self._keys[probe_slots[is_empty]] = pending_hashes[is_empty]
            is_resolved = self._keys[probe_slots] == pending_hashes
            inserted.append(pending[is_empty & is_resolved])
            pending = pending[~is_resolved]
            slots[pending] = (slots[pending] + 1) % self._size
        inserted = np.concatenate(inserted)
        return slots, inserted[np.unique(slots[inserted], return_index=True)[1]]

    def _learn(self, slots: np.ndarray, strings: list[str]) -> None:
        try:
            values, offsets = self._compute(strings)
        except BaseException:
            # The keys are already inserted and would be left without values, so reset the cache.
            self._clear()
            raise
        end = self._n_values + len(values)
        if end > len(self._values):
            self._values = np.resize(self._values, end)
        self._values[self._n_values : end] = values
        self._extents[slots] = np.column_stack(
            (self._n_values + offsets[:-1], np.diff(offsets))
        )
        self._n_keys, self._n_values = self._n_keys + len(slots), end
