"""Bin packing with local search: the part of sequence packing that runs within a single task.

Each step exchanges up to two items of one underfull bin for one or two of another, which covers simple
moves, one-for-one and two-for-one swaps. A step is accepted only if it increases the sum of squared bin loads.
This objective favours uneven loads, so free capacity concentrates in a few bins until they are empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

Bin = list[int]
ItemSubset = tuple[int, ...]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack item indices into bins, longest item first, choosing the bin that leaves the least free capacity."""
    bins: list[Bin] = []
    residuals: list[int] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        index = bisect_left(residuals, lengths[item])
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        target_bin.append(item)
        if residual := residual - lengths[item]:
            if not bins_by_residual[residual]:
                insort(residuals, residual)
            bins_by_residual[residual].append(target_bin)
    return bins


def improve_packing(bins: list[Bin], lengths: list[int], capacity: int) -> list[Bin]:
    """Repack into the same number of bins or fewer, until no exchange helps or the lower bound is reached.

    Every exchange increases the sum of squared loads, which is bounded, so the search terminates.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    while True:
        changed = _run_exchange_pass(bins, lengths, capacity)
        bins = [items for items in bins if items]
        if not changed or len(bins) <= min_bins:
            return bins


def _run_exchange_pass(bins: list[Bin], lengths: list[int], capacity: int) -> bool:
    """Apply the best exchange for each underfull bin, fullest first. Return whether any exchange was applied."""
    bins_by_load = sorted(
        ((sum(lengths[item] for item in items), items) for items in bins), reverse=True
    )
    underfull_bins = [items for load, items in bins_by_load if load < capacity]
    if len(underfull_bins) < 2:
        return False
    loads = np.array([load for load, _ in bins_by_load if load < capacity])
    subset_index = _SubsetIndex(underfull_bins, lengths, capacity)
    changed = False
    for bin_id, items in enumerate(underfull_bins):
        if 0 < loads[bin_id] < capacity and (
            exchange := subset_index.best_exchange(
                bin_id, _subsets_by_length(items, lengths), loads
            )
        ):
            other_bin_id, outgoing, incoming = exchange
            for subset, source, target in (
                (outgoing, bin_id, other_bin_id),
                (incoming, other_bin_id, bin_id),
            ):
                for item in subset:
                    underfull_bins[source].remove(item)
                    underfull_bins[target].append(item)
                    loads[source] -= lengths[item]
                    loads[target] += lengths[item]
            subset_index.withdraw(outgoing + incoming)
            changed = True
    return changed


def _subsets_by_length(items: Bin, lengths: list[int]) -> dict[int, ItemSubset]:
    """Map each total length achievable with one or two of a bin's items to one such subset."""
    items_by_length: dict[int, Bin] = defaultdict(list)
    for item in items:
        items_by_length[lengths[item]].append(item)
    subsets = {
        a + b: (items_by_length[a][0], items_by_length[b][0])
        for a, b in combinations(items_by_length, 2)
    }
    subsets |= {
        2 * length: (group[0], group[1])
        for length, group in items_by_length.items()
        if len(group) > 1
    }
    return subsets | {length: (group[0],) for length, group in items_by_length.items()}


class _SubsetIndex:
    """Candidate item subsets from all bins, sorted by total length so that those that fit are contiguous."""

    def __init__(self, bins: list[Bin], lengths: list[int], capacity: int):
        entries = [
            (size, bin_id, subset[0], subset[-1])
            for bin_id, items in enumerate(bins)
            for size, subset in _subsets_by_length(items, lengths).items()
        ]
        self._sizes, self._owners, self._firsts, self._lasts = np.array(
            sorted(entries)
        ).T.copy()
        self._beyond = np.searchsorted(
            self._sizes, np.arange(capacity + 1), "right"
        ).tolist()
        self._standing = np.ones(len(lengths), bool)
        self._capacity = capacity

    def best_exchange(
        self, bin_id: int, subsets: dict[int, ItemSubset], loads: np.ndarray
    ) -> tuple[int, ItemSubset, ItemSubset] | None:
        """Return ``(other bin, outgoing items, incoming items)`` with the largest gain in squared load, or None."""
        load = int(loads[bin_id])
        best, best_gain = None, 0
        for size, outgoing in ((0, ()), *subsets.items()):
            candidates = slice(
                self._beyond[size], self._beyond[size + self._capacity - load]
            )
            if candidates.start == candidates.stop:
                continue
            other_bin_ids = self._owners[candidates]
            load_deltas = self._sizes[candidates] - size
            is_valid = (
                self._standing[self._firsts[candidates]]
                & self._standing[self._lasts[candidates]]
                & (other_bin_ids != bin_id)
            )
            gains = (
                2 * load_deltas * (load - loads[other_bin_ids] + load_deltas) * is_valid
            )
            if gains[index := gains.argmax()] > best_gain:
                incoming = {
                    int(self._firsts[candidates][index]),
                    int(self._lasts[candidates][index]),
                }
                best = (int(other_bin_ids[index]), outgoing, tuple(sorted(incoming)))
                best_gain = gains[index]
        return best

    def withdraw(self, items: ItemSubset) -> None:
        """Invalidate every subset that contains any of these items, since they have moved."""
        self._standing[list(items)] = False
