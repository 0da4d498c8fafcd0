"""Exact top-k search over a frequent-pattern tree of documents: the task-local part of ranked search.

A document's path lists its terms in descending frequency order, so documents share prefixes near the
root (Han, Pei and Yin, 2000). Non-branching paths are compressed. A score increases with every ``tf``
and decreases with the length factor ``m``. Scoring a node with its subtree's maximum ``tf`` per term and
minimum ``m`` therefore gives an upper bound for all its documents, and the exact score for a leaf.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)

_LOW_32_MASK = (1 << 32) - 1


class Node(NamedTuple):
    """A subtree's terms, maximum term frequencies, and minimum length factor and id. Each leaf is a document."""

    terms: np.ndarray
    max_tf: np.ndarray
    min_m: int
    min_doc_id: int
    children: Sequence["Node"] = ()


class Items(NamedTuple):
    """A batch of numbered, non-empty queries. Query i's terms and weights are at ``bounds[i]:bounds[i + 1]``."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "Items":
        sizes = self.bounds[1:] - self.bounds[:-1]
        term_mask = mask.repeat(sizes)
        return Items(
            self.numbers[mask],
            self.terms[term_mask],
            self.weights[term_mask],
            lengths_to_offsets(sizes[mask]),
        )


def build_tree(
    doc_ids: list[int],
    length_factors: list[int],
    terms: np.ndarray,
    tfs: np.ndarray,
    offsets: np.ndarray,
) -> Node:
    """Build a tree over one or more documents and return its root.

    Each document's terms must be distinct, with term ids assigned in descending frequency order.
    """
    frequency_order = np.argsort(offsets_to_row_indices(offsets) << 32 | terms)
    terms = terms[frequency_order].astype(np.int64)
    tfs = tfs[frequency_order].astype(np.int64)
    paths = pa.table(
        {
            "path": to_binary_array(terms.astype(">u4").view(np.uint8), 4 * offsets),
            "doc_id": doc_ids,
        }
    )
    order = (
        pc.sort_indices(paths, [(name, "ascending") for name in paths.column_names])
        .to_numpy()
        .astype(np.int64)
    )
    starts, ends = offsets[order], offsets[order + 1]

    # Branch nodes on the path to the current document, as (depth, completed children).
    stack: list[tuple[int, list[Node]]] = [(-1, [])]
    prefix_lengths = [*_common_prefix_lengths(terms, starts, ends).tolist(), -1]
    for row, start, end, prefix_length in zip(
        order.tolist(), starts.tolist(), ends.tolist(), prefix_lengths, strict=True
    ):
        node = Node(terms[start:end], tfs[start:end], length_factors[row], doc_ids[row])
        while stack[-1][0] > prefix_length:
            node = _parent([*stack.pop()[1], node])
        if stack[-1][0] < prefix_length:
            stack.append((prefix_length, []))
        stack[-1][1].append(node)
    return stack[0][1][0]


class BranchAndBound:
    """Tracks the top ``k`` documents for each query item across all trees searched so far."""

    def __init__(
        self,
        items: Items,
        n_terms: int,
        k: int,
        saturation: Callable[[np.ndarray, int], np.ndarray],
    ):
        self.n_scored = 0
        self._items = items
        self._k = k
        self._saturation = saturation
        self._of_term = np.zeros(n_terms, np.int64)
        n_items = items.numbers.max(initial=-1) + 1
        self._best: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        # Score and id of each item's k-th best document. Until it has k results, any positive score qualifies.
        self._last_score = np.zeros(n_items, np.int64)
        self._last_id = np.full(n_items, np.iinfo(np.int64).min)

    def search(self, root: Node) -> None:
        """Search all items in one depth-first traversal, pruning each where its upper bound cannot reach its top k."""
        stack = [(root, self._items)]
        while stack:
            node, items = stack.pop()
            self._of_term[node.terms] = self._saturation(node.max_tf, node.min_m)
            upper_bounds = np.add.reduceat(
                self._of_term[items.terms] * items.weights, items.bounds[:-1]
            )
            self._of_term[node.terms] = 0
            loses_ties = node.min_doc_id >= self._last_id[items.numbers]
            is_candidate = upper_bounds - loses_ties >= self._last_score[items.numbers]
            if not node.children:
                self.n_scored += len(upper_bounds)
                for item, score in zip(
                    items.numbers[is_candidate].tolist(),
                    upper_bounds[is_candidate].tolist(),
                    strict=True,
                ):
                    self._admit(item, score, node.min_doc_id)
            elif n_candidates := np.count_nonzero(is_candidate):
                items = (
                    items
                    if n_candidates == len(is_candidate)
                    else items.where(is_candidate)
                )
                stack += [(child, items) for child in reversed(node.children)]

    def found(self) -> Iterator[tuple[int, int, int]]:
        """Return the results as ``(item, doc_id, score)`` tuples in no particular order."""
        return (
            (item, -negated_id, score)
            for item, heap in enumerate(self._best)
            for score, negated_id in heap
        )

    def _admit(self, item: int, score: int, doc_id: int) -> None:
        heap = self._best[item]
        (heapq.heapreplace if len(heap) == self._k else heapq.heappush)(
            heap, (score, -doc_id)
        )
        if len(heap) == self._k:
            self._last_score[item], self._last_id[item] = heap[0][0], -heap[0][1]


def _common_prefix_lengths(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of consecutive paths."""
    lengths = np.minimum((ends - starts)[:-1], (ends - starts)[1:])
    offsets = lengths_to_offsets(lengths)
    mismatches = np.flatnonzero(
        terms[concat_ranges(starts[:-1], lengths)]
        != terms[concat_ranges(starts[1:], lengths)]
    )
    return np.minimum(
        np.append(mismatches, offsets[-1])[np.searchsorted(mismatches, offsets[:-1])]
        - offsets[:-1],
        lengths,
    )


def _parent(children: list[Node]) -> Node:
    terms, max_tf, min_m, min_doc_id, _ = zip(*children, strict=True)
    packed = np.sort(np.concatenate(terms) << 32 | np.concatenate(max_tf))
    max_per_term = packed[np.append(packed[1:] ^ packed[:-1] > _LOW_32_MASK, True)]
    return Node(
        max_per_term >> 32,
        max_per_term & _LOW_32_MASK,
        min(min_m),
        min(min_doc_id),
        children,
    )
