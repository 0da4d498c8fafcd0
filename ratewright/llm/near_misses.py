"""Second-pass search for passages whose seeds all first occur in partial copies.

Such a passage appears as *near misses*: chains to earlier texts that each cover too little of it. Checking
every other occurrence of their seeds would be quadratic for a common line. However, no partial copy can
contain two seeds that are a full passage length apart. So around near misses, each pair of seeds between
half a passage and a full passage apart becomes a seed itself, and is matched to its own first
occurrence. Seeds are identified by the location of their first occurrence, so the text is not needed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from ratewright.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
)
from ratewright.llm.chaining import Anchor

_PAIRS_PER_BATCH = 1 << 19


class NearMisses:
    """The near misses in a batch of documents, indexed by global word position across the concatenated documents.

    ``runs`` are the documents' matched runs of the shortest seeds, and ``chains`` are ``(doc_id, anchors)``.
    """

    def __init__(
        self,
        runs: np.ndarray,
        chains: Sequence[tuple[int, Sequence[Anchor]]],
        seed_words: int,
        min_words: int,
        min_identity: float,
    ):
        self._seed_words = seed_words
        self._min_words = min_words
        doc_ids, _, positions, _, lengths = runs
        first_run_indices = np.flatnonzero(run_start_mask(doc_ids))
        offsets = (
            lengths_to_offsets(
                np.maximum.reduceat(positions + lengths, first_run_indices)
                + 2 * min_words
            )
            + min_words
        )

        def build_coverage_mask(spans: list[tuple[int, int, int]]) -> np.ndarray:
            span_doc_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
            mask = np.zeros(offsets[-1], bool)
            # Clip because a longer seed matched through a hash collision may lie beyond every run.
            mask.put(
                concat_ranges(
                    offsets[np.searchsorted(doc_ids[first_run_indices], span_doc_ids)]
                    + starts,
                    sizes,
                ),
                True,
                mode="clip",
            )
            return mask

        confirmed_spans, unconfirmed_spans = [], []
        for doc_id, chain in chains:
            span_length = chain[-1][0] + chain[-1][2] - chain[0][0]
            max_edits = sum(
                max(b[0] - a[0], b[1] - a[1]) - a[2] for a, b in pairwise(chain)
            )
            if (
                span_length >= min_words
                and max_edits <= (1 - min_identity) * span_length
            ):
                confirmed_spans.append((doc_id, chain[0][0], span_length))
            else:
                unconfirmed_spans += [(doc_id, start, size) for start, _, size in chain]
        is_confirmed = build_coverage_mask(confirmed_spans)
        self._missed = build_coverage_mask(unconfirmed_spans) & ~is_confirmed

        # Keep a run if near misses cover at least half a passage's words within one passage length of it.
        starts = (
            offsets[np.searchsorted(doc_ids[first_run_indices], doc_ids)] + positions
        )
        missed_cumsum = lengths_to_offsets(self._missed)
        is_nearby = (
            2
            * (
                missed_cumsum[starts + lengths + min_words]
                - missed_cumsum[starts - min_words]
            )
            >= min_words
        )
        self._runs = runs[:, is_nearby]
        self._starts = starts[is_nearby]
        ends = (starts + lengths)[is_nearby]
        is_adjacent = (
            missed_cumsum[ends + seed_words] > missed_cumsum[self._starts - seed_words]
        )
        self._juts_out = is_adjacent & ~(self._missed | is_confirmed)[
            [self._starts, ends - 1]
        ].all(axis=0)

    def continuations(self) -> np.ndarray:
        """Return the runs that extend a near miss in another source, regardless of their length."""
        return self._runs[:, self._juts_out]

    def pair_seeds(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of hashes, ascending doc ids and packed positions (see ``split_pair_matches``)."""
        seed_counts = self._runs[4] - self._seed_words + 1
        seed_offsets = concat_ranges(np.zeros_like(seed_counts), seed_counts)
        doc_ids, source_ids, positions, source_positions, _ = np.repeat(
            self._runs, seed_counts, axis=1
        )
        seed_hashes = mix64(
            mix64(source_ids.view(np.uint64))
            + (source_positions + seed_offsets).view(np.uint64)
        )
        positions = positions + seed_offsets
        global_positions = np.repeat(self._starts, seed_counts) + seed_offsets

        window_starts = np.searchsorted(
            global_positions, global_positions + (self._min_words + 1) // 2
        )
        pair_counts = (
            np.searchsorted(
                global_positions, global_positions + self._min_words, "right"
            )
            - window_starts
        )
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(pair_counts)[:-1] // _PAIRS_PER_BATCH)
        )
        for start, end in pairwise([*batch_starts, len(global_positions)]):
            left = np.repeat(np.arange(start, end), pair_counts[start:end])
            right = concat_ranges(window_starts[start:end], pair_counts[start:end])
            in_near_miss = (
                self._missed[global_positions[left]]
                | self._missed[global_positions[right]]
            )
            left = left[in_near_miss]
            right = right[in_near_miss]
            yield mix64(mix64(seed_hashes[left]) + seed_hashes[right]), doc_ids[
                left
            ], positions[left] << 32 | positions[right]


def split_pair_matches(matches: np.ndarray) -> np.ndarray:
    """Unpack seed-pair matches into deduplicated single-seed matches."""
    seed_matches = np.hstack(
        [
            np.vstack((matches[:2], positions))
            for positions in np.divmod(matches[2:], 1 << 32)
        ]
    )
    hashes = np.zeros(seed_matches.shape[1], np.uint64)
    for row in seed_matches:
        hashes = mix64(hashes + row.view(np.uint64))
    order = np.argsort(hashes)
    return seed_matches[:, order[run_start_mask(hashes[order])]]
