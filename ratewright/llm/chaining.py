"""Seed-chain-extend alignment of two texts, as used by read mappers in genomics."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from math import inf

# An exact match: (text start, source start, length), in words.
Anchor = tuple[int, int, int]
# (text start, text end, source start, source end, number of edits).
Alignment = tuple[int, int, int, int, int]

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.0625
MAX_GAP_WORDS = 512

# Extension past the anchors scores 1 per word minus _EDIT_COST per edit, and stops _X_DROP below its best score.
_EDIT_COST = 4
_X_DROP = 12
# A gap is treated as unrelated text if its edit distance exceeds both this limit and half its length.
_MAX_GAP_EDITS = 12


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over ``(value, item)`` entries."""

    def __init__(self, size: int):
        self._nodes = [(-inf, -1)] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best_of_first(self, count: int) -> tuple[float, int]:
        best = self._nodes[0]
        while count:
            best = max(best, self._nodes[count])
            count &= count - 1
        return best


def merge_anchors(matches: Iterable[Anchor]) -> list[Anchor]:
    """Merge overlapping or adjacent matches on the same diagonal and sort them by start position."""
    merged: list[Anchor] = []
    for start, source_start, length in sorted(
        matches, key=lambda match: (match[0] - match[1], match[0])
    ):
        if (
            merged
            and start - source_start == merged[-1][0] - merged[-1][1]
            and start <= merged[-1][0] + merged[-1][2]
        ):
            prev_start, prev_source_start, prev_length = merged[-1]
            merged[-1] = (
                prev_start,
                prev_source_start,
                max(prev_length, start + length - prev_start),
            )
        else:
            merged.append((start, source_start, length))
    return sorted(merged)


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each sorted anchor, and each anchor's predecessor index (or -1).

    Anchors in a chain are collinear in both texts. The gap cost separates into one term for the left
    anchor and one for the right, so the best predecessor is a prefix maximum over source end
    positions, among the anchors that have already ended in the text (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted({source_start + length for _, source_start, length in anchors})
    pending = sorted(
        (
            (start + length, source_start + length, i)
            for i, (start, source_start, length) in enumerate(anchors)
        )
    )
    pending.reverse()
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for start, source_start, length in anchors:
        while pending and pending[-1][0] <= start:
            end, source_end, index = pending.pop()
            entry = scores[index] + GAP_COST * (end + source_end), index
            tree.raise_to(bisect_left(source_ends, source_end), entry)
        value, index = tree.best_of_first(bisect_right(source_ends, source_start))
        gain = value - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_best_chains(matches: Iterable[Anchor], min_span: int) -> list[list[Anchor]]:
    """Return anchor-disjoint chains that span at least ``min_span`` words, best first."""
    anchors = merge_anchors(matches)
    scores, predecessors = compute_chain_scores(anchors)
    chains, used = [], set()
    for index in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        reversed_chain = []
        while index >= 0 and index not in used:
            used.add(index)
            reversed_chain.append(anchors[index])
            index = predecessors[index]
        for chain in _split_at_long_gaps(reversed_chain[::-1]):
            if chain[-1][0] + chain[-1][2] - chain[0][0] >= min_span:
                chains.append(chain)
    return chains


def align_chain(
    chain: Sequence[Anchor],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the aligned passages along a chain, realigning runs of segments shorter than ``min_words``."""
    gaps = []
    for (start, source_start, length), (next_start, next_source_start, _) in pairwise(
        chain
    ):
        text_gap = words[start + length : next_start]
        source_gap = source[source_start + length : next_source_start]
        edits = edit_distance(text_gap, source_gap)
        gaps.append(
            (edits > max(_MAX_GAP_EDITS, len(text_gap) / 2, len(source_gap) / 2), edits)
        )

    segments = sorted(_split_by_identity(chain, gaps, words, source, min_identity))
    for long_enough, group in groupby(
        segments, lambda segment: segment[2][1] - segment[2][0] >= min_words
    ):
        firsts, lasts, alignments = zip(*group, strict=True)
        if not long_enough:
            anchors = chain[firsts[0] : lasts[-1] + 1]
            gap_edits = [edits for _, edits in gaps[firsts[0] : lasts[-1]]]
            alignments = _align_borderline_passages(
                anchors, gap_edits, words, source, min_words, min_identity
            )
        yield from alignments


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Compute the Levenshtein distance between ``a`` and ``b`` with the bit-parallel algorithm (Myers, 1999)."""
    if not a or not b:
        return len(a) + len(b)
    match_masks: dict[int, int] = {}
    for position, word in enumerate(a):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(a)) - 1
    last_bit = len(a) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(a)
    for word in b:
        equal = match_masks.get(word, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1 | 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return distance


def _split_at_long_gaps(chain: list[Anchor]) -> Iterator[list[Anchor]]:
    gaps = (max(b[0] - a[0], b[1] - a[1]) - a[2] for a, b in pairwise(chain))
    split_points = [index for index, gap in enumerate(gaps, 1) if gap > MAX_GAP_WORDS]
    return (
        chain[start:end]
        for start, end in pairwise([0, *split_points, len(chain)])
        if start < end
    )


def _split_by_identity(
    chain: Sequence[Anchor],
    gaps: Sequence[tuple[bool, int]],
    words: Sequence[int],
    source: Sequence[int],
    min_identity: float,
) -> Iterator[tuple[int, int, Alignment]]:
    """Extend a chain, splitting it at its worst gap until each segment reaches ``min_identity``.

    Yields ``(first anchor index, last anchor index, alignment)`` for each segment.
    """
    pending = [(0, len(chain) - 1)]
    while pending:
        first, last = pending.pop()
        if unrelated_gaps := [gap for gap in range(first, last) if gaps[gap][0]]:
            pending += zip(
                [first, *(gap + 1 for gap in unrelated_gaps)],
                [*unrelated_gaps, last],
                strict=True,
            )
            continue
        alignment = _extend_both_ends(
            chain[first],
            chain[last],
            sum(edits for _, edits in gaps[first:last]),
            words,
            source,
        )
        if _alignment_identity(alignment) >= min_identity:
            yield first, last, alignment
        elif first < last:
            worst_gap = max(
                range(first, last),
                key=lambda gap: (gaps[gap], -abs(2 * gap - first - last)),
            )
            pending += [(first, worst_gap), (worst_gap + 1, last)]
        else:
            yield first, last, _extend_both_ends(
                chain[first], chain[first], 0, words, source, give_up_at=-1
            )


def _alignment_identity(alignment: Alignment) -> float:
    start, end, source_start, source_end, edits = alignment
    return 1 - edits / max(end - start, source_end - source_start)


def _align_borderline_passages(
    anchors: Sequence[Anchor],
    gap_edits: Sequence[int],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield passages that reach ``min_words`` only when their lower-identity regions are included.

    Each passage is extended from an anchor as far as ``min_identity`` allows.
    """
    max_error_rate = 1 - min_identity + 1e-12
    cum_edits = [0, *accumulate(gap_edits)]
    slack = [
        max_error_rate * (start + length) - edits
        for (start, _, length), edits in zip(anchors, cum_edits, strict=True)
    ]
    suffix_max_slack = list(accumulate(reversed(slack), max))[::-1]
    reported_end = 0
    for first, (start, source_start, _) in enumerate(anchors):
        if start < reported_end:
            continue
        furthest = first
        while (
            furthest + 1 < len(anchors)
            and suffix_max_slack[furthest + 1]
            >= max_error_rate * start - cum_edits[first]
        ):
            furthest += 1
        for last in range(furthest, first - 1, -1):
            end, source_end = (
                position + anchors[last][2] for position in anchors[last][:2]
            )
            core = (
                start,
                end,
                source_start,
                source_end,
                cum_edits[last] - cum_edits[first],
            )
            if alignment := _extend_with_flanks(
                core, words, source, min_words, min_identity
            ):
                yield alignment
                reported_end = alignment[1]
                break


def _extend_with_flanks(
    core: Alignment,
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the longest qualifying passage formed by adding flanks to ``core``, or None if there is none."""
    start, end, source_start, source_end, edits = core
    n_missing = max(min_words - (end - start), 0)
    edit_budget = (
        int(max(min_words, end - start) * (1 / min_identity - 1) + 1e-9) - edits
    )
    # Each word absent from the nearby source costs an edit. This lower bound rejects most short repeats early.
    nearby_words = set(
        source[max(source_start - n_missing - edit_budget, 0) : source_start]
    )
    left_costs = [
        0,
        *accumulate(
            word not in nearby_words
            for word in reversed(words[max(start - n_missing, 0) : start])
        ),
    ]
    nearby_words = set(source[source_end : source_end + n_missing + edit_budget])
    right_costs = [
        0,
        *accumulate(word not in nearby_words for word in words[end : end + n_missing]),
    ]
    if all(
        left_costs[n] + right_costs[n_missing - n] > edit_budget
        for n in range(n_missing + 1 - len(right_costs), len(left_costs))
    ):
        return None
    right_flanks = _flank_alignments(words[end:], source[source_end:], edit_budget)
    candidates = (
        (
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            left_edits + edits + right_edits,
        )
        for left, source_left, left_edits in _flank_alignments(
            words[:start][::-1], source[:source_start][::-1], edit_budget
        )
        for right, source_right, right_edits in right_flanks
    )
    passages = (
        aln
        for aln in candidates
        if aln[1] - aln[0] >= min_words and _alignment_identity(aln) >= min_identity
    )
    return max(passages, key=lambda aln: (aln[1] - aln[0], -aln[4]), default=None)


def _flank_alignments(
    a: Sequence[int], b: Sequence[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return ``(a_length, b_length, edits)`` for prefix alignments that end in a match and gain at least two words per edit."""
    flanks, wavefront = [(0, 0, 0)], {0: 0}
    for edits in range(max_edits + 1):
        next_wavefront: dict[int, int] = {}
        new_flanks = []
        for diagonal, offset in wavefront.items():
            i, j = offset, offset - diagonal
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j = i + 1, j + 1
            if (
                i > offset
                and (i + j) / 2 - 2 * edits
                >= sum(flanks[-1][:2]) / 2 - 2 * flanks[-1][2]
            ):
                new_flanks.append((i, j, edits))
            for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                if next_wavefront.get(next_i - next_j, -1) < next_i <= len(
                    a
                ) and next_j <= len(b):
                    next_wavefront[next_i - next_j] = next_i
        flanks = flanks + new_flanks
        wavefront = next_wavefront
    return flanks


def _extend_both_ends(
    first: Anchor,
    last: Anchor,
    edits: int,
    words: Sequence[int],
    source: Sequence[int],
    give_up_at: int = _X_DROP,
) -> Alignment:
    end = last[0] + last[2]
    source_end = last[1] + last[2]
    left, source_left, left_edits = _x_drop_extend(
        words, first[0] - 1, source, first[1] - 1, -1, give_up_at
    )
    right, source_right, right_edits = _x_drop_extend(
        words, end, source, source_end, 1, give_up_at
    )
    return (
        first[0] - left,
        end + right,
        first[1] - source_left,
        source_end + source_right,
        left_edits + edits + right_edits,
    )


def _x_drop_extend(
    a: Sequence[int],
    a_start: int,
    b: Sequence[int],
    b_start: int,
    step: int,
    give_up_at: int,
) -> tuple[int, int, int]:
    """Return ``(a_length, b_length, edits)`` for the best X-drop extension from the given positions (Zhang et al., 2000).

    Tracks the furthest point reached on each diagonal for 0, 1, 2, ... edits.
    """
    a_remaining, b_remaining = (
        (len(a) - a_start, len(b) - b_start) if step > 0 else (a_start + 1, b_start + 1)
    )
    best_score = 0
    best = (0, 0, 0)
    edits = 0
    wavefront = {0: 0}
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, i in wavefront.items():
            j = i - diagonal
            while (
                i < a_remaining
                and j < b_remaining
                and a[a_start + step * i] == b[b_start + step * j]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - _EDIT_COST * edits
            if score > best_score:
                best_score, best = score, (i, j, edits)
            if score >= best_score - give_up_at:
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_wavefront.get(next_i - next_j, -1) < next_i <= a_remaining
                        and next_j <= b_remaining
                    ):
                        next_wavefront[next_i - next_j] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return best
