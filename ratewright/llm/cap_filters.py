"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
Similar vectors tend to pass the same filters. A product code splits the rotated space into blocks and
builds a direction from one random codeword per block, so a few hundred codewords per block represent
millions of filters. List decoding finds all filters that a vector passes without enumerating the rest.

Real embeddings often share a common direction, which would skew them into the filters around it. Vectors
are therefore centred on the dataset mean before filtering. Translation preserves distances, so the angle
between a vector and any near-duplicate is bounded in terms of its distance from the centre. Each
vector uses as many codes as that angle requires. A poor centre therefore affects runtime, but never recall.
"""

import math
from itertools import accumulate, takewhile

import numpy as np

from ratewright.llm.arrays import mix64

# Expected number of filters a vector passes per code, and number of filters per vector in the dataset.
# Together they determine the collision rate of unrelated vectors.
_ACTIVE_FILTERS_PER_CODE = 3
_FILTERS_PER_VECTOR = 256
_MAX_CODEWORDS = 512
_MIN_DIMENSION = 32
_CALIBRATION_PAIRS = 4_000
_MAX_CODES = 4_096
_BATCH_ROWS = 512
# Below this mean cosine similarity between vectors, centring costs more than it saves.
_MIN_MEAN_COSINE = 0.1
# Cosine similarities, after centring, at which the required number of codes is calibrated.
_CENTRED_COSINES = np.linspace(1, 0.7, 21)


class SphericalCapFilters:
    """Independent product codes, sized so that a pair at ``min_cosine`` is missed with probability ``miss_rate``.

    A pair is missed if it shares no filter. The codes are random, so this probability is the same for any
    pair at that angle. It is calibrated on random pairs, and depends on the data only through the vector
    count, the dimension and ``centre``, the approximate mean of the unit vectors.
    """

    def __init__(
        self,
        dimension: int,
        n_vectors: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
        centre: np.ndarray | None = None,
    ):
        self._random = np.random.default_rng([seed, dimension])
        self._centre = (
            centre
            if centre is not None and centre @ centre >= _MIN_MEAN_COSINE
            else None
        )
        self._squared_reach = 2 * (1 - min_cosine)
        self._dimension = dimension
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 1)
        self._blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        self._words = math.ceil(n_filters ** (1 / self._blocks))
        self._width = -(-max(dimension, _MIN_DIMENSION) // self._blocks)
        padded_dimension = self._blocks * self._width
        self._rotation = np.linalg.qr(
            self._random.standard_normal((padded_dimension, dimension))
        )[0].T
        self.threshold = _cap_threshold(
            padded_dimension, _ACTIVE_FILTERS_PER_CODE / self._words**self._blocks
        )

        self._plain_codes = self._codes_needed(min_cosine, miss_rate)
        if self._plain_codes > _MAX_CODES:
            raise ValueError(
                f"A cosine of {min_cosine} is too low for filters that are meant for near-duplicates"
            )
        code_counts = (
            self._codes_needed(cosine, miss_rate)
            for cosine in _CENTRED_COSINES
            if self._centre is not None
        )
        self._centred_codes = list(
            takewhile(lambda count: count <= _MAX_CODES, accumulate(code_counts, max))
        )
        self.codes = [
            self._new_code()
            for _ in range(max([self._plain_codes, *self._centred_codes]))
        ]
        # Permute the coordinates per code; otherwise a vector with uneven block norms would lose recall in every code.
        self._deals = [self._random.permutation(padded_dimension) for _ in self.codes]

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors into the code space."""
        return (unit_vectors @ self._rotation).astype(np.float32)

    def keys_of(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index and a 64-bit key for every filter that each unit vector passes."""
        row_ids = np.arange(len(unit_vectors))
        if self._centre is None:
            return self._passed(
                row_ids,
                unit_vectors,
                np.full(len(unit_vectors), self._plain_codes),
                centred=False,
            )
        centred_vectors = unit_vectors - self._centre
        squared_radii = np.maximum(
            (centred_vectors**2).sum(axis=1), np.finfo(np.float32).tiny
        )
        min_cosines = np.sqrt(np.maximum(1 - self._squared_reach / squared_radii, 0))
        levels = np.searchsorted(-_CENTRED_COSINES, -min_cosines)
        # In any pair, the vector farther from the centre needs fewer codes, and the closer one uses all of those too.
        n_codes = np.take(self._centred_codes, levels, mode="clip")
        centred_hits = self._passed(
            row_ids,
            centred_vectors / np.sqrt(squared_radii)[:, None],
            n_codes,
            centred=True,
        )
        # Pairs in which both vectors are too close to the centre for the centred codes fall back to uncentred filters.
        fallback_ids = np.flatnonzero(levels >= len(self._centred_codes))
        fallback_hits = self._passed(
            fallback_ids,
            unit_vectors[fallback_ids],
            np.full(len(fallback_ids), self._plain_codes),
            centred=False,
        )
        return np.append(centred_hits[0], fallback_hits[0]), np.append(
            centred_hits[1], fallback_hits[1]
        )

    def decode(
        self, points: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, returning all ``(row, filter id)`` pairs whose inner product reaches the threshold.

        Codewords are chosen block by block, and a candidate is pruned as soon as it cannot reach the
        threshold even with the best codewords of the remaining blocks.
        """
        scores = (
            points.reshape(len(points), self._blocks, self._width).swapaxes(0, 1) @ code
        )
        max_scores = scores.max(axis=2)
        max_remaining_scores = np.cumsum(max_scores[::-1], axis=0)[::-1] - max_scores
        rows = np.arange(len(points))
        filter_ids = np.zeros(len(points), np.int64)
        required_scores = np.full(len(points), self.threshold, np.float32)
        for block in range(self._blocks):
            is_feasible = (
                scores[block][rows]
                >= (required_scores - max_remaining_scores[block][rows])[:, None]
            )
            candidate_ids, codeword_ids = np.divmod(
                np.flatnonzero(is_feasible), self._words
            )
            rows = rows[candidate_ids]
            filter_ids = filter_ids[candidate_ids] * self._words + codeword_ids
            required_scores = (
                required_scores[candidate_ids] - scores[block][rows, codeword_ids]
            )
        return rows, filter_ids

    def _passed(
        self,
        row_ids: np.ndarray,
        directions: np.ndarray,
        n_codes: np.ndarray,
        centred: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and keys of the filters that each direction passes in its first ``n_codes`` codes."""
        rows = [row_ids[:0]]
        keys = [np.zeros(0, np.uint64)]
        order = np.argsort(-n_codes, kind="stable")
        key_salt = (2 * self._dimension + centred) * _MAX_CODES
        for start in range(0, len(order), _BATCH_ROWS):
            batch_indices = order[start : start + _BATCH_ROWS]
            points = self.rotated(directions[batch_indices])
            for code_id in range(n_codes[batch_indices[0]]):
                active_points = points[
                    : np.count_nonzero(n_codes[batch_indices] > code_id)
                ]
                matched_rows, filter_ids = self.decode(
                    active_points.take(self._deals[code_id], axis=1),
                    self.codes[code_id],
                )
                rows.append(row_ids[batch_indices[matched_rows]])
                keys.append(
                    mix64(
                        mix64(filter_ids.view(np.uint64))
                        + np.uint64(key_salt + code_id)
                    )
                )
        return np.concatenate(rows), np.concatenate(keys).view(np.int64)

    def _codes_needed(self, cosine: float, miss_rate: float) -> float:
        collision_rate = self._share_found(cosine)
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
            if collision_rate
            else math.inf
        )

    def _new_code(self) -> np.ndarray:
        """Sample codewords as ``[block, coordinate, codeword]``, scaled so that one per block forms a unit vector."""
        codewords = self._random.standard_normal(
            (self._blocks, self._width, self._words)
        )
        return (
            codewords
            / np.linalg.norm(codewords, axis=1, keepdims=True)
            / math.sqrt(self._blocks)
        ).astype(np.float32)

    def _share_found(self, cosine: float) -> float:
        """Conservatively estimate the probability that a pair at this cosine shares a filter in a single code."""
        left, orthogonal = self._random.standard_normal(
            (2, _CALIBRATION_PAIRS, self._blocks * self._width), np.float32
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        right = cosine * left + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        code = self._new_code()
        hits = [
            set(zip(*self.decode(points, code), strict=True))
            for points in (left, right)
        ]
        n_collisions = len({row for row, _ in hits[0] & hits[1]})
        return max(0.0, n_collisions - math.sqrt(n_collisions)) / _CALIBRATION_PAIRS


def _cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner-product threshold of a spherical cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)[1:-1]
    cumulative_area = np.cumsum(np.exp((dimension - 3) / 2 * np.log1p(-(heights**2))))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
