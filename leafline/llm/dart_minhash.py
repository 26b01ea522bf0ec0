"""DartMinHash (Christiani, 2020): signature coordinates match with probability equal to weighted Jaccard similarity.

Each element's hash seeds random points ("darts") on a weight-by-rank plane, at a density of one per unit area.
A dart hits a weighted set if it lies within its element's weight. Each dart maps to one signature
coordinate, which keeps its minimum-rank dart. Only about ``size * log(size)`` low-rank darts are
needed, which avoids hashing every element for every coordinate.
"""

import itertools
import math

import numpy as np

from leafline.llm.arrays import SPLITMIX_GAMMA, expand_runs, mix64

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)]) * 2.0**64
).astype(np.uint64)


class DartMinHash:
    """Computes weighted MinHash signatures of length ``size``. Fastest when the smallest weights are about 1."""

    def __init__(self, size: int):
        self.size = size
        self._grids = {}

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the minimum-rank dart for each coordinate, given distinct 64-bit hashes and their positive weights."""
        rank_step = self.size * (math.log(self.size) + 2) / weights.sum()
        for attempt in itertools.count(1):
            darts, ranks = self._hits(elements, weights, attempt * rank_step)
            coordinates = (darts % np.uint64(self.size)).astype(np.intp)
            min_ranks = np.full(self.size, np.inf)
            np.minimum.at(min_ranks, coordinates, ranks)
            if min_ranks.max() < np.inf:
                signature = np.empty(self.size, np.uint64)
                is_min_rank = ranks == min_ranks[coordinates]
                signature[coordinates[is_min_rank]] = darts[is_min_rank]
                return signature

    def _hits(
        self, elements: np.ndarray, weights: np.ndarray, max_rank: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and ranks of all darts that hit the set with a rank below ``max_rank``."""
        exponents = math.frexp(weights.max())[1], math.frexp(max_rank)[1]
        if exponents not in self._grids:
            self._grids[exponents] = _build_grid(
                2.0 ** exponents[0], 2.0 ** exponents[1]
            )
        keys, left, width, bottom, height = self._grids[exponents]
        candidate_cells = np.flatnonzero(bottom < max_rank)
        element_indices, cell_offsets = expand_runs(
            np.searchsorted(left[candidate_cells], weights)
        )
        cells = candidate_cells[cell_offsets]
        seeds = mix64(elements[element_indices] + keys[cells])
        seed_indices, dart_offsets = expand_runs(np.searchsorted(_POISSON_CDF, seeds))
        darts = mix64(
            seeds[seed_indices] + dart_offsets.astype(np.uint64) * SPLITMIX_GAMMA
        )
        cells = cells[seed_indices]
        weight_fractions, rank_fractions = (
            darts.astype("<u8", copy=False).view("<u4").reshape(-1, 2).T / 2.0**32
        )
        ranks = bottom[cells] + rank_fractions * height[cells]
        is_hit = (ranks < max_rank) & (
            left[cells] + weight_fractions * width[cells]
            < weights[element_indices[seed_indices]]
        )
        return mix64(darts[is_hit]), ranks[is_hit]


def _build_grid(max_weight: float, max_rank: float) -> tuple[np.ndarray, ...]:
    """Return the key, left edge, width, bottom edge and height of each unit-area cell, sorted by left edge.

    The grid covers ``max_weight`` by ``max_rank`` with regions that double in size along both axes.
    Cells get flatter as weight increases and narrower as rank increases, so few are needed to cover
    either the low ranks of a high-weight element or the high ranks of a low-weight one.
    """
    cells = []
    levels = itertools.product(
        range(math.ceil(math.log2(1 + max_weight))),
        range(math.ceil(math.log2(1 + max_rank))),
    )
    for weight_level, rank_level in levels:
        width = 2.0 ** (weight_level - rank_level)
        height = 2.0 ** (rank_level - weight_level)
        bottom = 2.0**rank_level - 1
        num_rows = min(2**weight_level, math.ceil((max_rank - bottom) / height))
        for column, row in itertools.product(range(2**rank_level), range(num_rows)):
            key = weight_level << 56 | rank_level << 48 | column << 24 | row
            cells.append(
                (
                    2.0**weight_level - 1 + column * width,
                    width,
                    bottom + row * height,
                    height,
                    key,
                )
            )
    *geometry, keys = zip(*sorted(cells))
    return mix64(np.array(keys, np.uint64)), *map(np.array, geometry)
