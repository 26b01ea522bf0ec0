"""Locality-sensitive hashing (LSH) of unit vectors: p-stable hashes for bucketing, sign sketches for filtering."""

import itertools
import math
from dataclasses import dataclass, field

import numpy as np

from leafline.llm.arrays import mix64

# Cell width as a multiple of the distance between two vectors at the similarity threshold.
_CELL_WIDTH = 4
# Expected number of unrelated vectors in a vector's bucket. Comparing this few is cheaper than adding a hash table.
_RANDOM_COLLISIONS = 64
# Fixed-point scales for rounding vectors and projection directions to integers.
_UNIT_SCALE, _DIRECTION_SCALE = 2**24, 2**16

SKETCH_WORDS = 2
_SKETCH_BITS = 64 * SKETCH_WORDS


@dataclass(frozen=True)
class StableHash:
    """P-stable LSH with ``tables`` hash tables, each binning ``projections`` Gaussian projections by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "StableHash":
        """Choose parameters that keep buckets small for ``num_vectors`` and achieve ``recall`` at ``threshold``."""
        width = _CELL_WIDTH * math.sqrt(max(2 - 2 * threshold, 1e-6))
        p_near = _collision_probability(_CELL_WIDTH)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(
                _RANDOM_COLLISIONS / max(num_vectors, 2 * _RANDOM_COLLISIONS), p_far
            )
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            width,
            seed,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket hash in each table."""
        dimensions = unit_vectors.shape[1]
        count = self.tables * self.projections
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            directions = _sample_directions(rng, dimensions, count)
            self._drawn[dimensions] = (
                directions,
                rng.random(count),
                rng.integers(2**63, size=count, dtype=np.uint64),
            )
        directions, shifts, salts = self._drawn[dimensions]
        bins = np.floor(
            _project(unit_vectors, directions) / self.width + shifts
        ).astype(np.int64)
        hashes = mix64(bins.view(np.uint64) + salts).reshape(
            len(unit_vectors), self.tables, self.projections
        )
        return hashes.sum(axis=2).view(np.int64)


@dataclass(frozen=True)
class SignSketch:
    """SimHash sketch over independent projections. The normalised Hamming distance estimates angle / pi."""

    most_differing: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(cls, threshold: float, recall: float, seed: int = 0) -> "SignSketch":
        """Choose the smallest Hamming distance cutoff that achieves ``recall`` for pairs at ``threshold``."""
        p_mismatch = math.acos(threshold) / math.pi
        num_bits = _SKETCH_BITS
        pmf = (
            math.comb(num_bits, k) * p_mismatch**k * (1 - p_mismatch) ** (num_bits - k)
            for k in range(num_bits)
        )
        return cls(sum(cdf < recall for cdf in itertools.accumulate(pmf)), seed)

    def words(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's sign bits, packed into ``SKETCH_WORDS`` integers."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._drawn:
            self._drawn[dimensions] = _sample_directions(
                np.random.default_rng([self.seed, 1]), dimensions, _SKETCH_BITS
            )
        return np.packbits(
            _project(unit_vectors, self._drawn[dimensions]) > 0, axis=1
        ).view(np.int64)

    def alike(self, sketches: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the candidate pairs whose vectors may meet the similarity threshold."""
        signs = (
            np.unpackbits(sketches.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        )
        return signs @ signs.T >= _SKETCH_BITS - 2 * self.most_differing


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin in one projection, given ``ratio`` = width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _sample_directions(
    rng: np.random.Generator, dimensions: int, count: int
) -> np.ndarray:
    return np.rint(rng.standard_normal((dimensions, count)) * _DIRECTION_SCALE)


def _project(unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    # Integer sums are exact in any order, so every task computes the same buckets and signs.
    return (
        np.rint(unit_vectors * _UNIT_SCALE)
        @ directions
        / (_UNIT_SCALE * _DIRECTION_SCALE)
    )
