"""A keyed permutation of ``range(size)`` that needs no lookup table, so any task can permute any index."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from leafline.llm.arrays import SPLITMIX_GAMMA, mix64

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over integers of even bit width, with a domain of at most four times ``size``.

    Out-of-range outputs are fed back in until they fall below ``size`` (cycle-walking), which keeps the
    mapping bijective.
    """

    size: int
    key: int

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._network(self._subkeys()))

    def invert(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._network(self._subkeys()[::-1]))

    def _subkeys(self) -> np.ndarray:
        return mix64(
            np.uint64(self.key % 2**64)
            + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * SPLITMIX_GAMMA
        )

    def _network(self, subkeys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max((self.size - 1).bit_length() + 1, 2) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> shift, values & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right + subkey) & mask)
            return right << shift | left

        return apply_rounds

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
