"""A keyed pseudorandom permutation of ``range(size)`` for any size, without a lookup table or a sort."""

import numpy as np

from heedwise.llm.hashing import derive_seeds, mix64

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the next power of four, with cycle-walking to stay below ``size``.

    Out-of-range results are permuted again until they are in range, which takes fewer than four passes on
    average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Not cryptographically secure.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        self._keys = derive_seeds(key, ROUNDS)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << self._half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
