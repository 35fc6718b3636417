"""A keyed permutation of 0..n-1 that supports random access without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from larder.llm.kernels.terms import splitmix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network, restricted to ``size`` values by cycle-walking.

    The network's domain has an even bit width and fewer than four times ``size`` values.
    Out-of-range results are fed back through it until they fall in range (Black and Rogaway,
    2002). Suitable for shuffling, but not cryptographically secure.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._encrypt)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._decrypt)

    def _walk(
        self, values: np.ndarray, apply_rounds: Callable[..., tuple]
    ) -> np.ndarray:
        permuted = np.asarray(values).astype(np.uint64)
        if (permuted >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        keys = np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )
        pending = np.arange(len(permuted))
        while len(pending):
            left, right = apply_rounds(
                permuted[pending] >> half_bits, permuted[pending] & mask, keys, mask
            )
            permuted[pending] = (left << half_bits) | right
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    @staticmethod
    def _encrypt(
        left: np.ndarray, right: np.ndarray, keys: np.ndarray, mask: np.uint64
    ) -> tuple:
        for key in keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return left, right

    @staticmethod
    def _decrypt(
        left: np.ndarray, right: np.ndarray, keys: np.ndarray, mask: np.uint64
    ) -> tuple:
        for key in keys[::-1]:
            left, right = right ^ (splitmix64(left ^ key) & mask), left
        return left, right
