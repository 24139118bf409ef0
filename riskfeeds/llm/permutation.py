"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate at any index without a lookup table.

A Feistel network permutes the smallest power-of-four domain that covers the range. Cycle-walking reapplies it until
the value is back in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np

from riskfeeds.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``size`` items, seeded by ``key``. Not cryptographically secure."""

    size: int
    key: str

    def slots(self, items) -> np.ndarray:
        """Return the permuted position of each item."""
        return self._walk(items, self._forwards)

    def items(self, slots) -> np.ndarray:
        """Return the item at each position (the inverse permutation)."""
        return self._walk(slots, self._backwards)

    @cached_property
    def _half(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @cached_property
    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            blake2b(self.key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )

    def _walk(
        self,
        values,
        feistel: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        values = np.array(values, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            left, right = feistel(*np.divmod(values[pending], 1 << self._half))
            values[pending] = left << self._half | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _forwards(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._round_keys:
            left, right = right, left ^ (mix64(right ^ key) >> (64 - self._half))
        return left, right

    def _backwards(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._round_keys[::-1]:
            left, right = right ^ (mix64(left ^ key) >> (64 - self._half)), left
        return left, right
