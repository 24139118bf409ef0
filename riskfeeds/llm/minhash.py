"""MinHash signatures, LSH banding, and a Bayesian test for pruning candidate pairs early.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012) on truncated MinHash values (Li and König, "b-Bit Minwise Hashing", 2010).
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskfeeds.llm.arrays import GOLDEN_GAMMA, mix64

_GRID_SIZE = 20_000
_MIN_BAND_BYTES = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration for finding pairs with a Jaccard similarity of at least ``threshold``.

    Signatures have ``hashes`` values. They are banded so that a pair exactly at the threshold shares no band with
    probability at most ``miss_rate``. Pairs are compared ``step`` values at a time, and pruned once the posterior
    probability that they meet the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    hashes: int = 256
    step: int = 32
    miss_rate: float = 1e-5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self._bands_needed(1) > self.hashes:
            raise ValueError(
                f"{self.hashes} hashes cannot find pairs at a threshold of {self.threshold}"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective ``(number of bands, values per band)`` that fits in the signature."""
        width = 1
        while (width + 1) * self._bands_needed(width + 1) <= self.hashes:
            width += 1
        return self._bands_needed(width), width

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest signature dtype that makes accidental band collisions negligible."""
        return np.dtype(
            next(
                f"<u{size}"
                for size in (1, 2, 4, 8)
                if size * self.banding[1] >= _MIN_BAND_BYTES
            )
        )

    @cached_property
    def hurdles(self) -> list[tuple[int, int]]:
        """The pruning threshold for each step, as ``(values compared, minimum matches)``."""
        steps = [*range(self.step, self.hashes, self.step), self.hashes]
        return [(n_compared, self._matches_needed(n_compared)) for n_compared in steps]

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its observed matches and a uniform prior."""
        similarity = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
        match_prob = similarity + (1 - similarity) / 256**self.dtype.itemsize
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max())
        return float(likelihood[similarity >= self.threshold].sum() / likelihood.sum())

    def sketch(self, element_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each set of 64-bit hashes."""
        nonempty = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty]
        values = (element_hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        salts = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        minima = np.zeros((len(offsets) - 1, self.hashes), np.uint64)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(salts.astype(np.uint32) | np.uint32(1)):
            minima[nonempty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(minima ^ salts).astype(self.dtype)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket id per band for each signature."""
        n_bands, width = self.banding
        buckets = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for offset in range(width):
            buckets = mix64(buckets + signatures[:, offset : n_bands * width : width])
        return buckets.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature row pairs that pass every pruning step. Pruned pairs are not compared further."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.hurdles:
            if not len(left):
                break
            matches += np.count_nonzero(
                signatures[left, start:end] == signatures[right, start:end], axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right

    def _bands_needed(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**width))
        )

    def _matches_needed(self, n_compared: int) -> int:
        return bisect_left(
            range(n_compared),
            self.tolerance,
            key=lambda matches: self.posterior(matches, n_compared),
        )
