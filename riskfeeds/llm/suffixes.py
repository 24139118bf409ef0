"""Task-local suffix sampling, sorting and comparison.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position within it where the suffix's
*prefix*, its first ``lead`` bytes, has the lowest hash (a minimizer; Roberts et al., "Reducing storage requirements
for biological sequence comparison", 2004). Identical windows select the same relative position, so comparing only
the suffixes at anchors finds every duplicate. Each suffix represents the windows that start between ``near`` and
``far`` bytes before it, and stores only the bytes that those windows cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskfeeds.llm import arrays

_STRIPE_SIZE = 1 << 16
_POSITION_MASK = np.uint64(2 * _STRIPE_SIZE - 1)


class Anchors(NamedTuple):
    """Sampled suffix positions, each with the distances back to its nearest and farthest window start."""

    position: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Anchors":
        """Decode anchors encoded by :meth:`pack`."""
        return cls(packed >> 32, (packed >> 16) & 0xFFFF, packed & 0xFFFF)

    def pack(self) -> np.ndarray:
        """Encode each anchor as a single integer that sorts by position."""
        return self.position << 32 | self.near << 16 | self.far

    def take(self, indices: np.ndarray) -> "Anchors":
        """Select anchors by index array or boolean mask."""
        return Anchors(*(column[indices] for column in self))

    def moved(self, offset) -> "Anchors":
        """Return the anchors with their positions shifted by ``offset``."""
        return self._replace(position=self.position + offset)


@dataclass(frozen=True)
class WindowGeometry:
    """Anchor selection and context extraction for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 16 <= self.length <= 4096:
            raise ValueError("a repeat must be 16 to 4096 bytes long")

    @property
    def lead(self) -> int:
        """The length in bytes of the prefix that two suffixes must share to have a window in common."""
        return 8 * max(1, self.length // 24)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from a window's start to its anchor."""
        return self.length - self.lead

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[Anchors, np.ndarray]]:
        """Yield the anchors and their prefix hashes for each stripe, skipping windows that cross text boundaries."""
        lengths = np.diff(offsets)
        n_windows = np.maximum(lengths - self.length + 1, 0)
        is_valid_start = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([n_windows, lengths - n_windows]).ravel(),
        )
        for stripe_start in range(0, len(data) - self.length + 1, _STRIPE_SIZE):
            hashes = self._lead_hashes(
                data[stripe_start : stripe_start + _STRIPE_SIZE + self.length - 1]
            )
            minimizers = (hashes & ~_POSITION_MASK) | np.arange(
                len(hashes), dtype=np.uint64
            )
            width = 1
            while width <= self.reach:
                step = min(width, self.reach + 1 - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            is_window = is_valid_start[stripe_start : stripe_start + len(minimizers)]
            run_offsets = arrays.find_run_offsets(minimizers, is_window)
            run_start = run_offsets[:-1][is_window[run_offsets[:-1]]]
            run_end = run_offsets[1:][is_window[run_offsets[:-1]]]
            position = (minimizers[run_start] & _POSITION_MASK).astype(np.int64)
            yield Anchors(
                stripe_start + position, position - run_end + 1, position - run_start
            ), hashes[position]

    def padded(self, data: np.ndarray) -> np.ndarray:
        """Zero-pad the bytes on both sides, as required by :meth:`contexts`."""
        return np.pad(data, (self.reach, self.length))

    def contexts(
        self, padded: np.ndarray, anchors: Anchors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes starting at each anchor, and the preceding bytes in reverse order.

        Bytes outside the anchor's windows are set to zero.
        """
        context = sliding_window_view(padded, self.reach + self.length)[
            anchors.position
        ]
        after = context[:, self.reach :] * (
            np.arange(self.length) < (self.length - anchors.near)[:, None]
        )
        before = context[:, self.reach - 1 :: -1] * (
            np.arange(self.reach) < anchors.far[:, None]
        )
        return after, before

    def _lead_hashes(self, data: np.ndarray) -> np.ndarray:
        chunks = np.ascontiguousarray(arrays.sliding_uint64(data))
        hashes = np.zeros(len(data) - self.lead + 1, np.uint64)
        for offset in range(0, self.lead, 8):
            hashes += chunks[offset : offset + len(hashes)]
            hashes *= arrays.GOLDEN_GAMMA
        return hashes


class SuffixArray:
    """A suffix array and its longest common prefix (LCP) array, built over the rows of a byte matrix."""

    def __init__(self, strings: np.ndarray) -> None:
        self.order = multikey_quicksort(strings)
        self.rank = np.empty_like(self.order)
        self.rank[self.order] = np.arange(len(strings))
        sorted_strings = strings[self.order]
        is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
        is_mismatch[1:, :-1] = sorted_strings[1:] != sorted_strings[:-1]
        self.common = is_mismatch.argmax(axis=1)

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per row. Rows share an id only when their first ``length`` bytes match."""
        return np.cumsum(self.common < length)[self.rank]


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Rows are compared in eight-byte symbols. Each iteration applies a three-way partition to all unsorted ranges at
    once, using median-of-three pivots. Only the partition equal to the pivot advances to the next symbol.
    """
    symbols = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(symbols))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(symbols)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < symbols.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        offsets = arrays.lengths_to_offsets(sizes)[:-1]
        row_idx = order[arrays.concat_ranges(starts, sizes)]
        keys = symbols[row_idx, np.repeat(depths, sizes)]
        first, second, third = keys[
            offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivot = np.repeat(
            np.clip(third, np.minimum(first, second), np.maximum(first, second)), sizes
        )
        partitions = []
        for mask, depth_increment in (
            (keys < pivot, 0),
            (keys == pivot, 1),
            (keys > pivot, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[arrays.concat_ranges(starts, counts)] = row_idx[mask]
            partitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order
