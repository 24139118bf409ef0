"""Vectorised word splitting, word hashing and shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskfeeds.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_byte_buffers,
    sliding_uint64,
    keep_leading_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables marking the bytes that are part of a word. Both include every byte of a non-ASCII character.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """The ASCII-lowercased words of a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of the bytes marked in ``word_bytes``."""
        data, text_offsets = get_byte_buffers(pc.ascii_lower(texts))
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            data, in_word, starts, lengths, np.searchsorted(starts, text_offsets)
        )

    def column(self) -> pa.Array:
        """Return all words as one Arrow binary array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        hashes = mix64(keep_leading_bytes(chunks[self.starts], self.lengths))
        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = keep_leading_bytes(
            chunks[self.starts[word_indices] + chunk_offsets],
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes + self.lengths.astype(np.uint64) * GOLDEN_GAMMA


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and the per-text offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle of all its words.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = offsets[:-1] + width * np.arange(len(word_counts))
    padded_hashes = np.zeros(len(hashes) + width * (len(word_counts) + 1), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = hashes
    window_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for position in reversed(range(width)):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded_hashes[position : position + len(window_hashes)]
    return mix64(
        window_hashes[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def deduplicate_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct values and the updated per-text offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    first_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[first_indices], np.searchsorted(first_indices, offsets)
