"""Encode texts as token ids with a pretrained tokenizer."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskfeeds.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in tokenizer files.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_IS_WORD_START = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# tiktoken's running time is quadratic in the length of a word.
_MAX_WORD_LENGTH = 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file from the driver to the executors, for use with :func:`encoder_for`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder for a tokenizer, so its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Batch encoder matching ``tokenizers`` with no special tokens added. Special token strings encode as plain text.

    Plain byte-level BPE never merges across the space before a word, so such tokenizers are applied per word.
    Frequent words are cached, and cache misses go through ``tiktoken``, which applies the same merges faster.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._merger = _to_tiktoken_encoding(json.loads(definition))
        if self._merger is not None:
            self._token_bytes = np.array(
                list(
                    map(
                        len,
                        self._merger.decode_tokens_bytes(range(self._merger.n_vocab)),
                    )
                )
            )
            self._memory = _WordCache(np.min_scalar_type(self._merger.n_vocab))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, counts = (
            self._one_by_one(texts)
            if self._merger is None
            else self._word_by_word(texts)
        )
        return np.insert(ids, np.cumsum(counts), end_id), arrays.lengths_to_offsets(
            counts + 1
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.get_byte_buffers(texts)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_prefix_space = np.zeros_like(is_text_boundary)
        is_prefix_space[:-2] = (
            (data[:-1] == ord(" "))
            & _IS_WORD_START.take(data[1:])
            & ~is_text_boundary[1:-1]
        )
        word_offsets = np.flatnonzero(is_prefix_space | is_text_boundary)
        words = arrays.to_binary_array(data, word_offsets).view(pa.string())

        keys, slots, counts = self._memory.look_up(data, word_offsets)
        misses = np.flatnonzero(counts == 0)
        is_batchable = is_prefix_space[word_offsets[misses]] & (
            word_offsets[misses + 1] - word_offsets[misses] <= _MAX_WORD_LENGTH
        )
        strategies = (misses[is_batchable], self._all_at_once), (
            misses[~is_batchable],
            self._one_by_one,
        )
        encoded_misses = [
            (indices, *encode(words.take(indices))) for indices, encode in strategies
        ]
        for indices, _, miss_counts in encoded_misses:
            counts[indices] = miss_counts
        ids = self._memory.recall(slots, counts)
        token_offsets = arrays.lengths_to_offsets(counts)
        for indices, miss_ids, miss_counts in encoded_misses:
            ids[arrays.concat_ranges(token_offsets[indices], miss_counts)] = miss_ids
        self._memory.learn(
            keys[:, misses], slots[misses], counts[misses], ids, token_offsets[misses]
        )
        return ids, np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _all_at_once(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.get_byte_buffers(words)
        ids = np.array(self._merger.encode_ordinary(data.tobytes().decode()), np.uint32)
        return ids, np.diff(
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(map(self._encode, texts.to_pylist()), pa.list_(pa.uint32()))
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()

    def _encode(self, text: str) -> list[int]:
        if self._merger is not None and len(text) <= _MAX_WORD_LENGTH:
            return self._merger.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordCache:
    """Direct-mapped cache of token ids for short words. Keys hold the exact bytes and length, ruling out false hits."""

    _SLOT_BITS = 20
    _KEY_BYTES = 24
    _MOST_IDS = 10

    def __init__(self, dtype: np.dtype) -> None:
        self._keys = np.zeros((1 << self._SLOT_BITS, self._KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(self._MOST_IDS << self._SLOT_BITS, dtype)
        self._counts = np.zeros(1 << self._SLOT_BITS, np.uint8)

    def look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cache key, slot and token count (0 on a miss). Words too long to cache get key 0."""
        chunks = arrays.sliding_uint64(np.pad(data, (0, self._KEY_BYTES)))
        lengths = np.diff(word_offsets)
        lengths[lengths >= self._KEY_BYTES] = 0
        chunk_offsets = range(0, self._KEY_BYTES, 8)
        keys = np.array(
            [
                arrays.keep_leading_bytes(
                    chunks[word_offsets[:-1] + offset], lengths - offset
                )
                for offset in chunk_offsets
            ]
        )
        keys[-1] |= lengths.view(np.uint64) << 56
        slots = (
            arrays.mix64(keys[0] * arrays.GOLDEN_GAMMA + keys[1:].sum(axis=0))
            >> (64 - self._SLOT_BITS)
        ).view(np.int64)
        is_hit = np.logical_and.reduce(
            [
                key_part == cached_part
                for key_part, cached_part in zip(keys, self._keys.take(slots, axis=0).T)
            ]
        )
        return keys, slots, (self._counts[slots] * is_hit).astype(np.int64)

    def recall(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Read ``counts[i]`` token ids from each ``slots[i]``. The ids returned for a cache miss are arbitrary."""
        return self._ids.take(
            arrays.concat_ranges(slots * self._MOST_IDS, counts), mode="clip"
        ).astype(np.uint32)

    def learn(
        self,
        keys: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Cache the words within the size limits, one per slot. ``offsets`` gives each word's start in ``ids``."""
        cacheable = np.flatnonzero((keys[-1] > 0) & (counts <= self._MOST_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        indices = cacheable[first_indices]
        self._keys[slots], self._counts[slots], counts = (
            keys[:, indices].T,
            counts[indices],
            counts[indices],
        )
        self._ids[arrays.concat_ranges(slots * self._MOST_IDS, counts)] = ids[
            arrays.concat_ranges(offsets[indices], counts)
        ]


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to tiktoken; return None for any other."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
    if not is_plain_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(code): byte for code, byte in enumerate(unprintable, 256)
    }
    if merged_ids != sorted(merged_ids) or sorted(model["vocab"].values()) != list(
        range(len(char_to_byte) + len(merged_ids))
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.__getitem__, token)): token_id
        for token, token_id in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
