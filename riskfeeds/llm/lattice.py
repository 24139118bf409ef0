"""Subword segmentation lattice for a batch of words, computed within a single task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from riskfeeds.llm import arrays

WORD_START = b" "


class PieceTrie:
    """A trie of reversed subword pieces, stored as a transition table for vectorized traversal."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes = {b"": 0}
        for piece in pieces:
            for start in range(len(piece)):
                nodes.setdefault(piece[start:], len(nodes))
        suffixes = list(nodes)[1:]
        self.children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        self.children[
            [nodes[suffix[1:]] for suffix in suffixes],
            [suffix[0] for suffix in suffixes],
        ] = np.arange(1, len(nodes))
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice with a node after every byte of each space-prefixed word and an edge per matching piece.

    Nodes are numbered by their depth in the word, so each forward or backward step processes one depth for all words.
    The vocabulary must include every single byte as a piece.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = arrays.get_byte_buffers(words)
        data = np.insert(data, offsets[:-1], WORD_START[0])
        offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        depth = arrays.concat_ranges(np.ones_like(lengths), lengths).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        position = np.argsort(depth, kind="stable")
        depth = depth[position]
        # Node 0 is the start node shared by all words.
        node_after = np.empty(len(data), np.int32)
        node_after[position] = np.arange(1, len(data) + 1)

        edges = [np.zeros((3, 0), np.int32)]
        active = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        length = 0
        while len(active):
            state = trie.children[state, data[position[active] - length]]
            length = length + 1
            piece = trie.piece[state]
            ends = active[piece >= 0]
            source = np.where(
                depth[ends] > length, node_after[position[ends] - length], 0
            )
            edges.append(np.array([ends + 1, source, piece[piece >= 0]], np.int32))
            can_extend = (state > 0) & (depth[active] > length)
            active = active[can_extend]
            state = state[can_extend]
        edges = np.hstack(edges)
        self._target, self._source, self._piece = edges[
            :, np.argsort(edges[0], kind="stable")
        ]
        self._first_edge = arrays.lengths_to_offsets(
            np.bincount(self._target, minlength=len(data) + 1)
        )
        self._layers = (arrays.find_run_offsets(depth) + 1).tolist()
        self._final = node_after[offsets[1:] - 1]

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_weights[self._piece])[self._final]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = log_weights[self._piece]
        alpha = self._forward(weights)
        edge_counts = np.exp(alpha[self._source] + weights - alpha[self._target])
        node_counts = np.zeros(len(alpha))
        node_counts[self._final] = word_counts
        for start, end in zip(self._layers[-2::-1], self._layers[:0:-1]):
            edges = slice(self._first_edge[start], self._first_edge[end])
            edge_counts[edges] *= node_counts[self._target[edges]]
            node_counts[self._source[edges]] += edge_counts[edges]
        return np.bincount(self._piece, edge_counts, len(log_weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros(len(self._first_edge) - 1)
        for start, end in zip(self._layers, self._layers[1:]):
            edges = slice(self._first_edge[start], self._first_edge[end])
            incoming_scores = alpha[self._source[edges]] + weights[edges]
            alpha[start:end] = np.logaddexp.reduceat(
                incoming_scores, self._first_edge[start:end] - edges.start
            )
        return alpha
