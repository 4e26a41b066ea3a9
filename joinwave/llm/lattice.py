"""Forward-backward algorithm over all segmentations of words into subword pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from joinwave.llm.batches import byte_view

_DEAD_END, _ROOT = 0, 1


class PieceTrie(NamedTuple):
    """Array-backed vocabulary trie for vectorised traversal, with one transition per nibble."""

    children: np.ndarray
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie from ``pieces``, appending any missing single bytes so that every text can be segmented."""
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children.setdefault(16 * node + (byte >> 4), len(children) + 2)
                node = children.setdefault(16 * node + (byte & 15), len(children) + 2)
            terminal_nodes.append(node)
        transitions = np.full(16 * (len(children) + 2), _DEAD_END, np.int32)
        transitions[list(children)] = list(children.values())
        piece_at = np.full(len(children) + 2, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(transitions, piece_at, len(pieces))

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self.children.take(
            16 * self.children.take(16 * nodes + (data >> 4)) + (data & 15)
        )


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Probability matrices have shape (pieces, models).
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = byte_view(words)
        # A word of n bytes has n + 1 nodes.
        self._starts = offsets[:-1] + np.arange(len(words))
        self._ends = offsets[1:] + np.arange(len(words))
        self._nodes = len(data) + len(words)
        self._edges = list(self._find_pieces(trie, np.insert(data, offsets[1:], 0)))

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the probability of each word under each model, summed over its segmentations."""
        return self._forward(probabilities)[self._ends]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        forward = self._forward(probabilities[:, None])[:, 0]
        backward = np.zeros(self._nodes)
        backward[self._ends] = word_counts / forward[self._ends]
        counts = np.zeros(len(probabilities))
        for sources, length, piece_ids in reversed(self._edges):
            outgoing = probabilities[piece_ids] * backward[sources + length]
            backward[sources] += outgoing
            np.add.at(counts, piece_ids, forward[sources] * outgoing)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._nodes, probabilities.shape[1]))
        forward[self._starts] = 1
        for sources, length, piece_ids in self._edges:
            incoming = forward.take(sources, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
            forward[sources + length] = (
                forward.take(sources + length, axis=0) + incoming
            )
        return forward

    def _find_pieces(
        self, trie: PieceTrie, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield edge batches (source nodes, length, piece ids) left to right, each with at most one edge per word."""
        is_end = np.zeros(self._nodes, bool)
        is_end[self._ends] = True
        positions = self._starts
        while len(positions := positions[~is_end[positions]]):
            sources = positions
            trie_nodes = np.full(len(positions), _ROOT)
            length = 0
            while len(sources):
                trie_nodes = trie.step(trie_nodes, data.take(sources + length))
                length += 1
                piece_ids = trie.piece_at.take(trie_nodes)
                matched = np.flatnonzero(piece_ids >= 0)
                yield sources.take(matched), length, piece_ids.take(matched)
                active = np.flatnonzero(
                    (trie_nodes != _DEAD_END) & ~is_end.take(sources + length)
                )
                sources = sources.take(active)
                trie_nodes = trie_nodes.take(active)
            positions = positions + 1
