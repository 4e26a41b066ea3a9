"""Vectorised BPE merging over a batch of words, using an inverted index from symbol pairs to positions."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from joinwave.llm.batches import counts_to_offsets

_DELETED = -1


class Merges(NamedTuple):
    """BPE merge table. ``rules`` holds (left, right, merged) ids by rank; ``pairs`` and ``ranks`` map pair to rank."""

    rules: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> Merges:
        rank_by_symbol = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_symbol.get(symbol, -1) >= rank
            for rank, rule in enumerate(rules)
            for symbol in rule[:2]
        ):
            raise ValueError("a merge must come after the merges that make its parts")
        table = np.array(rules, np.int64).reshape(-1, 3)
        pairs = _pack_pair(table[:, 0], table[:, 1])
        ranks = np.argsort(pairs)
        return cls(table, np.append(pairs[ranks], np.iinfo(np.int64).max), ranks)


class PairIndex:
    """Stores each word as a linked list of symbols and indexes pair positions by merge rank.

    Merges are applied in ascending rank order, each at all its positions at once. A merge only creates pairs
    of higher rank, which are added to the index; stale entries are dropped lazily when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, merges: Merges
    ) -> None:
        """Build the index. ``offsets`` gives the word boundaries in ``symbols``; words must be non-empty."""
        sentinel = len(symbols)
        self._merges, self._offsets = merges, offsets
        self._symbols = np.append(symbols, _DELETED).astype(np.int32)
        self._next = np.minimum(np.arange(1, sentinel + 2, dtype=np.int32), sentinel)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = sentinel
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, sentinel, 1 << 18):
            self._register(
                np.arange(start, min(start + (1 << 18), sentinel), dtype=np.int32)
            )

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting symbols and word offsets."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        is_live = self._symbols != _DELETED
        return self._symbols[is_live], counts_to_offsets(is_live)[self._offsets]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._places.pop(rank))
        positions = positions[
            (self._symbols.take(positions) == left)
            & (self._symbols.take(self._next.take(positions)) == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next.take(positions)
        successors = self._next.take(right_positions)
        self._symbols[positions], self._symbols[right_positions] = merged, _DELETED
        self._next[positions], self._previous[successors] = successors, positions
        self._register(np.concatenate([self._previous.take(positions), positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of the same symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _register(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        pairs = _pack_pair(
            self._symbols.take(positions),
            self._symbols.take(self._next.take(positions)),
        )
        order = pairs.argsort()
        pairs = pairs.take(order)
        positions = positions.take(order)
        bounds = np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]).nonzero()[0]
        distinct_pairs = pairs.take(bounds[:-1])
        lookup_indices = self._merges.pairs.searchsorted(distinct_pairs)
        matched = (self._merges.pairs.take(lookup_indices) == distinct_pairs).nonzero()[
            0
        ]
        ranks = self._merges.ranks.take(lookup_indices.take(matched))
        for rank, start, end in zip(
            ranks.tolist(),
            bounds.take(matched).tolist(),
            bounds.take(matched + 1).tolist(),
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._active, rank)
            self._places[rank].append(positions[start:end])


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two symbol ids into one int64 key, which is negative if either symbol is deleted."""
    return left.astype(np.int64) << 32 | right
