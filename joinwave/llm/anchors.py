"""Sample the suffixes of a text that represent all of its fixed-length windows.

A window's *anchor* is its minimizer (Roberts et al., 2004): the position, among its first few, whose
byte n-gram has the smallest hash. Identical windows have their anchors at the same offset and contain
the same subsequent anchors, so only suffixes that start at anchors need to be ranked.

A *phrase* is the text from an anchor to the first anchor at least a minimum distance after it. An anchor's
*core* is the run of consecutive phrases that starts at the anchor and lies inside all of its windows.
A window's *fringe* is the text before and after the core.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Number of bytes hashed at each position. Adjacent phrases overlap by the same amount.
GRAM_BYTES = 16

MIN_WINDOW_BYTES = 2 * GRAM_BYTES

# The minimum phrase length limits a core to 2**NUM_DOUBLINGS phrases, even in periodic text.
NUM_DOUBLINGS = 3

_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BLOCK_SIZE = 1 << 15


class Anchors(NamedTuple):
    """Anchor ``i`` is at offset ``at[i]`` and belongs to the windows starting from ``first[i]`` to ``last[i]``.

    Its core has ``phrases[i]`` phrases, and ``hops[k, i]`` is the anchor reached after ``k`` phrases.
    Anchors near the end of the text have no window, indicated by ``first > last``.
    """

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    phrases: np.ndarray
    hops: np.ndarray


def find_anchors(text: bytes, length: int) -> Anchors:
    """Find the anchors for windows of ``length`` bytes. The text must be at least that long."""
    num_candidates = (length - GRAM_BYTES) // 3
    span_bytes = num_candidates + GRAM_BYTES - 1
    anchor_blocks, prev_minimizer = [], -1
    for start in range(0, len(text) - span_bytes + 1, _BLOCK_SIZE):
        minimizers = start + _find_minimizers(
            text[start : start + _BLOCK_SIZE + span_bytes - 1], num_candidates
        )
        run_starts = np.flatnonzero(
            minimizers != np.concatenate([[prev_minimizer], minimizers[:-1]])
        )
        anchor_blocks.append((minimizers[run_starts], start + run_starts))
        prev_minimizer = minimizers[-1]
    positions, first_window = np.concatenate(anchor_blocks, axis=1)

    # Every window of an anchor contains the candidate span at this offset from it, and thus that span's anchor.
    last_span_offset = length - (num_candidates - 1) - span_bytes
    furthest_anchor = (
        first_window.searchsorted(positions + last_span_offset, side="right") - 1
    )
    min_phrase_bytes = (last_span_offset + num_candidates) // 2**NUM_DOUBLINGS + 1
    next_anchor = np.append(
        positions.searchsorted(positions + min_phrase_bytes), len(positions)
    )
    hops = np.array(
        list(
            accumulate(
                range(2**NUM_DOUBLINGS),
                lambda current, _: next_anchor[current],
                initial=np.arange(len(positions)),
            )
        )
    )
    last_window = np.minimum(
        np.append(first_window[1:] - 1, len(text)), len(text) - length
    )
    return Anchors(
        positions,
        first_window,
        last_window,
        (hops[1:] <= furthest_anchor).sum(axis=0),
        hops,
    )


def _find_minimizers(text: bytes, num_candidates: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each sliding span of ``num_candidates`` positions."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = words[:-8] * _MULTIPLIERS[0] + words[8:] * _MULTIPLIERS[1]
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).view(np.int64)
