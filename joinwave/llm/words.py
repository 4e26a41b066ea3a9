"""Vectorized word splitting and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from joinwave.llm.batches import byte_view, counts_to_offsets, concat_ranges

SPACE = ord(" ")


class Words(NamedTuple):
    """Words stored in a contiguous buffer, each prefixed with a single space.

    Word ``i``, including its leading space, is ``data[starts[i]:starts[i + 1]]``. Text ``t`` spans
    word indices ``firsts[t]:firsts[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray


class Shingles(NamedTuple):
    """Shingle ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans shingle indices ``firsts[t]:firsts[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of bytes in ``[low, high]``. Values below ``low`` wrap around, so one comparison suffices."""
    return data - np.uint8(low) <= high - low


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | in_byte_range(data, 0x09, 0x0D)


def split_words(texts: pa.Array) -> Words:
    space = pa.scalar(b" ", texts.type)
    separator = pa.scalar(b"", texts.type)
    data, offsets = byte_view(pc.binary_join_element_wise(space, texts, separator))
    is_word_byte = ~is_whitespace(data)
    precedes_word = np.append(is_word_byte[1:] > is_word_byte[:-1], False)
    keep_mask = is_word_byte | precedes_word
    data = data[keep_mask]
    starts = np.flatnonzero(precedes_word[keep_mask])
    data[starts] = SPACE
    return Words(
        data,
        np.append(starts, len(data)),
        np.searchsorted(np.flatnonzero(precedes_word), offsets),
    )


def split_shingles(texts: pa.Array, length: int) -> Shingles:
    """Return all shingles of ``length`` consecutive words, space-separated and with ASCII letters lowercased.

    A text with fewer words produces one shingle containing all of them; a text with no words produces none.
    """
    data, starts, text_offsets = split_words(texts)
    data += in_byte_range(data, ord("A"), ord("Z")).view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    start_indices = concat_ranges(text_offsets[:-1], shingle_counts)
    stop_indices = start_indices + np.repeat(
        np.minimum(word_counts, length), shingle_counts
    )
    return Shingles(
        data,
        starts[start_indices] + 1,
        starts[stop_indices],
        counts_to_offsets(shingle_counts),
    )
