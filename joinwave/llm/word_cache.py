"""Deduplicate the words in a batch so that each is tokenized only once.

Token IDs are packed into binary values as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from joinwave.llm.batches import (
    MIB,
    byte_view,
    split_at_offsets,
    dictionary_encode,
    iter_slices,
)
from joinwave.llm.words import is_whitespace, in_byte_range

ID_TYPE = np.dtype("<u4")


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included), true where ASCII whitespace follows a visible character.

    Splitting at these offsets preserves the token IDs, provided tokens contain only leading whitespace.
    Visible means printable non-space ASCII or U+00C0 to U+07FF; no boundary is marked after other characters.
    """
    is_visible = in_byte_range(data, 0x21, 0x7E)
    is_visible[1:] |= in_byte_range(data[:-1], 0xC3, 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
    return is_boundary


def encode_by_words(
    texts: pa.Array,
    encode_words: Callable[[pa.Array], pa.Array],
    slice_bytes: int = 18 * MIB,
) -> Iterator[pa.Array]:
    """Yield the packed token IDs of ``texts`` in chunks. ``encode_words`` maps distinct words to packed IDs."""
    for batch_slice in iter_slices(texts, slice_bytes):
        words, text_offsets = _distinct_words(texts[batch_slice])
        token_ids = encode_words(words.dictionary)
        for chunk in iter_slices(texts[batch_slice], MIB):
            bounds = text_offsets[chunk.start : chunk.stop + 1]
            data, offsets = byte_view(
                token_ids.take(words.indices[bounds[0] : bounds[-1]])
            )
            yield split_at_offsets(data, offsets[bounds - bounds[0]])


def _distinct_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = byte_view(texts)
    is_boundary = find_word_boundaries(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return dictionary_encode(
        split_at_offsets(data, bounds).view(pa.large_string())
    ), np.searchsorted(bounds, offsets)
