"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the lowest byte of every value, level 1 the next byte of the values that have one, and so on.
Each level except the last has a continuation bitmap and a rank directory that counts the set bits before
each 512-bit block. The rank of a value's bit is its index in the next level, so any value can be looked up
with three small reads per level, without decoding its neighbours.

Layout (little-endian): the lengths of the four levels as 64-bit integers, then each non-empty level's
bytes, followed by its bitmap and directory of 64-bit counts if the next level is also non-empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEVELS = 4
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_COUNT = np.dtype("<u8")

# Takes (size, offset) and returns ``size`` bytes starting at ``offset``.
ReadFn = Callable[[int, int], bytes]


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Encode unsigned 32-bit integers and return the sections to be written in order."""
    lengths, sections = np.zeros(_LEVELS, _COUNT), []
    for level in range(_LEVELS):
        lengths[level] = len(values)
        sections.append(values.astype(np.uint8))
        has_next_byte = values > 0xFF
        if not has_next_byte.any():
            break
        bitmap = np.packbits(has_next_byte, bitorder="little")
        bitmap = np.pad(
            bitmap, (0, _count_blocks(len(values)) * _BLOCK_BYTES - len(bitmap))
        )
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections += [
            bitmap,
            (np.cumsum(block_popcounts) - block_popcounts).astype(_COUNT),
        ]
        values = values[has_next_byte]
        values >>= 8
    return [lengths, *sections]


class _Level(NamedTuple):
    """Byte offsets of a level's sections. The last level has no bitmap or directory."""

    chunks: int
    bitmap: int | None = None
    directory: int | None = None


class Reader:
    """Random-access reader for an encoded sequence that starts at ``offset``."""

    def __init__(self, read_fn: ReadFn, offset: int = 0) -> None:
        self._read = read_fn
        lengths = np.frombuffer(
            read_fn(_LEVELS * _COUNT.itemsize, offset), _COUNT
        ).tolist()
        self._length = lengths[0]
        self._levels = []
        offset += _LEVELS * _COUNT.itemsize
        for length, next_length in zip(lengths, lengths[1:]):
            if next_length:
                self._levels.append(
                    _Level(
                        offset,
                        offset + length,
                        offset + length + _count_blocks(length) * _BLOCK_BYTES,
                    )
                )
                offset += length + _count_blocks(length) * (
                    _BLOCK_BYTES + _COUNT.itemsize
                )
        self._levels.append(_Level(offset))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"{start} to {stop} is not within {self._length} numbers")
        return self._decode(0, start, stop - start)

    def _decode(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = np.frombuffer(
            self._read(count, level.chunks + start), np.uint8
        ).astype("<u4")
        if level.bitmap is None or not count:
            return values
        block, bit_offset = divmod(start, _BLOCK_BITS)
        bitmap = self._read(
            (bit_offset + count + 7) // 8, level.bitmap + block * _BLOCK_BYTES
        )
        bits = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=bit_offset + count, bitorder="little"
        ).view(bool)
        continuation_indices = np.flatnonzero(bits[bit_offset:])
        if len(continuation_indices):
            block_rank = int.from_bytes(
                self._read(_COUNT.itemsize, level.directory + block * _COUNT.itemsize),
                "little",
            )
            rank = block_rank + int(np.count_nonzero(bits[:bit_offset]))
            values[continuation_indices] |= (
                self._decode(depth + 1, rank, len(continuation_indices)) << 8
            )
        return values


def _count_blocks(length: int) -> int:
    return -(-length // _BLOCK_BITS)
