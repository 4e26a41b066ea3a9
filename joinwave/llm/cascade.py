"""Exact membership tests over a known universe of keys, using a Bloom filter cascade.

The first level stores the members. The second stores the false positives of the first, the third the
members that pass the second, and so on until a level has no false positives (Larisch et al.,
"CRLite", 2017). The cascade takes a few bytes per member and grows logarithmically with the universe size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.errors import ConfigurationError
from joinwave.llm.batches import MIB
from joinwave.sources.scratch import MaterializedTable, materialize, scratch_scope

# Each probe halves the false positive rate, giving 1 in 64 for levels after the first.
_LATER_LEVEL_PROBES = 6


class BloomLevel(NamedTuple):
    """A Bloom filter of ``size`` bits, stored as 64-bit ``words``."""

    seed: int
    probes: int
    size: int
    words: np.ndarray | None = None

    def positions(self, keys: pa.Array) -> np.ndarray:
        """Compute the bit positions of each key using double hashing."""
        digests = b"".join(
            xxhash.xxh3_128_digest(key, self.seed)
            for key in keys.cast(pa.large_binary()).to_pylist()
        )
        start, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        # Use the high bits because the low bits have a short period when the step is even.
        return (
            (start[:, None] + step[:, None] * np.arange(self.probes, dtype=np.uint64))
            >> 16
        ) % self.size

    def passes(self, keys: pa.Array) -> np.ndarray:
        bit_positions = self.positions(keys)
        return ((self.words[bit_positions >> 6] >> (bit_positions & 63)) & 1).all(
            axis=1
        )


class BloomCascade(NamedTuple):
    levels: list[BloomLevel]

    @property
    def size(self) -> int:
        """The size in bytes."""
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask, exact for keys in the universe. Members pass an odd number of levels."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        active_indices = np.arange(len(is_member))
        for level in self.levels:
            active_indices = active_indices[
                level.passes(encoded.dictionary.take(active_indices))
            ]
            is_member[active_indices] ^= True
        return is_member[encoded.indices.to_numpy()]


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 256 * MIB
) -> BloomCascade:
    """Build a cascade that distinguishes the ``key`` values in ``members_df`` from the rest of ``universe_df``.

    Keys may be duplicated but must not be null. The universe is scanned twice, and only the keys that pass
    the first level are shuffled. Raises ``ConfigurationError`` rather than collect more than ``max_bytes``.
    """
    with scratch_scope(members_df.sparkSession):
        level_keys = materialize(members_df.select("key").distinct())
        (universe_size,) = universe_df.agg(F.approx_count_distinct("key")).first()
        # Size the first level to produce about as many false positives as there are members.
        probes = max(
            1, round(math.log2(max(1, universe_size) / max(1, level_keys.count)))
        )
        levels = [_build_level(level_keys, 0, probes, max_bytes)]
        false_positives = materialize(
            _filter_by_level(universe_df, levels[0])
            .distinct()
            .join(level_keys.rows, "key", "left_anti")
        )
        while false_positives.count:
            levels.append(
                _build_level(
                    false_positives,
                    len(levels),
                    _LATER_LEVEL_PROBES,
                    max_bytes - BloomCascade(levels).size,
                )
            )
            level_keys, false_positives = false_positives, materialize(
                _filter_by_level(level_keys.rows, levels[-1])
            )
    return BloomCascade(levels)


def _build_level(
    keys: MaterializedTable, seed: int, probes: int, max_bytes: int
) -> BloomLevel:
    level = BloomLevel(
        seed, probes, 64 * (int(keys.count * probes / math.log(2)) // 64 + 1)
    )
    if level.size > 8 * max_bytes:
        raise ConfigurationError(
            f"a cascade of {keys.count} keys needs more than max_bytes allows"
        )

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"bit": level.positions(batch["key"]).ravel().astype(np.int64)}
            )

    bits_by_word = keys.rows.mapInArrow(compute_bit_positions, "bit long").groupBy(
        F.expr("bit DIV 64 AS word")
    )
    nonzero_words = bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    words = np.zeros(level.size // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return level._replace(words=words.view(np.uint64))


def _filter_by_level(keys_df: DataFrame, level: BloomLevel) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            yield pa.record_batch(
                {"key": distinct_keys.filter(level.passes(distinct_keys))}
            )

    return keys_df.select("key").mapInArrow(filter_batches, "key string")
