"""Helpers for processing Arrow batches inside tasks using size-bounded, zero-copy slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

MIB = 1024 * 1024


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array without nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into one binary value per pair of consecutive element offsets."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode the values and release the large hash table allocation Arrow would otherwise retain."""
    encoded = values.dictionary_encode()
    pa.default_memory_pool().release_unused()
    return encoded


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def iter_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of similar size, each at most ``limit`` bytes excluding its last value."""
    if len(values):
        _, offsets = byte_view(values)
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
        )
        boundaries = np.unique(
            [*np.searchsorted(offsets, target_offsets), len(values)]
        ).tolist()
        yield from map(slice, boundaries, boundaries[1:])


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, limit: int
) -> pa.Array:
    """Apply ``func`` to ``values`` one slice at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(values[chunk]) for chunk in iter_slices(values, limit)]
    )


def derive_columns(
    df: DataFrame,
    source: Column,
    derive_fn: Callable[[pa.Array], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``derive_fn`` computes from ``source``, yielded in any number of batches.

    Unlike a scalar UDF, this never buffers the results of an entire input batch, which matters when they
    are several times its size. ``source`` must be named with ``alias``, and that column is dropped.
    """
    derived_schema = StructType.fromDDL(schema)
    (source_name,) = df.select(source).columns
    df = df.withColumn(source_name, source).drop(
        *set(derived_schema.names) - {source_name}
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([source_name])
            row_offset = 0
            for derived in derive_fn(batch[source_name]):
                input_slice = passthrough.slice(row_offset, len(derived))
                yield pa.record_batch(
                    input_slice.columns + derived.columns,
                    input_slice.schema.names + derived_schema.names,
                )
                row_offset += len(derived)

    return df.mapInArrow(
        append_columns,
        StructType(df.drop(source_name).schema.fields + derived_schema.fields),
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
