"""Row ranking with a distributed sort that stays balanced under key skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from joinwave.sources.scratch import Writer, write_scratch

# A rank stores the partition id in its high bits and a per-partition key counter in this many low bits.
_LOCAL_BITS = 34


def rank_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], write: Writer = write_scratch
) -> DataFrame:
    """Return the rows with a duplicate non-null key, replacing ``key_cols`` with a ``rank`` column.

    Equal keys share a rank, and ranks increase in key order, with gaps. ``df`` is read twice, once to
    sample the range partition boundaries. The other columns break ties in the sort, so a hot key is spread
    across partitions. Each partition therefore reports its first and last key, and the ranks of these
    few boundary keys are reconciled on the driver.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    schema = StructType(
        [StructField(name, df.schema[name].dataType) for name in value_cols]
    )
    schema.add("rank", "long").add("tied", "boolean").add(
        "border", df.select(*key_cols).schema.toNullable()
    )
    sorted_df = df.repartitionByRange(
        *key_cols, F.hash(*value_cols)
    ).sortWithinPartitions(*key_cols)
    ranked = write(
        sorted_df.mapInArrow(
            lambda batches: _rank_partition(batches, list(key_cols)), schema
        )
    )

    boundaries = defaultdict(dict)
    for boundary_key, rank, tied in (
        ranked.filter("border IS NOT NULL").select("border", "rank", "tied").collect()
    ):
        boundaries[boundary_key][rank] = tied
    old = [rank for ranks in boundaries.values() for rank in ranks]
    new = [
        min(ranks) if tied or len(ranks) > 1 else None
        for ranks in boundaries.values()
        for tied in ranks.values()
    ]
    rank_map = df.sparkSession.createDataFrame(
        pa.table({"old": pa.array(old, "int64"), "new": pa.array(new, "int64")})
    )
    joined = ranked.join(F.broadcast(rank_map), F.expr("rank = old"), "left")
    return joined.filter("old IS NULL OR new IS NOT NULL").select(
        *value_cols, F.expr("coalesce(new, rank) AS rank")
    )


def _rank_partition(
    batches: Iterator[pa.RecordBatch], key_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, yielding rows with duplicate keys plus the first and last row with their keys."""
    rank = TaskContext.get().partitionId() << _LOCAL_BITS
    batch = next(batches, None)
    is_first = True
    ties_prev_batch = False
    while batch is not None:
        next_batch = next(batches, None)
        keys = batch.select(key_cols)
        ties_next_batch = next_batch is not None and next_batch.select(key_cols)[
            :1
        ].equals(keys[-1:])
        equal = np.all(
            [
                pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                for column in keys
            ],
            axis=0,
        )
        equals_prev = np.append(ties_prev_batch, equal)
        equals_next = np.append(equal, ties_next_batch)
        ranks = rank + np.cumsum(~equals_prev)

        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = is_first
        is_boundary[-1] |= next_batch is None
        tied = equals_prev | equals_next
        output_idx = np.flatnonzero(tied | is_boundary)
        boundary_keys = keys.to_struct_array().take(
            pa.array(output_idx, mask=~is_boundary[output_idx])
        )
        values = batch.drop_columns(key_cols).take(output_idx)
        names = [*values.schema.names, "rank", "tied", "border"]
        yield pa.record_batch(
            [*values, ranks[output_idx], tied[output_idx], boundary_keys], names
        )
        batch = next_batch
        is_first = False
        ties_prev_batch = ties_next_batch
        rank = ranks[-1]
