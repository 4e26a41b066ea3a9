"""Near-duplicate document detection using SimHash (Charikar, 2002) and a pivot distance table.

By the triangle inequality, if two fingerprints are within Hamming distance ``r``, their distances to
any pivot differ by at most ``r``. The search uses this bound twice. Across the cluster, each pivot in turn
partitions the fingerprints at its median distance, with an overlap of ``r`` so that every matching pair
shares a cell. Within a cell, pairs whose maximum difference over all pivots exceeds ``r`` are pruned and
the remaining candidates are verified by Hamming distance. The result is exact.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.batches import MIB, map_slices, segment_sums
from joinwave.llm.rows import (
    join_results,
    document_node_key,
    node_to_id,
    temp_column_name,
    text_bytes,
)
from joinwave.llm.tiles import (
    FOREST_SCHEMA,
    Tile,
    compare_in_tiles,
    connected_components,
    assign_overlapping_cells,
    required_splits,
)
from joinwave.llm.words import split_shingles
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch

_BITS = 64
_SEED = 42

# The rows of a Hadamard matrix, XORed with an arbitrary constant. Distances to them are uncorrelated,
# and by Parseval's identity a pair that passes every pivot filter at radius r differs in at most r * r bits.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(_BITS))
        ^ 0x9E3779B97F4A7C15
        for row in range(_BITS)
    ],
    np.uint64,
)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.
    The fingerprint is zero if the text is null or has no words.
    """

    @F.arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_compute_fingerprints, shingle_words=shingle_words), texts, MIB // 4
        )

    return compute_simhash(text_bytes(text))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Texts without words have fingerprint zero and are
    matched like any other. Duplicate rows are preserved, and rows that share only an id are treated
    separately. ``component_id`` is null only if every id in the component is null. ``cell_rows``
    controls task size and does not affect the result.
    """
    members = _members(docs, shingle_words, max_distance, cell_rows)
    columns = (
        node_to_id(F.col("node")).alias("doc_id"),
        "fingerprint",
        node_to_id(F.col("leader")).alias("component_id"),
    )
    return members.select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 4096,
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per component (see ``simhash_components``).

    The row with the smallest id is kept. Ties are broken by the smallest text hash, then by the
    smallest JSON representation of the row.
    """
    with scratch_scope(docs.sparkSession) as write_result:
        members = _members(docs, shingle_words, max_distance, cell_rows)
        node_counts = members.groupBy("node", F.expr("node = leader AS leads")).count()
        duplicates = materialize(
            node_counts.filter("NOT leads OR count > 1").drop("count"), write_result
        )

    # The flag is null for rows to keep as is, false for rows to drop, and true for leaders that occur more than once.
    flag_col = temp_column_name()
    flagged = join_results(
        docs, document_node_key(), duplicates, lambda result: {flag_col: result.leads}
    )
    unique = flagged.filter(F.isnull(flag_col)).drop(flag_col)
    if duplicates.rows.filter("leads").isEmpty():
        return unique
    tied = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .select(document_node_key().alias("node"), F.struct("*").alias("row"))
    )
    return unique.union(
        tied.groupBy("node")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Build a spanning forest (``node``, ``root``) of near-duplicates. Each ``fingerprint`` must be unique."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    # Distances up to `upper` are on one side of a split, and those above `upper - max_distance` on the other.
    upper = (_BITS + max_distance - 1) // 2
    overlap = (
        sum(math.comb(_BITS, upper - step) for step in range(max_distance)) / 2**_BITS
    )
    (num_splits,) = (
        distinct_df.groupBy()
        .count()
        .select(required_splits(F.col("count"), cell_rows, overlap, _BITS - 2))
        .first()
    )

    def build_mask(predicate: str) -> Column:
        pivots = enumerate(PIVOTS.view(np.int64)[:num_splits])
        bit_exprs = [
            f"if(bit_count(fingerprint ^ {pivot}L) {predicate}, {1 << bit}L, 0L)"
            for bit, pivot in pivots
        ]
        return F.expr(" | ".join(["0L", *bit_exprs]))

    masks = {
        "home": build_mask(f"> {upper}"),
        "both": build_mask(f"BETWEEN {upper - max_distance + 1} AND {upper}"),
    }
    cells = assign_overlapping_cells(
        distinct_df.withColumns(masks), num_splits
    ).selectExpr("cell AS group", "node", "fingerprint")
    return compare_in_tiles(
        cells,
        partial(_link_tile, max_distance=max_distance),
        FOREST_SCHEMA,
        2 * cell_rows,
    )


def find_pivot_candidates(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints whose distances to every pivot differ by at most ``max_distance``.

    For each pivot and possible distance, a bitset marks the rows of ``right`` within range of that distance.
    The candidates for a row of ``left`` are the intersection of the bitsets for its pivot distances.
    """
    distances = np.arange(_BITS + 1, dtype=np.int8)[:, None]
    candidates = np.full((len(left), (len(right) + 7) // 8), 0xFF, np.uint8)
    for left_dists, right_dists in zip(_pivot_distances(left), _pivot_distances(right)):
        candidates &= np.packbits(
            np.abs(right_dists - distances) <= max_distance, axis=1
        ).take(left_dists, axis=0)
    row_idx, byte_idx = np.nonzero(candidates)
    hit_idx, bit_idx = np.nonzero(
        np.unpackbits(candidates[row_idx, byte_idx][:, None], axis=1)
    )
    return row_idx[hit_idx], 8 * byte_idx[hit_idx] + bit_idx


def _pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints).view(np.int8)


def _link_tile(tile: Tile, max_distance: int) -> pa.Table:
    fingerprints = tile.rows["fingerprint"].to_numpy().view(np.uint64)
    left, right = tile.pairs(
        *find_pivot_candidates(
            fingerprints[tile.first], fingerprints[tile.second], max_distance
        )
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return tile.forest(left[is_match], right[is_match])


def _members(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``node``, ``fingerprint`` and ``leader``. Fingerprints are deduplicated before the search."""
    with scratch_scope(docs.sparkSession) as write_result:
        fingerprints = write_result(
            docs.select(
                document_node_key().alias("node"),
                simhash("text", shingle_words).alias("fingerprint"),
            )
        )
        distinct_df = write_scratch(
            fingerprints.groupBy("fingerprint").agg(
                F.expr("min(node) node"), F.expr("count(*) copies")
            )
        )
        forest = link_fingerprints(distinct_df, max_distance, cell_rows)
        duplicates = distinct_df.join(
            connected_components(forest), "node", "left"
        ).filter("copies > 1 OR leader IS NOT NULL")
        leaders = materialize(
            duplicates.selectExpr("fingerprint", "coalesce(leader, node) AS leader"),
            write_result,
        )
    return join_results(
        fingerprints,
        F.col("fingerprint"),
        leaders,
        lambda result: {"leader": F.coalesce(result.leader, "node")},
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, starts, ends, doc_offsets = split_shingles(texts, shingle_words)
    content = data.tobytes()
    shingles = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    # Count eight bit positions at once, one per byte lane. Chunks hold at most 255 hashes to avoid overflow.
    chunk_offsets = np.union1d(doc_offsets, np.arange(0, len(hashes), 255))
    lanes = [
        segment_sums((hashes >> bit) & 0x0101010101010101, chunk_offsets).view(np.uint8)
        for bit in range(8)
    ]
    counts = segment_sums(
        np.stack(lanes, axis=1).reshape(-1, _BITS),
        np.searchsorted(chunk_offsets, doc_offsets),
        np.int64,
    )
    majority = 2 * counts > np.diff(doc_offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
