"""Detect near-duplicate embeddings by counting collisions in sorted random projections.

For two unit vectors at distance ``d``, the difference of their Gaussian projections is normally distributed
with standard deviation ``d``. Similar pairs therefore collide on most projections and unrelated pairs on few,
and the required collision count is derived from the target recall (Huang et al., "Query-Aware
Locality-Sensitive Hashing", 2015). Large label groups are first bisected along additional projections into
overlapping cells, so that most pairs are never compared and no task loads an entire group.
"""

from __future__ import annotations

import math
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.rows import join_results, node_to_id, make_node_key
from joinwave.llm.tiles import (
    FOREST_SCHEMA,
    Tile,
    compare_in_tiles,
    connected_components,
    assign_overlapping_cells,
    required_splits,
)
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch

_MAX_SPLITS = 40

# Window half-width and cell overlap, in standard deviations for a pair at the threshold. A split
# separates such a pair with probability below 1 in 15,000, regardless of the vector distribution.
_WINDOW_FACTOR = 1.75
_OVERLAP_FACTOR = 4.0

# Number of vector components gathered per batch during exact verification.
_VERIFY_BATCH_SIZE = 1 << 18


class CollisionTest(NamedTuple):
    """A pair is a candidate if it falls within ``window`` on at least ``needed`` of the ``projections``."""

    projections: int
    window: float
    needed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int
    ) -> CollisionTest:
        """Return the strictest test that achieves ``recall`` for pairs with cosine similarity ``threshold``."""
        collision_prob = 2 * NormalDist().cdf(_WINDOW_FACTOR) - 1
        binomial_pmf = [
            math.comb(projections, k)
            * collision_prob**k
            * (1 - collision_prob) ** (projections - k)
            for k in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), 1 - recall, side="right")
        )
        return cls(
            projections, _WINDOW_FACTOR * _cosine_to_distance(threshold), min_collisions
        )


def embedding_components(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999999,
    projections: int = 32,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows that share a ``label`` and have an ``embedding`` cosine similarity of at least ``threshold``.

    Adds ``n_links`` (number of directly linked rows), ``component_id`` (smallest ``vec_id`` in the connected
    component) and ``kept`` (whether that is the row's own id). Every link is verified in double precision.
    A pair at the threshold passes the collision test with probability ``recall``; closer pairs are more
    likely to pass.

    Rows with a null label are never linked, nor are vectors that are null, empty or zero or that contain a
    null or non-finite value. Vectors of different dimensions never link. Duplicate rows link to each other
    and get the same result. A null id is never kept, and is the component id only if there is no other id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    all_finite_sql = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = F.expr(
        f"label IS NOT NULL AND {all_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    hashes = F.xxhash64("label", "embedding").alias("first"), F.xxhash64(
        "embedding", "label"
    ).alias("second")
    content_hash = F.when(is_valid, F.struct(*hashes))

    with scratch_scope(embeddings_df.sparkSession) as output_scope:
        vectors_df = _deduplicate_vectors(
            embeddings_df.filter(is_valid), content_hash, seed
        )
        test = CollisionTest.calibrated(threshold, recall, projections)
        link_fn = partial(_link_tile, test=test, threshold=threshold, seed=seed)
        cells_df = _assign_cells(vectors_df, threshold, cell_rows)
        forest_df = write_scratch(
            compare_in_tiles(
                cells_df, link_fn, f"{FOREST_SCHEMA}, links long", 2 * cell_rows
            )
        )

        link_counts_df = forest_df.groupBy("node").agg(F.sum("links").alias("links"))
        joined_df = vectors_df.join(link_counts_df, "node", "left").join(
            connected_components(forest_df), "node", "left"
        )
        select_exprs = (
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(leader, node) AS leader",
        )
        linked_vectors = materialize(
            joined_df.selectExpr(*select_exprs).filter("n_links > 0"), output_scope
        )

    def build_result_columns(matched: Column) -> dict[str, Column]:
        component_id = F.coalesce(
            node_to_id(matched.leader), F.col("vec_id").cast("long")
        )
        is_representative = F.coalesce(component_id == F.col("vec_id"), F.lit(False))
        return {
            "n_links": F.coalesce(matched.n_links, F.lit(0)),
            "component_id": component_id,
            "kept": is_representative,
        }

    return join_results(
        embeddings_df, content_hash, linked_vectors, build_result_columns
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, window: float
) -> np.ndarray:
    """For each query and point, count the projections (rows) on which the point is in the query's window."""
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(queries))
    )
    rank_type = np.min_scalar_type(points.shape[1])
    ranks = np.empty(points.shape[1], rank_type)
    for centres, values in zip(queries, points):
        order = np.argsort(values)
        ranks[order] = np.arange(len(order))
        start = np.searchsorted(values[order], centres - window, "left").astype(
            rank_type
        )[:, None]
        end = np.searchsorted(values[order], centres + window, "right").astype(
            rank_type
        )[:, None]
        # Unsigned subtraction wraps ranks below the window to large values, which fail the comparison.
        counts += (ranks - start < end - start).view(np.uint8)
    return counts


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _deduplicate_vectors(
    embeddings_df: DataFrame, content_hash: Column, seed: int
) -> DataFrame:
    """Return one row per distinct label and vector, with its ``position`` along each split direction."""

    @F.arrow_udf("array<float>")
    def project_onto_splits(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        positions = np.empty((len(vectors), _MAX_SPLITS), np.float32)
        for dim in np.unique(dimensions):
            matrix, norms = _to_scaled_matrix(vectors.filter(dimensions == dim))
            positions[dimensions == dim] = _project(
                matrix, norms, _MAX_SPLITS, (seed, 0)
            ).T
        return pa.FixedSizeListArray.from_arrays(positions.ravel(), _MAX_SPLITS).cast(
            pa.list_(pa.float32())
        )

    deduplicated_df = embeddings_df.groupBy(content_hash.alias("content")).agg(
        F.min(make_node_key("vec_id", "label", "embedding")).alias("node"),
        F.count("*").alias("copies"),
        F.first(F.struct("label", F.size("embedding").alias("length"))).alias("space"),
        F.first("embedding").alias("vector"),
    )
    return write_scratch(
        deduplicated_df.withColumn("position", project_onto_splits("vector"))
    )


def _assign_cells(vectors_df: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Replicate each vector to every cell of its label that contains it or is within the overlap margin."""
    margin = _OVERLAP_FACTOR * _cosine_to_distance(threshold) / 2
    num_splits = required_splits(
        F.count("*"), cell_rows, 2 * NormalDist().cdf(margin) - 1, _MAX_SPLITS
    )
    centroid = F.expr(
        f"array({', '.join(f'avg(position[{split}])' for split in range(_MAX_SPLITS))})"
    )
    centroids_df = vectors_df.groupBy("space").agg(
        F.slice(centroid, 1, num_splits).alias("centre")
    )
    large_groups = materialize(centroids_df.filter("size(centre) > 0"))

    def compute_offsets(group: Column) -> dict[str, Column]:
        return {
            "offset": F.transform(
                group.centre, lambda mean, split: F.col("position")[split] - mean
            )
        }

    def build_bitmask(test: str) -> Column:
        return F.expr(
            f"coalesce(aggregate(reverse(offset), 0L, (bits, x) -> 2 * bits + int({test})), 0L)"
        )

    offsets_df = join_results(vectors_df, F.col("space"), large_groups, compute_offsets)
    bitmasks_df = offsets_df.withColumns(
        {"home": build_bitmask("x > 0"), "both": build_bitmask(f"abs(x) <= {margin}D")}
    )
    cells_df = assign_overlapping_cells(bitmasks_df, _MAX_SPLITS)
    # Two rows replicated to both sides of a split are paired twice. Count the pair on side 0 only.
    return cells_df.selectExpr(
        "struct(space, cell) AS group",
        "node",
        "copies",
        "vector",
        "cell & `both` AS guest",
    )


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a matrix and its row norms, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.linalg.norm(matrix, axis=1)


def _project(
    matrix: np.ndarray, norms: np.ndarray, num_projections: int, seed: tuple[int, int]
) -> np.ndarray:
    """Project the normalised vectors onto random Gaussian directions, returning one row per direction."""
    return (
        np.random.default_rng(seed).standard_normal((num_projections, matrix.shape[1]))
        @ matrix.T
        / norms
    )


def _link_tile(
    tile: Tile, test: CollisionTest, threshold: float, seed: int
) -> pa.Table:
    matrix, norms = _to_scaled_matrix(tile.rows["vector"])
    projected = _project(matrix, norms, test.projections, (seed, 1))
    collision_counts = count_collisions(
        projected[:, tile.first], projected[:, tile.second], test.window
    )
    left, right = tile.pairs(*np.nonzero(collision_counts >= test.needed))
    replica_bits = tile.rows["guest"].to_numpy()
    is_canonical_cell = (replica_bits[left] & replica_bits[right]) == 0
    left = left[is_canonical_cell]
    right = right[is_canonical_cell]

    dot_products = np.empty(len(left))
    chunk_size = max(1, _VERIFY_BATCH_SIZE // matrix.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = np.vecdot(
            matrix.take(left[chunk], axis=0), matrix.take(right[chunk], axis=0)
        )
    is_similar = dot_products / (norms[left] * norms[right]) >= threshold
    left, right = left[is_similar], right[is_similar]

    copy_counts = tile.rows["copies"].to_numpy()
    link_counts = np.bincount(left, copy_counts[right], len(copy_counts)) + np.bincount(
        right, copy_counts[left], len(copy_counts)
    )
    return tile.forest(left, right, links=link_counts.astype(np.int64))
