"""Tiled pairwise comparison of the rows in each group, with bounded task size and without emitting the pairs."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.rows import NODE_TYPE, join_results
from joinwave.operators.graph import find_component_leaders
from joinwave.sources.scratch import materialize

FOREST_SCHEMA = f"node {NODE_TYPE}, root {NODE_TYPE}"


class Tile(NamedTuple):
    """A batch from one group. Each row in ``rows[first]`` is compared with every later row in ``rows[second]``."""

    rows: pa.RecordBatch
    first: slice
    second: slice

    def pairs(
        self, first_idx: np.ndarray, second_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert slice-relative index pairs to indices into ``rows``, dropping self-pairs and mirrored pairs."""
        second_idx = second_idx + self.second.start
        is_ordered = first_idx < second_idx
        return first_idx[is_ordered], second_idx[is_ordered]

    def forest(
        self, left: np.ndarray, right: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        """Return each ``node`` that has an edge, with the ``root`` of its connected component.

        This reduces any number of edges to at most one row per node.
        """
        has_edge = np.zeros(len(self.rows), bool)
        has_edge[left] = has_edge[right] = True
        nodes = self.rows["node"]
        return pa.table(
            {
                "node": nodes,
                "root": nodes.take(_find_roots(len(nodes), left, right)),
                **extra_cols,
            }
        ).filter(has_edge)


def required_splits(
    row_count: Column, cell_rows: int, overlap: float, max_splits: int
) -> Column:
    """Compute the number of binary splits needed to reduce ``row_count`` to ``cell_rows``, up to ``max_splits``.

    ``overlap`` is the fraction of rows replicated to both sides of each split. Returns zero if the
    overlap is so large that splitting would not reduce the number of pairs.
    """
    if (1 + overlap) ** 2 >= 2:
        return F.lit(0)
    num_splits = F.ceil(F.log(row_count / cell_rows) / math.log(2 / (1 + overlap)))
    return F.least(F.greatest(num_splits, F.lit(0)), F.lit(max_splits)).cast("int")


def assign_overlapping_cells(df: DataFrame, num_splits: int) -> DataFrame:
    """Replicate each row to every ``cell`` it belongs to after ``num_splits`` binary splits.

    Bit ``i`` of a cell id is its side of split ``i``. A row is assigned to the side given by that bit
    of its ``home`` column, or to both sides if that bit of its ``both`` column is set.
    """
    bit_exprs = [
        f"shiftleft(shiftright(choice, bit_count(`both` & {(1 << bit) - 1}L)) & shiftright(`both`, {bit}) & 1, {bit})"
        for bit in range(num_splits)
    ]
    replicated = df.withColumn(
        "choice", F.expr("explode(sequence(0L, shiftleft(1L, bit_count(`both`)) - 1))")
    )
    return replicated.withColumn(
        "cell", F.expr(" | ".join(["(home & ~`both`)", *bit_exprs]))
    ).drop("home", "choice")


def compare_in_tiles(
    df: DataFrame,
    compare_fn: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int,
    row_size: Column | None = None,
    is_settled: Column | None = None,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles such that each pair of rows in a ``group`` is compared in exactly one tile.

    A group larger than ``block_size`` (by row count, or by the sum of ``row_size``) is hash-partitioned
    into blocks by ``node``, and each pair of blocks forms a tile. Pairs where ``is_settled`` is true for
    both rows may be skipped; each group must have at least one row where it is false.
    """
    row_size = F.lit(1) if row_size is None else row_size
    is_settled = F.lit(False) if is_settled is None else is_settled

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, row_size).otherwise(0)) / block_size)

    def assign_blocks(counts: Column) -> dict[str, Column]:
        node_hash = F.xxhash64("node")
        block = F.when(
            is_settled, counts.open + F.pmod(node_hash, counts.settled)
        ).otherwise(F.pmod(node_hash, counts.open))
        num_partners = F.when(is_settled, counts.open).otherwise(
            counts.open + counts.settled
        )
        return {
            "block": F.coalesce(block, F.lit(0)),
            "partner": F.coalesce(num_partners - 1, F.lit(0)),
        }

    def process_tile(table: pa.Table) -> pa.Table:
        sorted_batch = table.sort_by("second").combine_chunks().to_batches()[0]
        if table["low"][0] == table["high"][0]:
            return compare_fn(
                Tile(sorted_batch, slice(0, len(table)), slice(0, len(table)))
            )
        split_idx = sorted_batch["second"].false_count
        return compare_fn(
            Tile(sorted_batch, slice(0, split_idx), slice(split_idx, len(table)))
        )

    aggs = (
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("settled"),
        F.sum(row_size).alias("size"),
    )
    large_groups = materialize(
        df.groupBy("group").agg(*aggs).filter(F.col("size") > block_size)
    )
    replicated = join_results(
        df, F.col("group"), large_groups, assign_blocks
    ).withColumn("partner", F.expr("explode(sequence(0L, partner))"))
    tile_exprs = {
        "low": "least(block, partner)",
        "high": "greatest(block, partner)",
        "second": "block > partner",
    }
    tiles = replicated.withColumns(
        {name: F.expr(expr) for name, expr in tile_exprs.items()}
    ).drop("block", "partner")
    return tiles.groupBy("group", "low", "high").applyInArrow(process_tile, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``root``. Leaders have no row of their own in the result.
    """
    oriented_edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    return find_component_leaders(oriented_edges)


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using tree hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
