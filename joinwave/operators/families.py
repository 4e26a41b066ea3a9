"""Contraction of a key graph before traversal.

A single pass over the join edges assigns each row a root key (``head``): the root of a matching
parent row, or else its own key. Rows with the same root form a *family*. A change affects an entire
family, and propagates to another only through a *bridge*, a key with rows in both.

Rows are therefore shuffled a fixed number of times regardless of propagation depth, and only the
much smaller set of bridges is traversed iteratively. Every join here is many-to-one, so the cost
of a many-to-many link is the sum of its input sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import cols, all_not_null, numbered_names
from joinwave.operators.joins import (
    equi_join,
    lookup_join,
    aggregate_by_join_key,
    semi_join,
)
from joinwave.operators.merge import aligned_union
from joinwave.operators.skew import may_be_hot
from joinwave.operators.ties import (
    KeyGraph,
    StoredKeys,
    JoinEdge,
    with_reverse_edges,
    get_edge_modules,
)
from joinwave.plans.model import Module
from joinwave.sources.scratch import (
    MaterializedTable,
    input_bytes,
    materialize,
    write_scratch,
)


class Families:
    """The nodes of a key graph grouped by root. ``members`` maps each ``node`` to each of its roots (``head``)."""

    def __init__(self, graph: KeyGraph) -> None:
        self._names = graph.names
        row_counts = [module.count for module in graph.modules]
        self._has_whole_modules = None in row_counts
        self._salt = may_be_hot(graph.modules[0].rows.sparkSession, *row_counts)
        edges = _orient_top_down(graph.ties)
        module_order = [module.name for module in get_edge_modules(edges)]
        stored_members = [
            self._stored_members(stored_keys, module_order)
            for stored_keys in graph.stored
        ]
        stored_members += [
            pairs.selectExpr("explode(array(node, head)) AS node", "head")
            for pairs in graph.pairs
        ]
        self.measured_members = materialize(
            aligned_union(*self._current_members(edges), *stored_members)
        )
        self.members = self.measured_members.rows

    def bridges(self, *extra_members: MaterializedTable) -> MaterializedTable:
        """Return edges (``high``, ``low``) that connect each key's other roots to its minimum root."""
        members = MaterializedTable.union([self.measured_members, *extra_members])
        if self._has_whole_modules:
            # Unlike in a core graph, few keys have multiple roots, so prefilter to those keys by hash.
            hashed = members.rows.withColumn("digest", F.xxhash64("node"))
            bridge_hashes = _find_multivalued_digests(
                hashed.selectExpr("digest", "xxhash64(head) AS value")
            )
            members = materialize(
                semi_join(hashed, ["digest"], bridge_hashes).drop("digest").distinct()
            )

        def find_min_roots(df: DataFrame) -> DataFrame:
            root_ranges = df.groupBy("node").agg(
                F.expr("min(head) AS low"), F.expr("max(head) AS highest")
            )
            return root_ranges.filter("low != highest").selectExpr(
                "node AS bridge", "low"
            )

        min_roots = members.transform(find_min_roots)
        edges = lookup_join(
            members,
            min_roots if min_roots.is_small else min_roots.rows,
            [("node", "bridge")],
            "inner",
        )
        return materialize(
            edges.filter("head != low").selectExpr("head AS high", "low").distinct()
        )

    def _current_members(self, edges: Sequence[JoinEdge]) -> list[DataFrame]:
        """Return ``node`` and ``head`` for each module row, and for roots whose families an edge merges."""
        rooted_rows: dict[Module, DataFrame] = {}
        merged_roots = []
        for index, edge in enumerate(edges):
            near, far = edge.modules
            if near not in rooted_rows:
                rooted_rows[near] = near.rows.withColumn("_head", self._node(near))
            if far in rooted_rows:
                merged_roots.append(self._united_heads(rooted_rows, edge))
            else:
                joined = self._with_partner_head(far.rows, rooted_rows[near], edge)
                rows = joined.withColumn(
                    "_head", F.coalesce("_partner", self._node(far))
                ).drop("_partner")
                is_reused = not edge.near.names_one_key or far in get_edge_modules(
                    edges[index + 1 :]
                )
                # Tables too small to need salting are cheaper to recompute than to materialize.
                rooted_rows[far] = (
                    write_scratch(rows) if is_reused and self._salt else rows
                )
            if not edge.near.names_one_key:
                merged_roots.append(self._united_heads(rooted_rows, edge.reversed()))
        members = [
            rows.select(self._node(module).alias("node"), F.expr("_head AS head"))
            for module, rows in rooted_rows.items()
        ]
        return members + merged_roots

    def _with_partner_head(
        self, far_rows: DataFrame, near_rows: DataFrame, edge: JoinEdge
    ) -> DataFrame:
        """Add ``_partner`` to ``far_rows``: the minimum root among the matching ``near_rows``."""
        key_aliases = numbered_names("_value", len(edge.far.columns))
        min_roots = aggregate_by_join_key(
            near_rows, edge.near.columns, key_aliases, F.expr("min(_head) AS _partner")
        )
        on = list(zip(edge.far.columns, key_aliases))
        return equi_join(
            far_rows, min_roots, on, "left", salt_left=self._salt, salt_right=False
        ).drop(*key_aliases)

    def _united_heads(
        self, rooted_rows: dict[Module, DataFrame], edge: JoinEdge
    ) -> DataFrame:
        """Add each root on the edge's far side to a near-side family that its rows match."""
        near, far = edge.modules
        far_roots = (
            rooted_rows[far]
            .filter(all_not_null(edge.far.columns))
            .select(cols([*edge.far.columns, "_head"]))
            .distinct()
        )
        joined = self._with_partner_head(
            write_scratch(far_roots), rooted_rows[near], edge
        )
        return joined.filter("_head != _partner").selectExpr(
            "_head AS node", "_partner AS head"
        )

    def _stored_members(
        self, stored: StoredKeys, module_order: Sequence[str]
    ) -> DataFrame:
        """Group each stored row's keys into a family rooted at its first non-null key in ``module_order``."""
        nodes = [
            self._node(module)
            for module in sorted(
                stored.modules, key=lambda module: module_order.index(module.name)
            )
        ]
        members = stored.rows.select(
            F.explode(F.array(*nodes)).alias("node"), F.coalesce(*nodes).alias("head")
        )
        return members.filter("node IS NOT NULL")

    def _node(self, module: Module) -> Column:
        return self._names.node(module.name, module.key)


def _find_multivalued_digests(pairs: DataFrame) -> DataFrame:
    """Return each ``digest`` that has more than one distinct ``value``. Both columns are 64-bit hashes.

    This shuffles 16 bytes per row and needs no sort. A key is missed only if all of its value
    hashes collide, with probability 2^-64 per multivalued key.
    """
    flagged = pairs.groupBy("digest").agg(F.expr("min(value) != max(value) AS several"))
    return flagged.filter("several").select("digest")


def _orient_top_down(edges: Sequence[JoinEdge]) -> list[JoinEdge]:
    """Order and orient the edges so that they point away from the root of each hierarchy.

    The order does not affect correctness. Bridges are minimized when most edges point from a key
    to the rows that reference it, starting from a small module.
    """
    ordered: list[JoinEdge] = []
    while remaining := [edge for edge in edges if not edge.is_among(ordered)]:
        candidate_roots = sorted(
            get_edge_modules(remaining), key=lambda module: input_bytes(module.rows)
        )
        traversals = [
            _traverse_breadth_first(root, remaining) for root in candidate_roots
        ]
        ordered += max(
            traversals,
            key=lambda traversal: sum(edge.near.names_one_key for edge in traversal),
        )
    return ordered


def _traverse_breadth_first(root: Module, edges: Sequence[JoinEdge]) -> list[JoinEdge]:
    """Return the edges reachable from ``root`` in BFS order, with the endpoint visited first as ``near``."""
    visited, traversal = [root], []
    for module in visited:
        for edge in with_reverse_edges(edges):
            if edge.near.module is module and not edge.is_among(traversal):
                traversal.append(edge)
                if edge.far.module not in visited:
                    visited.append(edge.far.module)
    return traversal
