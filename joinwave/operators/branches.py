"""Prune the key graph so that the search for affected keys skips most rows.

A *branch* is a join edge from a parent key to the child rows that reference it, with only other branches
below it: spend references a contract, which references a project, which references a supplier. A key
on a branch with a single parent is affected if and only if that parent is, unless the key or one of its
descendants is an *exception*: a seed, a key with multiple parents, or a key whose parent differs between
the current and stored rows.

The exceptions and their ancestors form the *core*, typically a few percent of the rows. Only the core
is traversed. One semi-join per branch then adds the descendants of the affected keys. Stored rows are
scanned twice in total, reading only key columns: once to find the exceptions and once to fetch their edges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import col, numbered_names, alias_columns
from joinwave.functions.fingerprints import serialize_fields
from joinwave.operators.joins import anti_join, semi_join
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.operators.ties import (
    KeyGraph,
    StoredKeys,
    JoinEdge,
    with_reverse_edges,
    get_edge_modules,
)
from joinwave.plans.model import Module
from joinwave.sources.scratch import MaterializedTable, Writer, materialize

# Bit flags for the source of a key-parent pair. A non-exception key has exactly _CURRENT and _STORED set.
_CURRENT, _STORED, _SEED = 1, 2, 4

# Size of a row containing only a node's 8-byte digest. Hash collisions are harmless: the colliding
# nodes are simply added to the core together.
_DIGEST_ROW_BYTES = 24


class CoreGraph:
    """A pruned ``graph`` that excludes rows that cannot propagate a change between keys."""

    def __init__(self, full_graph: KeyGraph, seeds: KeySet) -> None:
        self._whole = full_graph
        self._names = full_graph.names
        self._branches = find_branches(full_graph)
        self._exceptions: MaterializedTable | None = None
        self.graph = self._cut(seeds) if self._branches else full_graph

    def fill_in(
        self, affected: KeySet, writer: Writer, skipped: Sequence[JoinEdge] = ()
    ) -> KeySet:
        """Extend the affected core keys with all their descendants, except on the ``skipped`` leaf branches."""
        for branch in reversed(self._branches):
            if branch not in skipped:
                child = branch.far.module
                keys = merge_distinct(
                    affected.of(child).rows,
                    self._below(affected, branch).select(col(child.key)),
                )
                affected = affected.replacing(
                    child, materialize(keys.filter(col(child.key).isNotNull()), writer)
                )
        return affected

    def _cut(self, seeds: KeySet) -> KeyGraph:
        stored_pairs, remaining_stored = self._take_stored_rows_apart()
        self._exceptions = materialize(self._find_exceptions(seeds, stored_pairs))
        # No stored edge has its head in the outermost module, so both can be materialized concurrently.
        outermost = self._branches[0].far.module
        exception_dfs = [
            _filter_by_digests(outermost.rows, self._node(outermost), self._exceptions)
        ]
        if stored_pairs:
            exception_dfs.append(
                _filter_by_digests(
                    aligned_union(*stored_pairs), F.col("node"), self._exceptions
                ).distinct()
            )
        outermost_rows, *stored_edges = run_concurrently(
            seeds.rows.sparkSession, materialize, exception_dfs
        )

        core_rows = {outermost: outermost_rows}
        pairs = [edges.rows for edges in stored_edges]
        core_digests = [
            self._exceptions,
            *[_hash_heads(edges.rows, edges.count) for edges in stored_edges],
        ]
        for module, branch in self._modules_to_cut():
            if module not in core_rows:
                core_rows[module] = materialize(
                    _filter_by_digests(
                        module.rows,
                        self._node(module),
                        MaterializedTable.union(core_digests),
                    )
                )
            if branch:
                parent_edges = self._pointers(core_rows[module].rows, branch)
                core_digests.append(_hash_heads(parent_edges, core_rows[module].count))
                if self._is_stored(branch):
                    # A non-exception key keeps its stored edge even if its parent no longer exists.
                    pairs.append(self._ordinary(parent_edges, F.col("node")))
        return self._whole.with_rows(core_rows, remaining_stored, pairs)

    def _modules_to_cut(self) -> list[tuple[Module, JoinEdge | None]]:
        """Return the modules to prune: each child with its branch, then each root that has only branch edges."""
        non_branch_modules = get_edge_modules(
            edge for edge in self._whole.ties if not edge.is_among(self._branches)
        )
        children = {branch.far.module: branch for branch in self._branches}
        roots = [
            module
            for module in self._whole.modules
            if module not in non_branch_modules and module not in children
        ]
        return [*children.items(), *[(root, None) for root in roots]]

    def _take_stored_rows_apart(self) -> tuple[list[DataFrame], list[StoredKeys]]:
        """Split stored rows into (``node``, ``head``) edges for pruned modules and stored keys for the rest.

        ``head`` is the node's parent, falling back to another key from the same row.
        """
        edge_dfs, remaining_stored = [], []
        for stored in self._whole.stored:
            pairs = []
            for module, branch in self._modules_to_cut():
                if stored.holds(module) and (stored := stored.without(module)).modules:
                    parents = (
                        [branch.near.module]
                        if branch and stored.holds(branch.near.module)
                        else []
                    )
                    head = F.coalesce(*map(self._node, [*parents, *stored.modules]))
                    pairs.append(
                        F.struct(self._node(module).alias("node"), head.alias("head"))
                    )
            if pairs:
                edge_dfs.append(stored.rows.select(F.inline(F.array(*pairs))).dropna())
            if len(stored.modules) > 1:
                remaining_stored.append(stored)
        return edge_dfs, remaining_stored

    def _find_exceptions(
        self, seeds: KeySet, stored_pairs: list[DataFrame]
    ) -> DataFrame:
        """Return the digests of the exception keys, using a single aggregation over 17 bytes per row.

        Parents are also compared by digest, so an exception is missed with probability 2^-64.
        """
        sources = [
            (
                seeds.rows.select(
                    self._names.encode().alias("node"), F.lit("").alias("head")
                ),
                _SEED,
            )
        ]
        sources += [(pairs, _STORED) for pairs in stored_pairs]
        for branch in self._branches:
            child = branch.far.module
            if self._is_stored(branch):
                sources.append((self._pointers(child.rows, branch), _CURRENT))
            else:
                # Compare all join columns, so that either all rows of a non-exception key match or none do.
                join_values = serialize_fields(
                    child.rows.schema[name] for name in branch.far.columns
                ).alias("head")
                sources.append(
                    (
                        child.rows.select(self._node(child).alias("node"), join_values),
                        _CURRENT | _STORED,
                    )
                )
        digest_exprs = "xxhash64(node) AS digest", "xxhash64(head) AS parent"
        tagged_df = aligned_union(
            *[
                pairs.selectExpr(*digest_exprs, f"{seen_in}Y AS seen_in")
                for pairs, seen_in in sources
            ]
        )
        has_stable_parent = F.expr(
            f"min(parent) = max(parent) AND bit_or(seen_in) = {_CURRENT | _STORED} AS ordinary"
        )
        return (
            tagged_df.groupBy("digest")
            .agg(has_stable_parent)
            .filter("NOT ordinary")
            .select("digest")
        )

    def _below(self, affected: KeySet, branch: JoinEdge) -> DataFrame:
        """Return the non-core child rows that reference an affected key. May also include some core rows."""
        parent, child = branch.modules
        if self._is_stored(branch):
            referencing_df = semi_join(
                child.rows, [get_foreign_key_column(branch)], affected.of(parent)
            )
            return self._ordinary(
                referencing_df.select(col(child.key)), self._node(child)
            )
        return semi_join(
            child.rows,
            branch.far.columns,
            matching_join_values(self._whole, branch, affected),
        )

    def _is_stored(self, branch: JoinEdge) -> bool:
        return any(
            all(map(stored.holds, branch.modules)) for stored in self._whole.stored
        )

    def _ordinary(self, df: DataFrame, node: Column) -> DataFrame:
        return anti_join(
            df.withColumn("_digest", F.xxhash64(node)), ["_digest"], self._exceptions
        ).drop("_digest")

    def _pointers(self, child_df: DataFrame, branch: JoinEdge) -> DataFrame:
        """Return the edges from each child row's ``node`` to the parent it references (``head``)."""
        parent, child = branch.modules
        typed_df = child_df.withColumn(
            "_parent", col(get_foreign_key_column(branch)).try_cast(parent.key_type)
        )
        head = self._names.node(parent.name, "_parent")
        return typed_df.select(
            self._node(child).alias("node"), head.alias("head")
        ).dropna()

    def _node(self, module: Module) -> Column:
        return self._names.node(module.name, module.key)


def matching_join_values(
    graph: KeyGraph, branch: JoinEdge, affected: KeySet
) -> MaterializedTable:
    """Return the distinct join key values on which a child row matches an affected parent row."""
    parent = branch.near.module
    # A key that exists only in stored rows can be affected, but matches no current row.
    if branch.near.is_key and not graph.stored:
        return affected.of(parent)
    join_columns = alias_columns(
        branch.near.columns, numbered_names("value", len(branch.near.columns))
    )
    return materialize(
        affected.restrict(parent.rows, parent).select(join_columns).distinct()
    )


def find_leaf_branches(graph: KeyGraph) -> list[JoinEdge]:
    """Return the branches whose child rows reference a single key and are not referenced by any module."""
    branches = find_branches(graph)
    parents = [branch.near.module for branch in branches]
    return [branch for branch in branches if branch.far.module not in parents]


def find_branches(graph: KeyGraph) -> list[JoinEdge]:
    """Return the branches in leaf-to-root order, each oriented from parent (``near``) to child (``far``)."""
    name_counts = Counter(module.name for module in graph.modules)
    branches: list[JoinEdge] = []
    while True:
        remaining = [edge for edge in graph.ties if not edge.is_among(branches)]
        degrees = Counter(module for edge in remaining for module in edge.modules)
        leaf_edges = [
            edge
            for edge in with_reverse_edges(remaining)
            if edge.near.names_one_key
            and degrees[edge.far.module] == 1
            and name_counts[edge.far.module.name] == 1
        ]
        if not leaf_edges:
            return branches
        branches.append(leaf_edges[0])


def get_foreign_key_column(branch: JoinEdge) -> str:
    """Return the child column that references the parent's key."""
    return branch.far.columns[branch.near.columns.index(branch.near.module.key)]


def _hash_heads(pairs: DataFrame, count: int) -> MaterializedTable:
    return MaterializedTable(
        pairs.selectExpr("xxhash64(head) AS digest"), count, count * _DIGEST_ROW_BYTES
    )


def _filter_by_digests(
    df: DataFrame, node: Column, digests: MaterializedTable
) -> DataFrame:
    return semi_join(
        df.withColumn("_digest", F.xxhash64(node)), ["_digest"], digests
    ).drop("_digest")
