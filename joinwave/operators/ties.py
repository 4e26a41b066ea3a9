"""Represent a workflow as a graph of join edges between keys.

A full outer join keeps every matched pair of rows. Two keys are therefore connected through
joined rows if and only if a path of matched pairs connects them, so propagation only needs each
link's two endpoints and never has to materialize the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from joinwave.functions.columns import cols
from joinwave.functions.nodes import NodeCodec
from joinwave.operators.joins import filter_source_columns, equi_join
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Input, Module, View, Workflow
from joinwave.sources.scratch import (
    MaterializedTable,
    input_bytes,
    materialize,
    write_scratch,
)


@dataclass(frozen=True)
class JoinEndpoint:
    """One side of a join edge: a module and its join columns."""

    module: Module
    columns: tuple[str, ...]

    @property
    def names_one_key(self) -> bool:
        """Whether the join columns include the module's key, so each join value maps to a single key."""
        return self.module.key in self.columns

    @property
    def is_key(self) -> bool:
        """Whether the module's key is the only join column, so even a key-only row can match."""
        return self.columns == (self.module.key,)


@dataclass(frozen=True)
class JoinEdge:
    """An equi-join between two modules on their endpoints' columns."""

    near: JoinEndpoint
    far: JoinEndpoint

    @property
    def modules(self) -> tuple[Module, Module]:
        return self.near.module, self.far.module

    def reversed(self) -> JoinEdge:
        return JoinEdge(self.far, self.near)

    def is_among(self, edges: Sequence[JoinEdge]) -> bool:
        """Return whether ``edges`` contains this edge in either direction."""
        return self in edges or self.reversed() in edges


@dataclass(frozen=True, eq=False)
class StoredKeys:
    """Stored join results. Each row connects the keys it contains, even if they have since been deleted."""

    rows: DataFrame
    modules: Sequence[Module]

    @property
    def keys(self) -> list[str]:
        return [module.key for module in self.modules]

    def holds(self, module: Module) -> bool:
        return len(self.without(module).modules) < len(self.modules)

    def without(self, module: Module) -> StoredKeys:
        """Return a copy with the same rows that ignores the given module's key."""
        remaining_modules = [
            other
            for other in self.modules
            if (other.name, other.key) != (module.name, module.key)
        ]
        return StoredKeys(self.rows, remaining_modules)


@dataclass(frozen=True)
class KeyGraph:
    """The change propagation graph: join edges between current rows, plus stored rows.

    Stored rows may also be given as edge lists in ``pairs``, which connect each ``node`` to a ``head``.
    """

    ties: Sequence[JoinEdge]
    stored: Sequence[StoredKeys]
    pairs: Sequence[DataFrame] = ()

    @classmethod
    def of(cls, workflow: Workflow, views: Sequence[View] = ()) -> KeyGraph:
        """Build the graph from a workflow's links and the stored rows of ``views``.

        If a join condition spans several modules of one input, the largest becomes the endpoint
        and is widened with the other modules' join columns.
        """
        edges: list[JoinEdge] = []
        widened_dfs: dict[Module, list[DataFrame]] = {}
        for link in workflow.with_rows(workflow.key_projection).links:
            endpoints = []
            for side, columns in (link.left, link.left_columns), (
                link.right,
                link.right_columns,
            ):
                owner, *other_owners = _find_owning_modules(side, columns)
                if other_owners:
                    owner = max(
                        owner,
                        *other_owners,
                        key=lambda module: input_bytes(module.rows),
                    )
                    widened_dfs.setdefault(owner, []).append(
                        _join_condition_columns(owner, side, [*owner.columns, *columns])
                    )
                endpoints.append(JoinEndpoint(owner, tuple(columns)))
            if not JoinEdge(*endpoints).is_among(edges):
                edges.append(JoinEdge(*endpoints))
        rows_by_module = {
            owner: materialize(aligned_union(*dfs))
            for owner, dfs in widened_dfs.items()
        }
        return cls(edges, []).with_rows(
            rows_by_module,
            [StoredKeys(view.stored, view.link.modules) for view in views],
        )

    @property
    def modules(self) -> list[Module]:
        return get_edge_modules(self.ties)

    @property
    def names(self) -> NodeCodec:
        return NodeCodec(module.name for module in self.modules)

    def with_rows(
        self,
        rows_by_module: Mapping[Module, MaterializedTable],
        stored: Sequence[StoredKeys],
        pairs: Sequence[DataFrame] = (),
    ) -> KeyGraph:
        """Return a graph with the same edges, replacing the given modules' rows and the stored rows."""
        modules = {
            module: (
                module.with_rows(rows_by_module[module])
                if module in rows_by_module
                else module
            )
            for module in self.modules
        }
        edges = [
            JoinEdge(
                *[
                    JoinEndpoint(modules[endpoint.module], endpoint.columns)
                    for endpoint in (edge.near, edge.far)
                ]
            )
            for edge in self.ties
        ]
        return KeyGraph(edges, stored, pairs)


def with_reverse_edges(edges: Iterable[JoinEdge]) -> list[JoinEdge]:
    return [
        directed_edge for edge in edges for directed_edge in (edge, edge.reversed())
    ]


def get_edge_modules(edges: Iterable[JoinEdge]) -> list[Module]:
    return list(dict.fromkeys(module for edge in edges for module in edge.modules))


def has_condition_across_modules(workflow: Workflow) -> bool:
    """Return whether any link's join condition spans several modules of one input."""
    return any(
        len(_find_owning_modules(link.left, link.left_columns)) > 1
        or len(_find_owning_modules(link.right, link.right_columns)) > 1
        for link in workflow.links
    )


def _find_owning_modules(source: Input, columns: Sequence[str]) -> list[Module]:
    return [
        module for module in source.modules if filter_source_columns(module, columns)
    ]


def _join_condition_columns(
    owner: Module, source: Input, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of ``columns``, preserving all rows of ``owner``.

    Only modules on the join path between the columns are joined, and inputs without ``owner`` are deduplicated.
    """
    if isinstance(source, Module):
        df = source.rows
    else:
        left_columns = filter_source_columns(source.left, columns)
        right_columns = filter_source_columns(source.right, columns)
        if not left_columns or not right_columns:
            return _join_condition_columns(
                owner, source.left if left_columns else source.right, columns
            )
        left_df = _join_condition_columns(
            owner, source.left, left_columns + source.left_columns
        )
        right_df = _join_condition_columns(
            owner, source.right, right_columns + source.right_columns
        )
        how = (
            "left"
            if owner in source.left.modules
            else "right" if owner in source.right.modules else "inner"
        )
        df = equi_join(left_df, right_df, source.on, how)
    df = df.select(cols(columns))
    return df if owner in source.modules else write_scratch(df.distinct())
