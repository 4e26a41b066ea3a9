"""The adjacency table for round-based propagation. Keys are neighbours if they share a joined row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import col, cols, all_not_null, numbered_names
from joinwave.functions.nodes import NodeCodec
from joinwave.operators.branches import find_branches
from joinwave.operators.deltas import LinkDeltas, JoinStep, stored_key_columns
from joinwave.operators.graph import RELAY_PREFIX
from joinwave.operators.impact import find_connected_keys
from joinwave.operators.joins import ColumnPairs, equi_join, evaluate
from joinwave.operators.keysets import KeySet, with_key_only_rows
from joinwave.operators.merge import aligned_union
from joinwave.operators.skew import may_be_hot
from joinwave.operators.ties import KeyGraph, StoredKeys
from joinwave.plans.model import Link, Module, Workflow
from joinwave.sources.scratch import MaterializedTable, materialize, as_dataframe

_NODE_COLUMN = "node"


@dataclass(frozen=True)
class KeyProjections:
    """The key and join columns of a workflow's modules and stored inputs, deduplicated and materialized once.

    For hierarchical workflows, rows that are unreachable from the seeds are pruned.
    """

    workflow: Workflow
    stored: Mapping[str, MaterializedTable]

    @classmethod
    def of(
        cls, workflow: Workflow, seeds: KeySet, stored: Mapping[str, DataFrame]
    ) -> KeyProjections:
        stored = stored_key_columns(workflow, stored)
        reachable_keys = _find_reachable_keys(workflow, seeds, stored)
        stored_links = [link for link in workflow.links if link.name in stored]

        def materialize_projection(source: Module | Link) -> MaterializedTable:
            df = (
                stored[source.name]
                if source in stored_links
                else workflow.key_projection(source)
            )
            return materialize(
                (
                    reachable_keys.restrict_closed(df, source.modules)
                    if reachable_keys
                    else df
                ).distinct()
            )

        sources = [*workflow.modules, *stored_links]
        projections = dict(
            zip(
                sources,
                run_concurrently(workflow.spark, materialize_projection, sources),
            )
        )
        return cls(
            workflow.with_rows(projections.get),
            {link.name: projections[link] for link in stored_links},
        )

    @property
    def stored_rows(self) -> dict[str, DataFrame]:
        return {name: table.rows for name, table in self.stored.items()}

    def deltas(self) -> LinkDeltas:
        """Return link deltas over these projections. The deltas cover most rows, so prefiltering is skipped."""
        row_counts = [
            table.count for table in [*self.workflow.modules, *self.stored.values()]
        ]
        should_salt = may_be_hot(self.workflow.spark, *row_counts)

        def left_join(
            delta: MaterializedTable | DataFrame, right: DataFrame, on: ColumnPairs
        ) -> DataFrame:
            return equi_join(
                as_dataframe(delta),
                right,
                on,
                "left",
                salt_left=should_salt,
                salt_right=should_salt,
            )

        return LinkDeltas(self.workflow, self.stored_rows, left_join)


def build_neighbour_rows(projections: KeyProjections, seeds: KeySet) -> DataFrame:
    """Build the joined rows that may be reachable from the seeds, with one node column per module.

    Usually these are full outer join rows, whose keys are all mutual neighbours. However, a stale stored
    row creates directed edges, and a many-to-many link goes through one relay node per join key to avoid
    a row explosion. In those cases each row also includes its source ``node``.
    """
    workflow = projections.workflow
    stored = projections.stored_rows
    codec = NodeCodec(workflow.module_names)
    seeded_workflow = with_key_only_rows(workflow, seeds)
    if not stored and not count_many_to_many_links(workflow):
        joined_outputs = [
            (evaluate(link, link.keys, how="full"), link)
            for link in seeded_workflow.outputs
        ]
        return aligned_union(
            *[df.select(_members(df, link, codec)) for df, link in joined_outputs]
        ).dropna(thresh=2)

    deltas, neighbour_dfs = projections.deltas(), []
    for module, seeded_module in zip(workflow.modules, seeded_workflow.modules):
        # A deleted key reached through a stored row propagates as a key-only row, like a deleted seed.
        current_keys_df = module.rows.select(col(module.key))
        deleted_key_dfs = [
            keys_df.distinct().subtract(current_keys_df)
            for keys_df in _get_stored_keys(workflow, module, stored)
        ]
        start_df = aligned_union(seeded_module.rows, *deleted_key_dfs).withColumn(
            "_source", codec.node(module.name, module.key)
        )
        for link in workflow.outputs:
            if module in link.modules:
                parts = _join_in_parts(
                    start_df,
                    deltas.steps(module, link),
                    deltas,
                    link,
                    f"{RELAY_PREFIX}{len(neighbour_dfs)}",
                )
                neighbour_dfs += [
                    df.select(
                        col("_source").alias(_NODE_COLUMN), *_members(df, link, codec)
                    )
                    for df in parts
                ]
    return aligned_union(*neighbour_dfs)


def count_many_to_many_links(workflow: Workflow) -> int:
    """Count the many-to-many links. A round can traverse one relay node for each."""
    return sum(not _joins_on_a_key(link.on, link) for link in workflow.links)


def to_adjacency_list(table: MaterializedTable) -> MaterializedTable:
    """Convert materialized ``build_neighbour_rows`` output to ``node`` and ``neighbours``, exploding only on read."""
    member_columns = [name for name in table.rows.columns if name != _NODE_COLUMN]
    neighbours_expr = f"array({', '.join(member_columns)}) AS neighbours"
    if _NODE_COLUMN in table.rows.columns:
        return table.transform(lambda df: df.selectExpr(_NODE_COLUMN, neighbours_expr))
    exploded_df = table.rows.selectExpr(neighbours_expr).selectExpr(
        "explode(neighbours) AS node", "neighbours"
    )
    return MaterializedTable(
        exploded_df.filter("node IS NOT NULL"),
        len(member_columns) * table.count,
        (len(member_columns) + 1) * table.size,
    )


def _join_in_parts(
    start_df: DataFrame,
    steps: list[JoinStep],
    deltas: LinkDeltas,
    link: Link,
    prefix: str,
) -> list[DataFrame]:
    """Apply the join steps, starting a new part connected by relay nodes at each many-to-many step."""
    parts = [start_df]
    for right, on in steps:
        part_index = next(
            (
                index
                for index, part in enumerate(parts)
                if {left_column for left_column, _ in on} <= set(part.columns)
            ),
            None,
        )
        if part_index is None:
            # A condition that spans both sides of a many-to-many link can only be evaluated on the joined pairs.
            return [
                reduce(lambda acc, step: deltas.left_join(acc, *step), steps, start_df)
            ]
        if _joins_on_a_key(on, link):
            parts[part_index] = deltas.left_join(parts[part_index], right, on)
        else:
            left_relay, right_relay = _relays(
                parts[part_index], right, on, f"{prefix}.{len(parts)}:"
            )
            parts[part_index] = parts[part_index].withColumn(
                f"_relay_{len(parts)}", left_relay
            )
            parts.append(
                right.withColumn("_source", right_relay).filter("_source IS NOT NULL")
            )
    return parts


def _relays(
    left: DataFrame, right: DataFrame, on: ColumnPairs, prefix: str
) -> list[Column]:
    """Encode each side's join key, cast to a common type, as a relay node. The node is null if any join column is."""
    columns_by_side = list(zip(*on))
    common_schema = (
        left.select(*map(col, columns_by_side[0]))
        .union(right.select(*map(col, columns_by_side[1])))
        .schema
    )

    def encode_relay_node(columns: Sequence[str]) -> Column:
        values = [
            col(name).try_cast(field.dataType)
            for name, field in zip(columns, common_schema)
        ]
        # Adding zero normalizes -0.0 to 0.0. They match in a join, so they must encode to the same string.
        values = [
            v + 0 if isinstance(field.dataType, FractionalType) else v
            for v, field in zip(values, common_schema)
        ]
        return F.concat(
            F.lit(prefix),
            *[F.concat(F.hex(value.cast("string")), F.lit(",")) for value in values],
        )

    return list(map(encode_relay_node, columns_by_side))


def _members(df: DataFrame, link: Link, codec: NodeCodec) -> list[Column]:
    """Return a node column for each key and relay column in ``df``."""
    nodes = [
        codec.node(module.name, module.key)
        for module in link.modules
        if module.key in df.columns
    ]
    nodes += [col(name) for name in df.columns if name.startswith("_relay_")]
    return [
        node.alias(name)
        for node, name in zip(nodes, numbered_names("member", len(nodes)))
    ]


def _get_stored_keys(
    workflow: Workflow, module: Module, stored: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return the module's keys from each stored result, or an empty list if a key-only row can never match."""
    if not any(module.key in link.join_columns for link in workflow.outputs):
        return []
    stored_dfs = [
        stored[link.name]
        for link in workflow.links
        if link.name in stored and module in link.modules
    ]
    return [
        df.select(col(module.key)).filter(all_not_null([module.key]))
        for df in stored_dfs
    ]


def _find_reachable_keys(
    workflow: Workflow, seeds: KeySet, stored: Mapping[str, DataFrame]
) -> KeySet | None:
    """Return a superset of the reachable keys if the workflow's branches make it cheap to compute, else None."""
    seeded_workflow = with_key_only_rows(workflow, seeds)
    graph = KeyGraph.of(
        seeded_workflow.with_rows(
            lambda module: aligned_union(
                module.rows, *_get_stored_keys(seeded_workflow, module, stored)
            )
        )
    )
    downstream_links = [
        link
        for link in workflow.links
        if any(upstream.name in stored for upstream in link.links[:-1])
    ]
    if not find_branches(graph) or not all(
        _joins_on_a_key(link.on, link) for link in downstream_links
    ):
        return None
    stored_keys = [
        StoredKeys(stored[link.name], link.modules)
        for link in workflow.links
        if link.name in stored
    ]
    stored_keys += [
        keys
        for link in downstream_links
        for keys in _foreign_keys_as_stored_keys(link, stored)
    ]
    return find_connected_keys(KeyGraph(graph.ties, stored_keys), seeds)


def _joins_on_a_key(on: ColumnPairs, link: Link) -> bool:
    return any(name in link.keys for pair in on for name in pair)


def _foreign_keys_as_stored_keys(
    link: Link, stored: Mapping[str, DataFrame]
) -> list[StoredKeys]:
    """Return edges covering every possible match of a link downstream of a stored result.

    Such a match does not require the referenced row to still exist, so each foreign key is treated
    as the key it references.
    """
    if not any(right_column in link.keys for _, right_column in link.on):
        link = link.mirrored()
    foreign_key, target = next(
        (left_column, module)
        for left_column, right_column in link.on
        for module in link.modules
        if module.key == right_column
    )
    tables = [StoredKeys(module.rows, [module]) for module in link.left.modules]
    tables += [
        StoredKeys(stored[upstream.name], upstream.modules)
        for upstream in link.left.links
        if upstream.name in stored
    ]
    target_key = col(foreign_key).try_cast(target.key_type).alias(target.key)
    return [
        StoredKeys(
            table.rows.select(*cols(table.keys), target_key), [*table.modules, target]
        )
        for table in tables
        if foreign_key in table.rows.columns
    ]
