"""Impact analysis: find every key that a batch of changes affects, directly or transitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from joinwave.operators.branches import CoreGraph
from joinwave.operators.families import Families
from joinwave.operators.graph import find_reachable_nodes
from joinwave.operators.joins import semi_join
from joinwave.operators.keysets import KeySet, with_key_only_rows
from joinwave.operators.ties import KeyGraph, JoinEdge
from joinwave.plans.model import View, Workflow
from joinwave.sources.scratch import scratch_scope

# Virtual root of an extra family that contains all seeds. It sorts before every other node.
_SOURCE_NODE = ""


def affected_keys(
    workflow: Workflow, seeds: KeySet, views: Sequence[View] = ()
) -> KeySet:
    """Return the seeds and, transitively, all keys that share a row with an affected key.

    Rows come from the workflow's links, treated as full outer joins, and from the stored rows of
    ``views`` over the workflow's modules. Only stored rows record the previous matches of rows that
    were deleted or whose join keys changed, so a refresh must pass the view being refreshed.

    The result is *closed*: it contains either all of the keys in any such row or none of them.
    """
    return find_connected_keys(
        KeyGraph.of(with_key_only_rows(workflow, seeds), views), seeds
    )


def affected_keys_for_views(views: Sequence[View], seeds: KeySet) -> KeySet:
    """Return one set of affected keys for several views, so they stay consistent when all are refreshed."""
    return affected_keys(Workflow(*[view.link for view in views]), seeds, views)


def find_connected_keys(
    graph: KeyGraph, seeds: KeySet, skipped: Sequence[JoinEdge] = ()
) -> KeySet:
    """Return the keys connected to the seeds. Every seed must have a row in the graph.

    Prunes the graph to its core, contracts the core into families, traverses the bridges between
    them, and then adds back the descendants of the affected keys. For the leaf modules of the
    ``skipped`` branches, only keys in the core are returned.
    """
    node_names = graph.names
    module_names = [module.name for module in graph.modules]
    with scratch_scope(seeds.rows.sparkSession) as write_result:
        core = CoreGraph(graph, seeds)
        families = Families(core.graph)
        member_columns = node_names.encode().alias("node"), F.lit(_SOURCE_NODE).alias(
            "head"
        )
        seed_members = seeds.whole(module_names).transform(
            lambda keys: keys.select(*member_columns)
        )
        affected_roots = find_reachable_nodes(
            families.bridges(seed_members), _SOURCE_NODE
        )
        affected_members = semi_join(families.members, ["head"], affected_roots)
        core_keys = KeySet.pin(
            affected_members.select(node_names.decode()), module_names, write_result
        )
        return core.fill_in(core_keys, write_result, skipped)
