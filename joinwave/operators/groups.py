"""Connected components of the key graph. Changes never propagate between components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import col
from joinwave.operators.families import Families
from joinwave.operators.graph import find_component_leaders
from joinwave.operators.joins import lookup_join, mark_join
from joinwave.operators.keysets import KeySet, with_key_only_rows
from joinwave.operators.ties import KeyGraph
from joinwave.plans.model import View, Workflow
from joinwave.sources.scratch import materialize, scratch_scope


class KeyGroups:
    """A workflow's keys grouped into connected components, where keys sharing a joined row are connected.

    A change affects exactly the group of its key, so once the groups are computed, the impact of any
    batch is a lookup. ``members`` has one row per key, with the columns ``node`` and ``group``.
    """

    def __init__(self, workflow: Workflow, views: Sequence[View] = ()) -> None:
        graph = KeyGraph.of(workflow, views)
        self.names = graph.names
        with scratch_scope(workflow.spark) as write_result:
            families = Families(graph)
            leaders = find_component_leaders(families.bridges()).toDF(
                "follower", "leader"
            )
            joined = lookup_join(
                families.measured_members, leaders, [("head", "follower")], "left"
            )
            self._members = materialize(
                joined.selectExpr("node", "coalesce(leader, head) AS group").distinct(),
                write_result,
            )
        self.members = self._members.rows

    def labelled(self) -> DataFrame:
        """Return each key with its group's smallest key (``group_module``, ``group_pk``) and ``group_size``."""
        summary = self.members.groupBy(F.col("group").alias("summarised")).agg(
            F.min("node").alias("smallest"), F.count("*").alias("group_size")
        )
        labelled = lookup_join(
            self._members, summary, [("group", "summarised")], "inner"
        )
        return labelled.select(
            *self.names.decode(), *self.names.decode("smallest", "group_"), "group_size"
        )


def count_reachable_keys(workflow: Workflow, seeds: KeySet) -> DataFrame:
    """Count the keys reachable from each seed: ``reached_<module>`` per module, and ``reached_seeds``.

    Seeds in the same group reach the same keys, so counts are computed once per group.
    """
    groups = KeyGroups(with_key_only_rows(workflow, seeds))
    seed_nodes = seeds.whole(workflow.module_names).transform(
        lambda keys: keys.select(groups.names.encode())
    )
    members = mark_join(groups.members, ["node"], seed_nodes, "is_seed")
    members = members.select("group", "is_seed", *groups.names.decode())

    count_exprs = {
        f"reached_{name}": F.count_if(F.col("module") == name)
        for name in workflow.module_names
    }
    count_exprs["reached_seeds"] = F.count_if("is_seed")
    grouped = members.groupBy(F.col("group").alias("counted"))
    group_counts = grouped.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    ).filter("reached_seeds > 0")
    seed_counts = lookup_join(
        members.filter("is_seed"), group_counts, [("group", "counted")], "inner"
    )
    return seed_counts.select("module", "pk", *map(col, count_exprs))
