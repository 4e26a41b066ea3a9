"""Incrementally refresh materialized joins by replacing only their impacted rows.

If a stored view was correct and the seeds cover every change since, each refresh strategy here
produces exactly the same rows as a full rebuild.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.errors import WorkflowError
from joinwave.functions.columns import (
    any_not_null,
    col,
    cols,
    numbered_names,
    alias_columns,
)
from joinwave.operators.branches import find_leaf_branches, get_foreign_key_column
from joinwave.operators.deltas import delta_join
from joinwave.operators.diff import changeset
from joinwave.operators.impact import find_connected_keys
from joinwave.operators.joins import (
    filter_source_columns,
    evaluate,
    prefilter_with_bloom,
    mark_join,
    semi_join,
)
from joinwave.operators.keysets import KeySet, with_key_only_rows
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.operators.ties import KeyGraph, JoinEdge
from joinwave.plans.model import Input, Link, Module, View, Workflow
from joinwave.sources.scratch import MaterializedTable, materialize


@dataclass(frozen=True)
class RefreshResult:
    """A view's stored rows, split into ``kept`` and ``dropped``, plus the recomputed rows in ``added``."""

    kept: DataFrame
    dropped: DataFrame
    added: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The refreshed view. Newly added columns are null for kept rows."""
        return self._aligned(self.kept).unionByName(self.added)

    def changeset(self) -> DataFrame:
        """Return the net deletes and inserts. Rows that are dropped and re-added cancel out."""
        return changeset(self._aligned(self.dropped), self.added)

    def _aligned(self, stored_df: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.added.schema
            if field.name not in stored_df.columns
        }
        return stored_df.withColumns(missing_columns).select(cols(self.added.columns))


def impacted_rows(
    link: Link,
    affected_keys: KeySet,
    columns: Sequence[str] | None = None,
    skipped_branches: Sequence[JoinEdge] = (),
) -> DataFrame:
    """Return the rows of the declared join that contain an affected key.

    ``affected_keys`` must be transitively closed over this link. Affected rows then match only each
    other, so modules can be filtered before they are joined. It may omit the keys of the leaf modules
    of ``skipped_branches``, whose rows are looked up by their parents' keys.
    """
    columns = link.columns if columns is None else list(columns)
    parent_filters = {
        edge.far.module.name: (
            get_foreign_key_column(edge),
            affected_keys.of(edge.near.module),
        )
        for edge in skipped_branches
    }
    anchors = _select_anchor_modules(link, affected_keys.sizes, skipped_branches)

    def filter_affected_rows(module: Module) -> MaterializedTable | DataFrame:
        column, keys = parent_filters.get(module.name) or (
            module.key,
            affected_keys.of(module),
        )
        if module not in anchors and not keys.is_light:
            # The join drops any false positives from this module, so a shuffle-free Bloom prefilter is enough.
            return prefilter_with_bloom(module.rows, [column], keys)
        required_columns = filter_source_columns(
            module, [module.key, *columns, *link.join_columns]
        )
        return materialize(
            semi_join(module.rows.select(cols(required_columns)), [column], keys)
        )

    return evaluate(_with_module_rows(link, filter_affected_rows), columns)


def split_stored_rows(
    view: View, affected_keys: KeySet, skipped_branches: Sequence[JoinEdge] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those without an affected key and those with one.

    ``affected_keys`` must be transitively closed over the view's stored rows. Checking one key per row is then
    enough, so the split takes a single pass and a single lookup. The leaf keys of ``skipped_branches`` are not read.
    """
    modules = _exclude_branch_endpoints(view.link.modules, skipped_branches)
    if not affected_keys.whole(module.name for module in modules).is_light:
        anchors = _select_anchor_modules(
            view.link, affected_keys.sizes, skipped_branches
        )
        if len(anchors) < len(modules) and _all_rows_have_key(view, anchors):
            modules = anchors
    return _split(affected_keys.mark_closed(view.stored, modules, "_replaced"))


def replace_affected(view: View, affected_keys: KeySet) -> RefreshResult:
    """Replace the rows that contain an affected key. The keys must be transitively closed over the view."""
    return RefreshResult(
        *split_stored_rows(view, affected_keys),
        impacted_rows(view.link, affected_keys, view.columns),
    )


def refresh_view(view: View, seeds: KeySet) -> RefreshResult:
    """Refresh a view of any shape and join types by replacing all rows that the seeds affect.

    The leaves of a hierarchy are usually its largest modules. If their rows only appear in the view joined
    to a parent, they are selected by the parent's key and their own affected keys are never computed.
    """
    graph = KeyGraph.of(with_key_only_rows(Workflow(view.link), seeds), [view])
    skipped_branches = _find_redundant_branches(view, find_leaf_branches(graph))
    affected_keys = find_connected_keys(graph, seeds, skipped=skipped_branches)
    kept_df, dropped_df = split_stored_rows(view, affected_keys, skipped_branches)
    return RefreshResult(
        kept_df,
        dropped_df,
        impacted_rows(view.link, affected_keys, view.columns, skipped_branches),
    )


def refresh_inner_view(view: View, seeds: KeySet) -> RefreshResult:
    """Refresh a view of inner joins without propagation, replacing only rows that contain a seed key.

    This is sufficient because an inner join has no null-padded rows, which are the only rows that
    a change to another key can create or retract.
    """
    if any(link.how != "inner" for link in view.link.links):
        raise WorkflowError(f"{view.name} has an outer join; use refresh_view")
    kept_df, dropped_df = _split(
        seeds.mark_any(view.stored, view.link.modules, "_replaced")
    )
    return RefreshResult(
        kept_df, dropped_df, _filter_rows_by_seeds(view.link, seeds, view.columns)
    )


def refresh_pair_view(view: View, seeds: KeySet) -> RefreshResult:
    """Refresh a two-module join of any type without propagation.

    Each join key value can be processed independently, so only the old and new join values of
    the seed rows are recomputed. The view must include its join columns.
    """
    link = view.link
    if len(link.modules) != 2 or not set(link.join_columns) <= set(view.stored.columns):
        raise WorkflowError(
            f"{view.name} must join two modules and keep its join columns; use refresh_view"
        )
    join_aliases = numbered_names("_join_value", len(link.on))
    stored_df = seeds.mark_any(view.stored, link.modules, "_seed").withColumns(
        {
            name: F.coalesce(col(left), col(right))
            for name, (left, right) in zip(join_aliases, link.on)
        }
    )
    columns_by_side = {link.left: link.left_columns, link.right: link.right_columns}
    new_values = [
        seeds.restrict(side.rows, side).select(
            alias_columns(columns_by_side[side], join_aliases)
        )
        for side in columns_by_side
    ]
    affected_values = materialize(
        merge_distinct(
            stored_df.filter("_seed").select(join_aliases), *new_values
        ).dropna()
    )

    def split_by_join_values(
        df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        # A seed row with a null join value never matches here, so it is identified by its key alone.
        marked_df = mark_join(df, columns, affected_values, "_joined_again")
        return _split(
            marked_df.withColumn("_replaced", F.expr("_seed OR _joined_again")).drop(
                "_seed", "_joined_again"
            )
        )

    def materialize_affected_rows(side: Module) -> MaterializedTable:
        df = evaluate(
            side, filter_source_columns(side, [*view.columns, *link.join_columns])
        )
        _, affected_df = split_by_join_values(
            seeds.mark(df, side, "_seed"), columns_by_side[side]
        )
        return materialize(affected_df)

    kept_df, dropped_df = split_by_join_values(stored_df, join_aliases)
    return RefreshResult(
        kept_df.drop(*join_aliases),
        dropped_df.drop(*join_aliases),
        evaluate(_with_module_rows(link, materialize_affected_rows), view.columns),
    )


def upsert(target_df: DataFrame, module: Module, seeds: KeySet) -> DataFrame:
    """Insert, update or delete the seed keys' rows in ``target_df``, a copy of some of the module's columns."""
    updates_df = seeds.restrict(module.rows.select(cols(target_df.columns)), module)
    return seeds.exclude(target_df, module).unionByName(updates_df)


def _split(marked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return marked_df.filter("NOT _replaced").drop("_replaced"), marked_df.filter(
        "_replaced"
    ).drop("_replaced")


def _with_module_rows(
    link: Link, get_rows: Callable[[Module], MaterializedTable | DataFrame]
) -> Link:
    return Workflow(link).with_rows(get_rows, concurrently=True).outputs[0]


def _select_anchor_modules(
    source: Input, sizes: Mapping[str, int], avoided_branches: Sequence[JoinEdge]
) -> list[Module]:
    """Select modules such that every joined row includes at least one of them. The joins filter the rest.

    Either side of an inner join qualifies, so avoid the leaves of ``avoided_branches``, then prefer the smaller side.
    """
    if isinstance(source, Module):
        return [source]
    left = _select_anchor_modules(source.left, sizes, avoided_branches)
    right = _select_anchor_modules(source.right, sizes, avoided_branches)
    if source.how == "inner":
        costs = {
            **sizes,
            **{branch.far.module.name: math.inf for branch in avoided_branches},
        }
        return min(
            left,
            right,
            key=lambda side: sum(costs.get(module.name, 0) for module in side),
        )
    return {"left": left, "right": right, "full": left + right}[source.how]


def _find_redundant_branches(
    view: View, leaf_branches: Sequence[JoinEdge]
) -> list[JoinEdge]:
    """Return the leaf branches whose keys are not needed to tell whether any current or stored row is affected."""
    anchor_names = {
        module.name for module in _select_anchor_modules(view.link, {}, leaf_branches)
    }
    candidates = [
        branch for branch in leaf_branches if branch.far.module.name not in anchor_names
    ]
    return (
        candidates
        if candidates
        and _all_rows_have_key(
            view, _exclude_branch_endpoints(view.link.modules, candidates)
        )
        else []
    )


def _exclude_branch_endpoints(
    modules: Sequence[Module], branches: Sequence[JoinEdge]
) -> list[Module]:
    leaf_names = {branch.far.module.name for branch in branches}
    return [module for module in modules if module.name not in leaf_names]


def _all_rows_have_key(view: View, modules: Sequence[Module]) -> bool:
    """Return whether every stored row has a non-null key for at least one of ``modules``.

    A stored table may contain rows that its join could not have produced. Parquet null-count
    statistics usually make this check cheap.
    """
    return view.stored.filter(~any_not_null(module.key for module in modules)).isEmpty()


def _filter_rows_by_seeds(
    source: Input, seeds: KeySet, columns: Sequence[str]
) -> DataFrame:
    """Return the joined rows that contain a seed key.

    To avoid duplicates, rows with a seed on the left are unioned with rows with a seed only on the right.
    """
    if isinstance(source, Module):
        return seeds.restrict(source.rows, source).select(cols(columns))
    left_keys = [module.key for module in source.left.modules]
    left_columns = (
        filter_source_columns(source.left, columns) + source.left_columns + left_keys
    )
    right_columns = filter_source_columns(source.right, columns) + source.right_columns
    changed_left_df = _filter_rows_by_seeds(source.left, seeds, left_columns)
    changed_right_df = _filter_rows_by_seeds(source.right, seeds, right_columns)
    left_delta_df = delta_join(
        changed_left_df, evaluate(source.right, right_columns), source.on, "inner"
    )
    right_delta_df = delta_join(
        changed_right_df,
        evaluate(source.left, left_columns),
        source.reversed_on,
        "inner",
    )
    return aligned_union(
        left_delta_df, reduce(seeds.exclude, source.left.modules, right_delta_df)
    ).select(cols(columns))
