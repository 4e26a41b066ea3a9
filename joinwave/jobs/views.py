"""Build and refresh views in a result store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.functions.columns import col, cols
from joinwave.operators.impact import affected_keys_for_views
from joinwave.operators.joins import evaluate
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.operators.refresh import (
    RefreshResult,
    impacted_rows,
    split_stored_rows,
    upsert,
)
from joinwave.plans.model import Link, Module, View, Workflow
from joinwave.sources.scratch import scratch_scope, write_scratch
from joinwave.sources.store import PendingVersion, ResultStore, Version


@dataclass(frozen=True)
class ViewReport:
    """Run summary for one view. ``affected_rows`` counts the stored rows that contain an affected key."""

    view_name: str
    mode: str
    stored_rows: int
    affected_rows: int
    result_rows: int


def rebuild_views(
    store: ResultStore, columns_by_link: Mapping[Link, Sequence[str] | None]
) -> Version:
    """Join the full modules and publish the given columns of each link's result under the link's name.

    A link that depends on another reads the rebuilt upstream table instead of recomputing its join.
    """
    rebuilt_dfs: dict[Link, DataFrame] = {}
    with scratch_scope(store.spark), store.next_version() as pending:
        for link in Workflow(*columns_by_link).links:
            if link in columns_by_link:
                rebuilt_dfs[link] = pending.replace(
                    link.name, evaluate(link, columns_by_link[link], ready=rebuilt_dfs)
                )
    return pending


def refresh_views(
    store: ResultStore,
    views: Sequence[View],
    seed_keys: KeySet,
    rebuild_above: float | None = None,
    **state: object,
) -> list[ViewReport]:
    """Refresh views from one batch of changes and publish them atomically with ``state``.

    A view falls back to a full rebuild if the affected fraction of its stored rows exceeds
    ``rebuild_above``, since few rows could be reused.
    """
    with scratch_scope(store.spark), store.next_version() as pending:
        affected_keys = affected_keys_for_views(views, seed_keys)

        def update_view(view: View) -> ViewReport:
            retained_df, dropped_df = split_stored_rows(view, affected_keys)
            stored_count, affected_count = run_concurrently(
                store.spark, DataFrame.count, [view.stored, dropped_df]
            )
            if (
                rebuild_above is not None
                and stored_count
                and affected_count / stored_count > rebuild_above
            ):
                mode = "rebuild"
                result_df = evaluate(view.link, view.columns)
            else:
                mode = "refresh"
                result_df = RefreshResult(
                    retained_df,
                    dropped_df,
                    impacted_rows(view.link, affected_keys, view.columns),
                ).rows
            return ViewReport(
                view.name,
                mode,
                stored_count,
                affected_count,
                pending.replace(view.name, result_df).count(),
            )

        reports = run_concurrently(store.spark, update_view, views)
        pending.state.update(state)
    return reports


def patch_view(
    pending: PendingVersion, view: View, refresh: RefreshResult
) -> tuple[int, int]:
    """Patch the view in ``pending`` without copying retained rows; return the dropped and added row counts."""
    # Every refresh strategy uses only these columns to decide whether to drop a row.
    key_columns = [
        name
        for name in view.columns
        if name in (*view.link.keys, *view.link.join_columns)
    ]
    return pending.patch(
        view.name, refresh.kept, refresh.dropped, refresh.added, key_columns
    )


def refresh_partitions(
    store: ResultStore,
    link: Link,
    seed_keys: KeySet,
    partition_column: str,
    partition_expr: Column,
) -> list[str | None]:
    """Refresh a stored view partitioned by ``partition_column`` and return the rewritten partition values.

    ``partition_expr`` derives the partition column from the view's other columns. Partitions with no
    impacted rows keep their files, and only their key columns are read.
    """
    with scratch_scope(store.spark), store.next_version() as pending:
        view = View(link, pending.read(link.name).drop(partition_column))
        affected_keys = affected_keys_for_views([view], seed_keys)
        added_df = write_scratch(impacted_rows(link, affected_keys, view.columns))
        partition_value = partition_expr.cast("string").alias("name")
        _, dropped_df = split_stored_rows(view, affected_keys)
        # This collects only one value per partition, and the store already lists that many.
        affected_partitions = [
            row.name
            for row in merge_distinct(
                dropped_df.select(partition_value), added_df.select(partition_value)
            ).collect()
        ]

        retained_df, _ = split_stored_rows(
            View(
                link,
                pending.read(link.name, affected_partitions).drop(partition_column),
            ),
            affected_keys,
        )
        result_df = aligned_union(retained_df, added_df).withColumn(
            partition_column, partition_expr
        )
        pending.replace_partitions(
            link.name, result_df, partition_column, emptied=affected_partitions
        )
    return affected_partitions


def refresh_aggregates(
    store: ResultStore,
    table: str,
    view: View,
    module: Module,
    aggregates: Sequence[Column],
    seed_keys: KeySet,
) -> DataFrame:
    """Incrementally update a stored ``aggregate_by_key`` table to match a view's refresh.

    Every row of an affected key is an impacted row, so its aggregates are computed from those alone.
    Affected keys with no remaining rows are removed. ``recomputed`` flags the rows computed in this run.
    """
    with scratch_scope(store.spark), store.next_version() as pending:
        affected_keys = affected_keys_for_views([view], seed_keys)
        retained_df = affected_keys.exclude(pending.read(table), module)
        recomputed_df = aggregate_by_key(
            impacted_rows(view.link, affected_keys, view.columns), module, aggregates
        )
        flagged_dfs = retained_df.withColumn(
            "recomputed", F.lit(False)
        ), recomputed_df.withColumn("recomputed", F.lit(True))
        result_df = pending.replace(table, aligned_union(*flagged_dfs))
    return result_df


def aggregate_by_key(
    df: DataFrame, module: Module, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate joined rows by a module's key, excluding null keys."""
    return (
        df.filter(col(module.key).isNotNull())
        .groupBy(cols([module.key]))
        .agg(*aggregates)
    )


def upsert_module(store: ResultStore, module: Module, seed_keys: KeySet) -> DataFrame:
    """Upsert the current rows for ``seed_keys`` into the stored table named after the module."""
    with scratch_scope(store.spark), store.next_version() as pending:
        merged_df = pending.replace(
            module.name, upsert(pending.read(module.name), module, seed_keys)
        )
    return merged_df
