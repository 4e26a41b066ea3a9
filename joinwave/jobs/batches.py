"""Catch-up processing of change logs in daily batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import col
from joinwave.functions.nodes import NodeCodec
from joinwave.operators.deltas import delta_join
from joinwave.operators.groups import KeyGroups
from joinwave.operators.impact import affected_keys
from joinwave.operators.joins import semi_join
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.operators.ties import (
    KeyGraph,
    JoinEdge,
    with_reverse_edges,
    has_condition_across_modules,
)
from joinwave.plans.model import Workflow
from joinwave.sources.changelogs import ChangeLog, get_valid_changes
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch
from joinwave.sources.store import ResultStore

BATCH_TABLE = "affected_keys"


def catch_up(
    store: ResultStore,
    workflow: Workflow,
    logs: list[ChangeLog],
    since: datetime,
    before: date | None = None,
    overlap: timedelta | None = None,
) -> DataFrame:
    """Write each pending day's affected keys to ``store`` and return the full table (``batch_day``, ``module``, ``pk``).

    A day is pending if its seed keys have changed since it was last saved, so late-arriving log rows
    reprocess only their own day. Logs are read from ``since`` or, if ``overlap`` is set, from the watermark
    minus that lookback. The watermark advances past days earlier than ``before``; if that is unset, the
    latest day is saved but stays open. Each day's keys, seeds and watermark are committed in one version.
    """
    latest_version = store.latest()
    watermark = datetime.fromisoformat(
        latest_version.state.get("cutoff", since.isoformat())
    )
    start = (
        since
        if overlap is None
        else max(since, day_window((watermark - overlap).date())[0])
    )
    changes = get_valid_changes(logs, start, before and day_window(before)[0])
    changed_keys = changes.select(
        F.to_date("update_ts").alias("batch_day"), "module", "pk"
    )
    processed_digests = {
        day: digest
        for day, digest in latest_version.state.get("seeds", {}).items()
        if day >= start.date().isoformat()
    }

    with scratch_scope(store.spark):
        seeds = write_scratch(changed_keys.distinct())
        # Collect only one digest per day to the driver, never the keys themselves.
        digests = dict(
            seeds.groupBy("batch_day")
            .agg(F.expr("bit_xor(xxhash64(module, pk))"))
            .collect()
        )
        pending_days = sorted(
            day
            for day, digest in digests.items()
            if processed_digests.get(day.isoformat()) != digest
        )
        if not pending_days:
            return (
                store.read(BATCH_TABLE)
                if BATCH_TABLE in latest_version
                else changed_keys.limit(0)
            )

        make_lookup = (
            _make_per_day_search
            if has_condition_across_modules(workflow)
            else _make_group_lookup
        )
        get_keys_for_day = make_lookup(
            workflow, seeds.filter(F.col("batch_day").isin(pending_days))
        )
        first_open_day = before or min(max(digests), date.today())
        for day in pending_days:
            with store.next_version() as draft:
                keys = get_keys_for_day(day).select(
                    F.lit(day).alias("batch_day"), "module", "pk"
                )
                draft.replace_partition(BATCH_TABLE, keys, day.isoformat())
                processed_digests[day.isoformat()] = digests[day]
                closed_day_ends = [
                    day_window(log_day)[1]
                    for log_day in digests
                    if log_day <= day and log_day < first_open_day
                ]
                draft.state.update(
                    cutoff=max([watermark, *closed_day_ends]).isoformat(),
                    seeds=processed_digests,
                )
    return store.read(BATCH_TABLE)


def day_window(day: date) -> tuple[datetime, datetime]:
    """Return the day's ``[start, end)`` bounds. ``date.max``, a common sentinel, ends at ``datetime.max``."""
    start = datetime.combine(day, time.min)
    return start, datetime.max if day == date.max else start + timedelta(days=1)


def _make_per_day_search(
    workflow: Workflow, seeds: DataFrame
) -> Callable[[date], DataFrame]:
    return lambda day: affected_keys(
        workflow,
        KeySet.pin(seeds.filter(F.col("batch_day") == day), workflow.module_names),
    ).rows


def _make_group_lookup(
    workflow: Workflow, seeds: DataFrame
) -> Callable[[date], DataFrame]:
    """Build a per-day lookup of affected keys from the connected components reachable from all seeds.

    Each day affects the components containing its seeds. A deleted seed belongs to no component;
    on its own day only, it affects the components of the rows that still reference it.
    """
    reachable_keys = affected_keys(workflow, KeySet.pin(seeds, workflow.module_names))
    projected_workflow = workflow.with_rows(workflow.key_projection)
    workflow = projected_workflow.with_rows(
        lambda module: materialize(reachable_keys.restrict(module.rows, module)),
        concurrently=True,
    )
    groups = KeyGroups(workflow)
    codec = groups.names
    seed_nodes = seeds.select("batch_day", codec.encode().alias("seed")).dropna()
    seed_groups = write_scratch(
        delta_join(seed_nodes, groups.members, [("seed", "node")]).drop("node")
    )
    deleted_seeds = seed_groups.filter("group IS NULL").drop("group")

    references = [
        _pointers(edge, codec)
        for edge in with_reverse_edges(KeyGraph.of(workflow).ties)
        if edge.near.is_key
    ]
    affected_groups = [seed_groups.select("batch_day", "group")]
    if references:
        orphans = delta_join(
            deleted_seeds, aligned_union(*references), [("seed", "target")], "inner"
        )
        affected_groups.append(
            delta_join(orphans, groups.members, [("pointer", "node")]).select(
                "batch_day", "group"
            )
        )
    daily_groups = materialize(merge_distinct(*affected_groups).dropna())

    def get_keys_for_day(day: date) -> DataFrame:
        day_filter = F.col("batch_day") == day
        group_ids = daily_groups.transform(
            lambda df: df.filter(day_filter).select("group")
        )
        members = semi_join(groups.members, ["group"], group_ids)
        return (
            members.select("node")
            .union(deleted_seeds.filter(day_filter).select("seed"))
            .select(codec.decode())
        )

    return get_keys_for_day


def _pointers(edge: JoinEdge, codec: NodeCodec) -> DataFrame:
    """Return the node id of each ``edge.far`` row (``pointer``) and the node its foreign key references (``target``)."""
    target, source = edge.near.module, edge.far.module
    source_rows = source.rows.withColumn(
        "_target", col(edge.far.columns[0]).try_cast(target.key_type)
    )
    return source_rows.select(
        codec.node(target.name, "_target").alias("target"),
        codec.node(source.name, source.key).alias("pointer"),
    )
