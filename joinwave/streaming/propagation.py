"""Streaming queries that propagate changes through joins, one micro-batch at a time.

Each takes a function that loads the modules. It is called once per batch, so every batch reads
their current snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from joinwave.functions.columns import cols, all_not_null
from joinwave.jobs.views import patch_view
from joinwave.operators.deltas import delta_join, semi_join_reduce, lookup_changed_rows
from joinwave.operators.impact import affected_keys_for_views, affected_keys
from joinwave.operators.joins import anti_join, filter_source_columns, evaluate
from joinwave.operators.keysets import KeySet
from joinwave.operators.refresh import replace_affected
from joinwave.plans.model import Link, View, Workflow
from joinwave.sources.changelogs import ChangeLog, get_changes_since
from joinwave.sources.store import PendingVersion, ResultStore
from joinwave.streaming.sinks import build_versioned_writer

JOINED_TABLE = "joined_changes"
AFFECTED_TABLE = "affected_keys"


def build_delta_join_writer(
    log: ChangeLog,
    since: datetime,
    load_link: Callable[[], Link],
    columns: Sequence[str],
    store: ResultStore,
) -> DataStreamWriter:
    """Build a writer that appends log rows to ``joined_changes``, enriched with current ``columns`` from the join.

    The log belongs to the link's left input. A plain stream-static join would shuffle both full
    tables for every batch; here each batch pre-filters them.
    """
    changes = (
        log.between(since)
        .rows.select(cols([log.key, log.time]))
        .filter(all_not_null([log.key]))
    )

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        link = load_link()
        left_df = evaluate(
            link.left,
            [log.key, *filter_source_columns(link.left, columns), *link.left_columns],
        )
        right_df = evaluate(
            link.right,
            [*filter_source_columns(link.right, columns), *link.right_columns],
        )
        joined_df = delta_join(
            lookup_changed_rows(batch_df, left_df, log.key), right_df, link.on
        )
        pending.append(
            JOINED_TABLE, joined_df.select(cols([*changes.columns, *columns]))
        )

    fields = {
        field.name: field
        for module in load_link().modules
        for field in module.rows.schema
    }
    store.declare(
        JOINED_TABLE, StructType([*changes.schema, *[fields[name] for name in columns]])
    )
    return build_versioned_writer(changes, store, process_batch)


def build_affected_keys_writer(
    logs: Iterable[ChangeLog],
    since: datetime,
    load_workflow: Callable[[], Workflow],
    store: ResultStore,
) -> DataStreamWriter:
    """Build a writer that propagates each batch of changes and appends only new keys to ``affected_keys``."""
    changes = get_changes_since(logs, since)
    join_keys = [(name, name) for name in changes.columns]

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        workflow = load_workflow()
        affected_df = affected_keys(
            workflow, KeySet.pin(batch_df, workflow.module_names)
        ).rows
        existing_df = semi_join_reduce(
            pending.read(AFFECTED_TABLE), affected_df, join_keys
        )
        pending.append(
            AFFECTED_TABLE, anti_join(affected_df, changes.columns, existing_df)
        )

    store.declare(AFFECTED_TABLE, changes.schema)
    return build_versioned_writer(changes, store, process_batch)


def build_view_refresh_writer(
    logs: Iterable[ChangeLog],
    since: datetime,
    load_links: Callable[[], Sequence[Link]],
    store: ResultStore,
) -> DataStreamWriter:
    """Build a writer that, for each batch, patches the views already in ``store`` under the links' names."""

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        links = load_links()
        views = [View(link, pending.read(link.name)) for link in links]
        affected = affected_keys_for_views(
            views, KeySet.pin(batch_df, Workflow(*links).module_names)
        )
        for view in views:
            patch_view(pending, view, replace_affected(view, affected))

    return build_versioned_writer(get_changes_since(logs, since), store, process_batch)
