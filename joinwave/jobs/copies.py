"""Downstream replicas and history tables of a view, maintained from its published change sets.

A store holds either a replica or a history, plus the last applied version. Runs are idempotent: each applies
all newer versions in one commit, skips those already applied, and writes only the affected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from joinwave.functions.columns import cols, require_columns
from joinwave.operators.merge import aligned_union
from joinwave.operators.versions import (
    compute_running_counts,
    count_row_copies,
    compute_net_changes,
    rejection_reason,
    split_by_changes,
    compute_validity_intervals,
)
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch
from joinwave.sources.store import ResultStore, Version

REPLICA_TABLE = "copy"
MISSED_DELETES_TABLE = "shortfalls"
QUARANTINE_TABLE = "quarantine"
CLOSED_INTERVALS_TABLE = "closed_stretches"
OPEN_INTERVALS_TABLE = "open_stretches"


def merge_changes(
    store: ResultStore, initial_snapshot: DataFrame, changes: DataFrame
) -> Version:
    """Merge unapplied versions of ``changes`` into the replica (``copy``), initialized from ``initial_snapshot``.

    The replica stores each distinct row with its count in ``copies``. Deleting more copies than exist does not
    fail: the row, ``version`` and ``missed`` count are recorded in ``shortfalls``. Invalid changes are
    deduplicated and written to ``quarantine`` with a ``reason``.
    """
    columns = initial_snapshot.columns
    require_columns(
        changes, ["version", "operation", "copies", *columns], "the change set"
    )
    invalid_changes = changes.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    if REPLICA_TABLE not in store.latest():
        with store.next_version() as draft:
            draft.replace(REPLICA_TABLE, count_row_copies(initial_snapshot))
            draft.clear(
                MISSED_DELETES_TABLE,
                initial_snapshot.selectExpr(
                    "*", "0L AS version", "0L AS missed"
                ).schema,
            )
            draft.clear(QUARANTINE_TABLE, invalid_changes.schema)

    with scratch_scope(store.spark):
        newly_rejected = materialize(
            invalid_changes.distinct().subtract(store.read(QUARANTINE_TABLE))
        )
        net_changes, max_version = _get_pending_changes(store, changes, columns)
        if newly_rejected.count or max_version:
            with store.next_version() as draft:
                draft.append(QUARANTINE_TABLE, newly_rejected.rows)
                if max_version:
                    unchanged_rows, matched_rows = split_by_changes(
                        draft.read_with_places(REPLICA_TABLE), net_changes, columns
                    )
                    old_rows = write_scratch(matched_rows)
                    running_counts = compute_running_counts(
                        old_rows.withColumn("version", F.lit(0)), net_changes, columns
                    )
                    is_latest = F.isnull(
                        F.lead("version").over(
                            Window.partitionBy(cols(columns)).orderBy("version")
                        )
                    )
                    running_counts = running_counts.withColumn(
                        "_stays", is_latest & F.expr("copies > 0")
                    )
                    running_counts = write_scratch(
                        running_counts.filter("_stays OR missed > 0")
                    )
                    new_rows = running_counts.filter("_stays").select(
                        *cols(columns), "copies"
                    )
                    draft.patch(
                        REPLICA_TABLE, unchanged_rows, old_rows, new_rows, columns
                    )
                    draft.append(
                        MISSED_DELETES_TABLE,
                        running_counts.filter("missed > 0").drop("copies", "_stays"),
                    )
                    draft.state["applied"] = max_version
    return store.latest()


def read_replica(version: Version) -> DataFrame:
    """Read the replica, expanding each row by its ``copies`` count to match the source view."""
    return (
        version.read(REPLICA_TABLE)
        .withColumn("copies", F.expr("explode(sequence(1L, copies))"))
        .drop("copies")
    )


def build_merge_report(version: Version) -> DataFrame:
    """Report ``copies`` and ``missed_deletes`` for each row that is in the replica or had a missed delete."""
    replica = version.read(REPLICA_TABLE)
    return (
        aligned_union(replica, version.read(MISSED_DELETES_TABLE))
        .groupBy(cols(replica.columns[:-1]))
        .agg(
            F.expr("coalesce(sum(copies), 0) AS copies"),
            F.expr("coalesce(sum(missed), 0) AS missed_deletes"),
        )
    )


def extend_history(
    store: ResultStore, initial_snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply new versions of ``changes`` to the SCD Type 2 history and return it. Version 0 is ``initial_snapshot``.

    Each record covers a version interval ``[valid_from, valid_to)`` in which a view row's ``copies`` count
    is constant. ``valid_to`` is null for open intervals. The closed intervals table is append-only.
    """
    columns = initial_snapshot.columns
    require_columns(
        changes, ["version", "operation", "copies", *columns], "the change set"
    )
    if OPEN_INTERVALS_TABLE not in store.latest():
        with store.next_version() as draft:
            initial_intervals = count_row_copies(initial_snapshot).selectExpr(
                "*", "0L AS valid_from", "bigint(NULL) AS valid_to"
            )
            draft.clear(
                CLOSED_INTERVALS_TABLE,
                draft.replace(OPEN_INTERVALS_TABLE, initial_intervals).schema,
            )

    with scratch_scope(store.spark):
        net_changes, max_version = _get_pending_changes(store, changes, columns)
        if max_version:
            with store.next_version() as draft:
                unchanged_rows, matched_rows = split_by_changes(
                    draft.read_with_places(OPEN_INTERVALS_TABLE), net_changes, columns
                )
                old_rows = write_scratch(matched_rows)
                running_counts = compute_running_counts(
                    old_rows.withColumnRenamed("valid_from", "version").drop(
                        "valid_to"
                    ),
                    net_changes,
                    columns,
                )
                intervals = write_scratch(
                    compute_validity_intervals(running_counts, columns)
                )
                draft.patch(
                    OPEN_INTERVALS_TABLE,
                    unchanged_rows,
                    old_rows,
                    intervals.filter("valid_to IS NULL"),
                    columns,
                )
                draft.append(
                    CLOSED_INTERVALS_TABLE, intervals.filter("valid_to IS NOT NULL")
                )
                draft.state["applied"] = max_version
    latest_version = store.latest()
    return latest_version.read(CLOSED_INTERVALS_TABLE).unionByName(
        latest_version.read(OPEN_INTERVALS_TABLE)
    )


def snapshot_as_of(history: DataFrame, version: int) -> DataFrame:
    """Return the view's distinct rows and their ``copies`` counts as of ``version``."""
    is_valid = (F.col("valid_from") <= version) & F.coalesce(
        F.col("valid_to") > version, F.lit(True)
    )
    return history.filter(is_valid).drop("valid_from", "valid_to")


def _get_pending_changes(
    store: ResultStore, changes: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int | None]:
    """Return the net changes from unapplied versions and the highest version among them."""
    typed_changes = changes.withColumn("version", F.col("version").cast("long"))
    net_changes = compute_net_changes(
        typed_changes.filter(F.col("version") > store.latest().state.get("applied", 0)),
        columns,
    )
    observation = Observation()
    materialized_changes = write_scratch(
        net_changes.observe(observation, F.max("version").alias("newest"))
    )
    return materialized_changes, observation.get["newest"]
