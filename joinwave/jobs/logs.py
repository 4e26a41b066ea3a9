"""Ingestion of change logs into read-optimized tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.operators.joins import anti_join, semi_join
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.sources.changelogs import ChangeLog, build_change_feed
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch
from joinwave.sources.store import ResultStore

CHANGES_TABLE = "changes"
QUARANTINE_TABLE = "quarantine"
REPORT_TABLE = "load_report"
LATEST_TABLE = "latest_changes"

_KEY_COLUMNS = ["module", "pk"]
_CHANGE_COLUMNS = ["module", "pk", "update_ts"]


def load_change_logs(store: ResultStore, logs: Iterable[ChangeLog]) -> DataFrame:
    """Merge raw logs into ``changes``, partitioned by day, and return a load report.

    Rows are deduplicated, so the load is idempotent, and only partitions with incoming rows are
    rewritten. Rows missing a key or timestamp are written to ``quarantine`` with a ``reason``
    and their count in ``copies``.
    """
    reason = F.when(F.col("pk").isNull(), "missing_key").when(
        F.col("update_ts").isNull(), "missing_time"
    )
    with scratch_scope(store.spark), store.next_version() as draft:
        change_counts = (
            build_change_feed(logs)
            .groupBy(_CHANGE_COLUMNS)
            .agg(F.count("*").alias("copies"))
        )
        staged_changes = write_scratch(
            change_counts.withColumns(
                {"change_day": F.to_date("update_ts"), "reason": reason}
            )
        )
        report = draft.replace(REPORT_TABLE, _build_load_report(staged_changes))

        valid_changes = staged_changes.filter("reason IS NULL").select(
            *_CHANGE_COLUMNS, "change_day"
        )
        if CHANGES_TABLE in draft:
            affected_days = (
                report.filter("loaded_rows > 0")
                .select("change_day")
                .distinct()
                .collect()
            )
            valid_changes = merge_distinct(
                valid_changes,
                draft.read(
                    CHANGES_TABLE, [str(row.change_day) for row in affected_days]
                ),
            )
        draft.replace_partitions(CHANGES_TABLE, valid_changes, "change_day")

        rejected_changes = staged_changes.filter("reason IS NOT NULL").select(
            *_CHANGE_COLUMNS, "reason", "copies"
        )
        if QUARANTINE_TABLE in draft:
            all_rejected = aligned_union(rejected_changes, draft.read(QUARANTINE_TABLE))
            rejected_changes = all_rejected.groupBy(*_CHANGE_COLUMNS, "reason").agg(
                F.max("copies").alias("copies")
            )
        draft.replace(QUARANTINE_TABLE, rejected_changes)
    return report


def merge_latest_changes(store: ResultStore, changes: DataFrame) -> DataFrame:
    """Upsert a change feed into ``latest_changes``, which tracks ``last_ts`` per key.

    ``outcome`` records whether this merge kept, inserted or updated the key. Replaying the same
    rows leaves timestamps unchanged. Keys absent from ``changes`` are not shuffled, provided
    the incoming keys can be broadcast.
    """
    with scratch_scope(store.spark), store.next_version() as draft:
        incoming = changes.groupBy(_KEY_COLUMNS).agg(
            F.max("update_ts").alias("last_ts")
        )
        if LATEST_TABLE in draft:
            merged = _upsert_latest(draft.read(LATEST_TABLE), incoming)
        else:
            merged = incoming.withColumn("outcome", F.lit("inserted"))
        latest_changes = draft.replace(LATEST_TABLE, merged)
    return latest_changes


def _build_load_report(staged_changes: DataFrame) -> DataFrame:
    return staged_changes.groupBy("module", "change_day").agg(
        F.expr("count_if(reason IS NULL) AS loaded_rows"),
        F.expr("sum(if(reason IS NULL, copies - 1, 0)) AS repeated_rows"),
        F.expr("sum(if(reason IS NULL, 0, copies)) AS rejected_rows"),
    )


def _upsert_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    materialized_incoming = materialize(incoming)
    incoming_keys = materialized_incoming.transform(lambda df: df.select(_KEY_COLUMNS))
    unchanged_rows = anti_join(existing, _KEY_COLUMNS, incoming_keys).withColumn(
        "outcome", F.lit("kept")
    )
    upserted_rows = (
        aligned_union(
            semi_join(existing, _KEY_COLUMNS, incoming_keys), materialized_incoming.rows
        )
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.when(F.count("outcome") > 0, "updated")
            .otherwise("inserted")
            .alias("outcome"),
        )
    )
    return aligned_union(unchanged_rows, upserted_rows)
