"""Data quality checks for what a refresh assumes: unique keys, referential integrity and complete change logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import col, cols
from joinwave.functions.fingerprints import safe_fingerprint
from joinwave.operators.deltas import delta_join, semi_join_reduce
from joinwave.operators.diff import compare_value_sets
from joinwave.operators.joins import anti_join, filter_source_columns
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Module, View
from joinwave.sources.changelogs import ChangeLog
from joinwave.sources.scratch import write_scratch


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``module`` that references the primary key of ``target``."""

    module: Module
    column: str
    target: Module


def repeated_keys(module: Module) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``distinct_rows`` (1 for exact duplicates).

    Only the key column is shuffled for the full table; entire rows are compared only for duplicate keys.
    """
    key_counts = module.rows.groupBy(col(module.key).alias("_key")).agg(
        F.count("*").alias("_rows")
    )
    candidates_df = semi_join_reduce(
        module.rows, key_counts.filter("_rows > 1"), [("_key", module.key)]
    ).rows
    report = candidates_df.groupBy(*_identity(module)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(safe_fingerprint(module.rows.schema)).alias("distinct_rows"),
    )
    return report.filter("row_count > 1")


def find_dangling_references(foreign_keys: Iterable[ForeignKey]) -> DataFrame:
    """Return foreign key values missing from their target, as ``column_name``, ``missing_key`` and ``row_count``."""
    reports = []
    for target, target_fks in _group_by_target(foreign_keys).items():
        counts = (
            _referencing_rows(target_fks)
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("row_count"))
        )
        target_keys = target.rows.select(col(target.key).alias("_key")).distinct()
        unmatched_df = counts.join(target_keys, F.expr("value = _key"), "left_anti")
        reports.append(
            unmatched_df.selectExpr(
                "column_name", "CAST(value AS string) AS missing_key", "row_count"
            )
        )
    return aligned_union(*reports)


def find_missing_logged_keys(
    module: Module, log: ChangeLog, foreign_keys: Iterable[ForeignKey] = ()
) -> DataFrame:
    """Return logged keys missing from the module, with ``last_ts`` and ``referring_rows`` (orphaned row count)."""
    logged_keys = log.rows.filter(col(log.key).isNotNull()).groupBy(
        col(log.key).alias("_logged")
    )
    logged_keys = logged_keys.agg(F.max(col(log.time)).alias("last_ts"))
    existing_keys = semi_join_reduce(
        module.rows.select(col(module.key)), logged_keys, [("_logged", module.key)]
    ).rows
    missing_keys = write_scratch(
        anti_join(logged_keys, ["_logged"], existing_keys.distinct())
    )

    ref_count = F.lit(0).cast("long")
    if target_fks := _group_by_target(foreign_keys).get(module):
        refs = semi_join_reduce(
            _referencing_rows(target_fks).select("value"),
            missing_keys,
            [("_logged", "value")],
        ).rows
        missing_keys = missing_keys.join(
            refs.groupBy("value").count(), F.col("_logged") == F.col("value"), "left"
        )
        ref_count = F.coalesce("count", ref_count)
    return missing_keys.select(
        *_identity(module, "_logged"), "last_ts", ref_count.alias("referring_rows")
    )


def classify_changes(view: View, module: Module, seeds: KeySet) -> DataFrame:
    """Classify each seed key by comparing its values in the stored view with the module's current values.

    ``kind`` is unknown (absent from both), inserted, deleted, repointed (a join column changed), updated
    or unchanged. The view should contain every row of the module, as a full outer join does.
    """
    value_columns = _stored_value_columns(view, module)
    join_columns = [name for name in value_columns if name in view.link.join_columns]
    stored_df, current_df = (
        seeds.restrict(df, module) for df in _get_stored_and_current_rows(view, module)
    )
    diff_df = compare_value_sets(
        stored_df, current_df, [module.key], [value_columns, join_columns]
    )
    kind = (
        F.when(F.col("in_old").isNull(), "unknown")
        .when(~F.col("in_old"), "inserted")
        .when(~F.col("in_new"), "deleted")
        .when(F.col("differs")[1], "repointed")
        .when(F.col("differs")[0], "updated")
        .otherwise("unchanged")
    )
    return (
        seeds.of(module)
        .rows.join(diff_df, module.key, "left")
        .select(*_identity(module), kind.alias("kind"))
    )


def find_unlogged_changes(
    view: View, module: Module, log: ChangeLog, since: datetime
) -> DataFrame:
    """Return keys whose rows differ from the stored view but have no change log entry at or after ``since``.

    The result includes ``kind`` (inserted, deleted or updated) and a summary of existing log entries:
    ``last_ts`` and ``undated_rows`` (the number with a null timestamp).
    """
    diff_df = compare_value_sets(
        *_get_stored_and_current_rows(view, module),
        [module.key],
        [_stored_value_columns(view, module)],
    )
    log_summary = log.rows.groupBy(col(log.key).alias("_logged")).agg(
        F.max(col(log.time)).alias("last_ts"),
        F.count_if(col(log.time).isNull()).alias("undated_rows"),
    )
    changed_df = delta_join(
        write_scratch(diff_df.filter("differs[0]")),
        log_summary,
        [(module.key, "_logged")],
    )
    unlogged_df = changed_df.filter(
        F.col("last_ts").isNull() | (F.col("last_ts") < log.instant(since))
    )
    kind = (
        F.when(~F.col("in_old"), "inserted")
        .when(~F.col("in_new"), "deleted")
        .otherwise("updated")
    )
    return unlogged_df.select(
        *_identity(module),
        kind.alias("kind"),
        "last_ts",
        F.zeroifnull("undated_rows").alias("undated_rows"),
    )


def _identity(module: Module, key: str | None = None) -> list[Column]:
    return [
        F.lit(module.name).alias("module"),
        col(key or module.key).cast("string").alias("pk"),
    ]


def _group_by_target(
    foreign_keys: Iterable[ForeignKey],
) -> dict[Module, list[ForeignKey]]:
    grouped: dict[Module, list[ForeignKey]] = {}
    for foreign_key in foreign_keys:
        grouped.setdefault(foreign_key.target, []).append(foreign_key)
    return grouped


def _referencing_rows(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    reference_dfs = [
        fk.module.rows.select(
            F.lit(fk.column).alias("column_name"), col(fk.column).alias("value")
        )
        for fk in foreign_keys
    ]
    return aligned_union(*reference_dfs).filter("value IS NOT NULL")


def _stored_value_columns(view: View, module: Module) -> list[str]:
    return [
        name
        for name in filter_source_columns(module, view.stored.columns)
        if name != module.key
    ]


def _get_stored_and_current_rows(
    view: View, module: Module
) -> tuple[DataFrame, DataFrame]:
    """Return the module's rows from the stored view and its current rows, projected to their shared columns."""
    shared_columns = cols([module.key, *_stored_value_columns(view, module)])
    return view.stored.filter(col(module.key).isNotNull()).select(
        shared_columns
    ), module.rows.select(shared_columns)
