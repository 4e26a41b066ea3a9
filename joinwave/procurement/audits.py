"""Data quality and reconciliation jobs for the platform's modules, change logs and stored views."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from joinwave.concurrency import run_concurrently
from joinwave.functions.fingerprints import plain_fingerprint, safe_fingerprint
from joinwave.jobs.timing import benchmark_refresh
from joinwave.operators import audit, diff, profile
from joinwave.operators.joins import evaluate
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Link
from joinwave.procurement.platform import (
    PROJECT_JOIN_KEYS,
    CONTRACTS,
    LAST_REFRESH,
    MODULES,
    PORTFOLIO_COLUMNS,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.procurement.views import compute_portfolio_refresh
from joinwave.sources.scratch import releases_scratch, write_scratch


@releases_scratch
def hash_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored and current portfolio rows on contract ID and return both fingerprints."""
    return diff.hash_comparison(
        *_load_portfolio_snapshots(ProcurementPlatform(spark, data_dir)), "contract_id"
    )


@releases_scratch
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each composite key in the portfolio as added, removed, changed or unchanged."""
    platform = ProcurementPlatform(spark, data_dir)
    return diff.snapshot_diff(
        *_load_portfolio_snapshots(platform), platform.portfolio.keys
    )


@releases_scratch
def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column differences between the stored and current portfolio."""
    platform = ProcurementPlatform(spark, data_dir)
    stored_df, current_df = _load_portfolio_snapshots(platform)
    return diff.column_drift(
        stored_df, write_scratch(current_df), platform.portfolio.keys
    )


@releases_scratch
def verify_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between an incremental portfolio refresh and a full rebuild, e.g. from unlogged changes."""
    platform = ProcurementPlatform(spark, data_dir)
    _, current_df = _load_portfolio_snapshots(platform)
    return diff.find_mismatches(
        compute_portfolio_refresh(platform).rows, current_df, platform.portfolio.keys
    )


@releases_scratch
def refresh_timing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Benchmark the runtime and data volume of an incremental portfolio refresh against a full rebuild."""
    platform = ProcurementPlatform(spark, data_dir)
    store = open_result_store(spark, out_dir, "refresh_timing")
    logs = platform.logs(module.name for module in platform.portfolio.modules)
    return benchmark_refresh(
        store, platform.view(platform.portfolio), logs, LAST_REFRESH
    )


@releases_scratch
def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both the plain and the unambiguously encoded fingerprint of each contract row."""
    contracts = ProcurementPlatform(spark, data_dir).module(CONTRACTS)
    return contracts.rows.select(
        contracts.key,
        plain_fingerprint(contracts.columns).alias("hashkey"),
        safe_fingerprint(contracts.rows.schema).alias("safe_hash"),
    )


@releases_scratch
def change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the change type of each changed project and supplier, since the logs do not record it."""
    platform = ProcurementPlatform(spark, data_dir)
    view = platform.view(platform.sourcing)
    seed_keys = platform.changes(view.link)
    return aligned_union(
        *[
            audit.classify_changes(view, module, seed_keys)
            for module in view.link.modules
        ]
    )


@releases_scratch
def unlogged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects and suppliers that changed without a log entry that a refresh would pick up."""
    platform = ProcurementPlatform(spark, data_dir)
    view = platform.view(platform.sourcing)
    logs = platform.logs(module.name for module in view.link.modules)
    reports = run_concurrently(
        spark,
        lambda log: audit.find_unlogged_changes(
            view, platform.module(log.module), log, LAST_REFRESH
        ),
        logs,
    )
    return aligned_union(*reports)


@releases_scratch
def ghost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changed keys that no longer exist and count the rows that still reference them."""
    platform = ProcurementPlatform(spark, data_dir)
    foreign_keys = platform.foreign_keys
    reports = run_concurrently(
        spark,
        lambda log: audit.find_missing_logged_keys(
            platform.module(log.module), log.between(LAST_REFRESH), foreign_keys
        ),
        platform.logs(),
    )
    return aligned_union(*reports)


@releases_scratch
def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each module."""
    return aligned_union(
        *run_concurrently(
            spark, audit.repeated_keys, ProcurementPlatform(spark, data_dir).modules()
        )
    )


@releases_scratch
def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching row in the referenced module."""
    return audit.find_dangling_references(
        ProcurementPlatform(spark, data_dir).foreign_keys
    )


@releases_scratch
def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, null keys and distinct keys in each module and change log."""
    key_by_table = {
        table: spec.key for name, spec in MODULES.items() for table in (name, spec.log)
    }
    tables = ProcurementPlatform(spark, data_dir).tables.open_all(key_by_table)
    return aligned_union(
        *[
            profile.profile_keys(name, df, key_by_table[name])
            for name, df in zip(key_by_table, tables)
        ]
    )


@releases_scratch
def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality and skew of the platform's two-module joins."""
    platform = ProcurementPlatform(spark, data_dir)
    projects, suppliers, contracts, _ = platform.modules()
    links = [
        replace(platform.sourcing, name="lead"),
        Link("project", projects, contracts, PROJECT_JOIN_KEYS),
        replace(platform.awards.right, name="award"),
        replace(platform.billing, name="billing"),
        Link("category", projects, suppliers, [("p_category", "s_category")]),
    ]
    return aligned_union(*map(profile.join_fanout, links))


def _load_portfolio_snapshots(
    platform: ProcurementPlatform,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored portfolio and a full rebuild from the current source tables."""
    return platform.tables["portfolio_view"], evaluate(
        platform.portfolio, PORTFOLIO_COLUMNS
    )
