"""Jobs that propagate changes since the last refresh to all transitively affected keys."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.errors import MaxRoundsExceededError
from joinwave.jobs.batches import catch_up
from joinwave.jobs.publish import build_result_tables
from joinwave.operators import groups, impact, profile
from joinwave.operators.keysets import KeySet, accumulate_keys
from joinwave.operators.merge import aligned_union
from joinwave.operators.propagation import propagate
from joinwave.plans.model import Link, Workflow
from joinwave.procurement.platform import (
    PROJECT_JOIN_KEYS,
    CONTRACTS,
    LAST_REFRESH,
    PROJECTS,
    SUPPLIERS,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources.scratch import releases_scratch, scratch_scope


@releases_scratch
def affected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected project, supplier and contract keys in the portfolio join."""
    platform = ProcurementPlatform(spark, data_dir)
    return _find_affected_keys(platform, platform.portfolio)


@releases_scratch
def affected_keys_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected keys in the awards join, where contracts link projects and suppliers in long chains."""
    platform = ProcurementPlatform(spark, data_dir)
    return _find_affected_keys(platform, platform.awards)


@releases_scratch
def affected_keys_bushy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected keys of all four modules in the ledger join."""
    platform = ProcurementPlatform(spark, data_dir)
    return _find_affected_keys(platform, platform.ledger)


@releases_scratch
def affected_keys_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected keys when suppliers join on the contract's supplier ID and the project's country."""
    platform = ProcurementPlatform(spark, data_dir)
    projects, suppliers, contracts = platform.modules([PROJECTS, SUPPLIERS, CONTRACTS])
    contracted = Link("contracted", projects, contracts, PROJECT_JOIN_KEYS)
    join_keys = [("c_supplier_id", "supplier_id"), ("p_country", "s_country")]
    return _find_affected_keys(
        platform, Link("domestic_awards", contracted, suppliers, join_keys)
    )


@releases_scratch
def affected_keys_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected keys when projects and suppliers join many-to-many on category and country."""
    platform = ProcurementPlatform(spark, data_dir)
    projects, suppliers, contracts = platform.modules([PROJECTS, SUPPLIERS, CONTRACTS])
    join_keys = [("p_category", "s_category"), ("p_country", "s_country")]
    candidates = Link("candidates", projects, suppliers, join_keys)
    return _find_affected_keys(
        platform, Link("candidate_contracts", candidates, contracts, PROJECT_JOIN_KEYS)
    )


@releases_scratch
def affected_keys_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed contracts and those transitively linked to them by amendments in either direction."""
    platform = ProcurementPlatform(spark, data_dir)
    contracts = platform.module(CONTRACTS)
    amendments = Link(
        "amendments",
        contracts,
        contracts.aliased("amended_"),
        [("c_parent_id", "amended_contract_id")],
    )
    seeds = platform.changes(contracts)
    affected = impact.affected_keys(Workflow(amendments), seeds)
    return seeds.mark(
        affected.rows.select(F.col("pk").alias(contracts.key)), contracts, "is_seed"
    )


@releases_scratch
def former_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected keys reachable only via the materialized portfolio view, flagging those that still exist."""
    platform = ProcurementPlatform(spark, data_dir)
    workflow = Workflow(platform.portfolio)
    seeds = platform.changes(workflow)
    keys_without_view, keys_with_view = run_concurrently(
        spark,
        lambda views: impact.affected_keys(workflow, seeds, views),
        [[], [platform.view(platform.portfolio)]],
    )
    view_only_keys = KeySet.pin(
        accumulate_keys(keys_without_view.rows, keys_with_view.rows).filter("is_new"),
        workflow.module_names,
    )
    return view_only_keys.with_presence(workflow.modules, "still_exists")


@releases_scratch
def savings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of each portfolio module's rows that an incremental refresh skips."""
    platform = ProcurementPlatform(spark, data_dir)
    workflow = Workflow(platform.portfolio)
    affected = impact.affected_keys(workflow, platform.changes(workflow))
    return profile.build_savings_report(workflow.modules, affected)


@releases_scratch
def publish_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the portfolio's affected keys and joined rows as five tables, and return their union."""
    platform = ProcurementPlatform(spark, data_dir)
    projects, suppliers, contracts = platform.portfolio.modules
    sourcing = Link("sourcing", projects, suppliers, platform.sourcing.on)
    portfolio = Link("portfolio", sourcing, contracts, PROJECT_JOIN_KEYS)
    workflow = Workflow(portfolio)
    with scratch_scope(spark):
        tables = build_result_tables(
            workflow,
            impact.affected_keys(workflow, platform.changes(workflow)),
            keys_only=True,
        )
        published = open_result_store(spark, out_dir, "publish_results").publish(tables)
    result_dfs = [
        published.read(name).withColumn("result_name", F.lit(name)) for name in tables
    ]
    return aligned_union(*result_dfs).select("result_name", *portfolio.keys)


@releases_scratch
def daily_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date | None = None,
    overlap: timedelta | None = None,
) -> DataFrame:
    """Return the affected portfolio keys per daily batch. Reruns reprocess only days with new seed keys."""
    platform = ProcurementPlatform(spark, data_dir)
    workflow = Workflow(platform.portfolio)
    store = open_result_store(spark, out_dir, "daily_batches")
    return catch_up(
        store,
        workflow,
        platform.logs(workflow.module_names),
        LAST_REFRESH,
        before,
        overlap,
    )


@releases_scratch
def resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Propagate over the payees join for up to ``stop_after`` rounds, then resume from the checkpoint alone."""
    platform = ProcurementPlatform(spark, data_dir)
    workflow = Workflow(platform.payees)
    seeds = platform.changes(workflow)
    checkpoint_store = open_result_store(spark, out_dir, "resume_after_stop")
    with suppress(MaxRoundsExceededError):
        propagate(workflow, seeds, progress=checkpoint_store, max_rounds=stop_after)
    return propagate(workflow, seeds, progress=checkpoint_store).keys


@releases_scratch
def key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the growth in affected key counts per propagation round for the awards join."""
    platform = ProcurementPlatform(spark, data_dir)
    return propagate(
        Workflow(platform.awards), platform.changes(platform.awards)
    ).growth()


@releases_scratch
def impact_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each affected key in the awards join: its seed, hop count and predecessor."""
    platform = ProcurementPlatform(spark, data_dir)
    result = propagate(
        Workflow(platform.awards), platform.changes(platform.awards), trace=True
    )
    return result.keys.withColumnRenamed("found_round", "hops")


@releases_scratch
def seed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys reachable from each seed key in the awards join."""
    platform = ProcurementPlatform(spark, data_dir)
    counts_df = groups.count_reachable_keys(
        Workflow(platform.awards), platform.changes(platform.awards)
    )
    supplier_count = F.col(f"reached_{SUPPLIERS}").alias("reached_suppliers")
    return counts_df.select(
        "module",
        "pk",
        "reached_projects",
        supplier_count,
        "reached_contracts",
        "reached_seeds",
    )


@releases_scratch
def refresh_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all keys in the awards join into connected components that can be refreshed independently."""
    return groups.KeyGroups(
        Workflow(ProcurementPlatform(spark, data_dir).awards)
    ).labelled()


def _find_affected_keys(platform: ProcurementPlatform, link: Link) -> DataFrame:
    return impact.affected_keys(Workflow(link), platform.changes(link)).rows
