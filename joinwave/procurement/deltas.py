"""Jobs that find the rows and keys directly affected by changes since the last refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.operators import deltas, keysets, merge, profile
from joinwave.operators.joins import filter_source_columns, evaluate, semi_join
from joinwave.operators.keysets import KeySet
from joinwave.plans.model import Link, Workflow
from joinwave.procurement.platform import (
    CONTRACTS,
    LAST_REFRESH,
    MODULES,
    SPEND,
    SUPPLIERS,
    ProcurementPlatform,
)
from joinwave.sources.scratch import releases_scratch


@releases_scratch
def key_projection(
    spark: SparkSession, data_dir: str, module: str = CONTRACTS
) -> DataFrame:
    """Select a module's key and the join columns used by the ledger."""
    platform = ProcurementPlatform(spark, data_dir)
    return Workflow(platform.ledger).key_projection(platform.module(module))


@releases_scratch
def prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed contracts. Deleted contracts have only their key populated."""
    platform = ProcurementPlatform(spark, data_dir)
    contracts = platform.module(CONTRACTS)
    return deltas.module_delta(contracts, platform.changes(contracts))


@releases_scratch
def prefilter_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed spend objects that still exist."""
    platform = ProcurementPlatform(spark, data_dir)
    spend = platform.module(SPEND)
    return platform.changes(spend).restrict(spend.rows, spend)


@releases_scratch
def prefilter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed keys and prefiltered rows for each module."""
    platform = ProcurementPlatform(spark, data_dir)
    return profile.compute_prefilter_stats(
        platform.modules(), platform.seeds(MODULES, LAST_REFRESH)
    )


@releases_scratch
def delta_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the changed contracts to all spend objects on contract ID and currency."""
    platform = ProcurementPlatform(spark, data_dir)
    billing = platform.billing
    columns = ["contract_id", "c_project_id", "c_currency", *billing.right.columns]
    return _join_changed_left_rows(billing, platform.changes(billing.left), columns)


@releases_scratch
def delta_join_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the changed spend objects to all contracts on contract ID and currency."""
    platform = ProcurementPlatform(spark, data_dir)
    billing = platform.billing
    columns = ["objectcode", "o_contract_id", "o_currency", *billing.left.columns]
    return _join_changed_left_rows(
        billing.mirrored(), platform.changes(billing.right), columns
    )


@releases_scratch
def link_base_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly affected sourcing rows (a join of two modules)."""
    platform = ProcurementPlatform(spark, data_dir)
    return _compute_link_delta(
        platform, platform.sourcing, ["project_id", "p_supplier_id", "supplier_id"]
    )


@releases_scratch
def link_derived_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly affected portfolio rows (an upstream link joined to a module)."""
    platform = ProcurementPlatform(spark, data_dir)
    return _compute_link_delta(platform, platform.portfolio)


@releases_scratch
def link_base_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly affected award rows (a module joined to an upstream link)."""
    platform = ProcurementPlatform(spark, data_dir)
    return _compute_link_delta(platform, platform.awards)


@releases_scratch
def link_derived_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly affected ledger rows (a join of two upstream links)."""
    platform = ProcurementPlatform(spark, data_dir)
    return _compute_link_delta(platform, platform.ledger)


@releases_scratch
def link_stored_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directly affected ledger rows, joining against the stored views of both inputs."""
    platform = ProcurementPlatform(spark, data_dir)
    return _compute_link_delta(
        platform, platform.ledger, stored=["sourcing_view", "billing_view"]
    )


@releases_scratch
def aligned_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union changed projects (with budget) and changed suppliers (with country) by column name."""
    platform = ProcurementPlatform(spark, data_dir)
    sourcing = platform.sourcing
    seed_keys = platform.changes(sourcing)
    project_delta_columns = ["project_id", "p_supplier_id", "p_budget", "supplier_id"]
    supplier_delta_columns = ["supplier_id", "s_country", "project_id", "p_supplier_id"]
    return merge.aligned_union(
        _join_changed_left_rows(sourcing, seed_keys, project_delta_columns),
        _join_changed_left_rows(sourcing.mirrored(), seed_keys, supplier_delta_columns),
    )


@releases_scratch
def merge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated (contract, spend object) pairs where either side changed."""
    platform = ProcurementPlatform(spark, data_dir)
    spending = platform.spending
    seed_keys = platform.changes(spending)
    columns = ["contract_id", "c_status", "objectcode", "o_contract_id", "o_amount"]
    return merge.merge_distinct(
        _join_changed_left_rows(spending, seed_keys, columns),
        _join_changed_left_rows(spending.mirrored(), seed_keys, columns),
    )


@releases_scratch
def harvest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all keys from the stored portfolio rows that contain a changed key."""
    platform = ProcurementPlatform(spark, data_dir)
    portfolio = platform.portfolio
    flagged_df = platform.changes(portfolio).mark_any(
        platform.view(portfolio).stored, portfolio.modules, "touched"
    )
    return keysets.extract_keys(flagged_df.filter("touched"), portfolio.modules)


@releases_scratch
def accumulate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the suppliers referenced by changed spend to the changed supplier keys, flagging new keys."""
    platform = ProcurementPlatform(spark, data_dir)
    suppliers, spend = platform.modules([SUPPLIERS, SPEND])
    seed_keys = platform.seeds([SUPPLIERS, SPEND], LAST_REFRESH)
    payee_ids_df = (
        seed_keys.restrict(spend.rows, spend).select("o_supplier_id").distinct()
    )
    matched_keys_df = semi_join(
        suppliers.rows.select(suppliers.key), [suppliers.key], payee_ids_df
    )
    return keysets.accumulate_keys(seed_keys.of(suppliers).rows, matched_keys_df)


@releases_scratch
def propagate_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one propagation round, returning the changed keys and keys that share a ledger row with them."""
    platform = ProcurementPlatform(spark, data_dir)
    seed_keys = platform.changes(platform.ledger)
    keys_df = keysets.accumulate_keys(
        seed_keys.rows, deltas.propagate_once(Workflow(platform.ledger), seed_keys)
    )
    return keys_df.select("module", "pk", (~F.col("is_new")).alias("is_seed"))


def _join_changed_left_rows(
    link: Link, seed_keys: KeySet, columns: Sequence[str]
) -> DataFrame:
    """Left-join the left module's changed rows to the right module. ``columns`` may include non-key columns."""
    changed_df = deltas.module_delta(
        link.left,
        seed_keys,
        filter_source_columns(link.left, columns) + link.left_columns,
    )
    right_df = evaluate(
        link.right, filter_source_columns(link.right, columns) + link.right_columns
    )
    return deltas.delta_join(changed_df, right_df, link.on).select(*columns)


def _compute_link_delta(
    platform: ProcurementPlatform,
    link: Link,
    columns: Sequence[str] | None = None,
    stored: Sequence[str] = (),
) -> DataFrame:
    link_deltas = deltas.LinkDeltas(
        Workflow(link), dict(zip(stored, platform.tables.open_all(stored)))
    )
    return (
        link_deltas.of_keys(platform.changes(link))[link]
        .select(*columns or link.keys)
        .distinct()
    )
