"""Jobs that estimate the size of a refresh using sketches, counts and hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinwave.operators.estimates import estimate_affected_share, estimate_staleness
from joinwave.operators.sketches import (
    estimate_changed_keys,
    bloom_prefilter,
    find_frequent_values,
)
from joinwave.plans.model import Workflow
from joinwave.procurement.platform import (
    CONTRACTS,
    PROJECTS,
    SPEND,
    ProcurementPlatform,
)
from joinwave.sources.changelogs import get_valid_changes
from joinwave.sources.scratch import releases_scratch

JOIN_COLUMNS = {
    PROJECTS: ["p_supplier_id", "p_category"],
    CONTRACTS: ["c_project_id", "c_supplier_id"],
    SPEND: ["o_contract_id", "o_supplier_id"],
}


@releases_scratch
def key_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct logged keys for each module, per day and overall."""
    return estimate_changed_keys(
        get_valid_changes(ProcurementPlatform(spark, data_dir).logs())
    )


@releases_scratch
def prefilter_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spend objects of changed contracts using a Bloom filter.

    The result may include false positives, but there are no false negatives.
    """
    platform = ProcurementPlatform(spark, data_dir)
    contracts, spend = platform.modules([CONTRACTS, SPEND])
    spend_df = spend.rows.select("objectcode", "o_contract_id")
    return bloom_prefilter(
        spend_df, "o_contract_id", platform.changes(contracts).of(contracts)
    )


@releases_scratch
def hot_join_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find join key values frequent enough to cause data skew during a refresh."""
    tables = ProcurementPlatform(spark, data_dir).tables.open_all(JOIN_COLUMNS)
    return find_frequent_values(zip(tables, JOIN_COLUMNS.values()), min_share)


@releases_scratch
def savings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of rows in each ledger module affected by the changes."""
    platform = ProcurementPlatform(spark, data_dir)
    return estimate_affected_share(
        Workflow(platform.ledger), platform.changes(platform.ledger)
    )


@releases_scratch
def staleness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of stale rows in the stored billing view."""
    platform = ProcurementPlatform(spark, data_dir)
    return estimate_staleness(platform.view(platform.billing))
