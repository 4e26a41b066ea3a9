"""Jobs for downstream consumers that maintain a replica or history table of the portfolio view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.jobs import copies
from joinwave.procurement.platform import (
    PORTFOLIO_COLUMNS,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.procurement.views import refresh_changeset
from joinwave.sources.scratch import releases_scratch


@releases_scratch
def changeset_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the published changesets into a replica and report its rows and any unmatched deletes."""
    view_df, changes_df = ProcurementPlatform(spark, data_dir).tables.open_all(
        ["portfolio_view", "portfolio_changes"]
    )
    store = open_result_store(spark, out_dir, "changeset_merge")
    return copies.build_merge_report(
        copies.merge_changes(store, view_df.select(PORTFOLIO_COLUMNS), changes_df)
    )


@releases_scratch
def view_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each portfolio row's validity intervals and occurrence counts, so any past version can be read."""
    view_df, changes_df = ProcurementPlatform(spark, data_dir).tables.open_all(
        ["portfolio_view", "portfolio_changes"]
    )
    return copies.extend_history(
        open_result_store(spark, out_dir, "view_history"),
        view_df.select(PORTFOLIO_COLUMNS),
        changes_df,
    )


@releases_scratch
def changeset_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a replica of the portfolio view and idempotently apply the pending refresh's changeset."""
    changes_df = refresh_changeset(
        spark, data_dir, out_dir and f"{out_dir}/changes"
    ).withColumn("version", F.lit(1))
    view_df = (
        ProcurementPlatform(spark, data_dir)
        .tables["portfolio_view"]
        .select(PORTFOLIO_COLUMNS)
    )
    return copies.read_replica(
        copies.merge_changes(
            open_result_store(spark, out_dir, "changeset_replay"), view_df, changes_df
        )
    )
