"""Jobs that build and refresh the platform's materialized views."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.jobs import views
from joinwave.operators import refresh
from joinwave.operators.impact import affected_keys
from joinwave.operators.merge import aligned_union
from joinwave.plans.model import Link, View, Workflow
from joinwave.procurement.platform import (
    PORTFOLIO_COLUMNS,
    SOURCING_COLUMNS,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources.scratch import releases_scratch, scratch_scope

_REPORT_SCHEMA = "view_name string, mode string, stored_rows bigint, affected_rows bigint, result_rows bigint"


@releases_scratch
def full_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the sourcing and portfolio views from the full source tables, and return the portfolio view."""
    platform = ProcurementPlatform(spark, data_dir)
    columns_by_link = {
        platform.portfolio: PORTFOLIO_COLUMNS,
        platform.sourcing: SOURCING_COLUMNS,
    }
    return views.rebuild_views(
        open_result_store(spark, out_dir, "full_rebuild"), columns_by_link
    ).read("portfolio_view")


@releases_scratch
def impacted_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the changed and impacted portfolio rows with all columns of their three modules."""
    platform = ProcurementPlatform(spark, data_dir)
    with scratch_scope(spark):
        affected = affected_keys(
            Workflow(platform.portfolio), platform.changes(platform.portfolio)
        )
        return _publish_and_read(
            out_dir,
            "impacted_rows",
            refresh.impacted_rows(platform.portfolio, affected),
        )


@releases_scratch
def refresh_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the portfolio view with its impacted rows replaced."""
    with scratch_scope(spark):
        return _publish_and_read(
            out_dir,
            "portfolio_view",
            compute_portfolio_refresh(ProcurementPlatform(spark, data_dir)).rows,
        )


@releases_scratch
def refresh_changeset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the net deletes and inserts of the portfolio refresh for downstream replicas of the view."""
    with scratch_scope(spark):
        return _publish_and_read(
            out_dir,
            "portfolio_changes",
            compute_portfolio_refresh(ProcurementPlatform(spark, data_dir)).changeset(),
        )


@releases_scratch
def refresh_inner_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the billing view with the rows of changed contracts and spend objects replaced."""
    platform = ProcurementPlatform(spark, data_dir)
    with scratch_scope(spark):
        refresh_result = refresh.refresh_inner_view(
            platform.view(platform.billing), platform.changes(platform.billing)
        )
        return _publish_and_read(out_dir, "billing_view", refresh_result.rows)


@releases_scratch
def refresh_new_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sourcing view with two new columns, populated only for impacted rows."""
    platform = ProcurementPlatform(spark, data_dir)
    widened_view = View(
        platform.sourcing,
        platform.tables["sourcing_view"],
        [*SOURCING_COLUMNS, "p_category", "s_status"],
    )
    with scratch_scope(spark):
        return _publish_and_read(
            out_dir,
            widened_view.name,
            refresh.refresh_view(
                widened_view, platform.changes(widened_view.link)
            ).rows,
        )


@releases_scratch
def refresh_all_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh all three views in a single version, and return kept, dropped and added row counts per view."""
    platform = ProcurementPlatform(spark, data_dir)
    seeds = platform.changes(platform.ledger)
    stored_views = [
        platform.view(link)
        for link in (platform.sourcing, platform.portfolio, platform.billing)
    ]
    reports = views.refresh_views(
        open_result_store(spark, out_dir, "refresh_all_views"), stored_views, seeds
    )
    return _reports_to_df(spark, reports).selectExpr(
        "view_name",
        "stored_rows - affected_rows AS kept_rows",
        "affected_rows AS dropped_rows",
        "result_rows - (stored_rows - affected_rows) AS added_rows",
    )


@releases_scratch
def refresh_or_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild_above: float = 0.1,
) -> DataFrame:
    """Update the sourcing and billing views in separate stores.

    A view is fully rebuilt if its fraction of affected rows exceeds ``rebuild_above``.
    """
    platform = ProcurementPlatform(spark, data_dir)
    seeds = platform.changes(platform.ledger)

    def update_view(link: Link) -> views.ViewReport:
        store = open_result_store(
            spark, out_dir and f"{out_dir}/{link.name}", link.name
        )
        return views.refresh_views(store, [platform.view(link)], seeds, rebuild_above)[
            0
        ]

    reports = run_concurrently(
        spark, update_view, [platform.sourcing, platform.billing]
    )
    return _reports_to_df(spark, reports).select(
        "view_name", "stored_rows", "affected_rows", "mode", "result_rows"
    )


@releases_scratch
def refresh_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the impacted monthly partitions of the billing view, and return totals per month.

    The first run partitions the materialized view by month. Partitions that became empty are also reported.
    """
    platform = ProcurementPlatform(spark, data_dir)
    billing = platform.billing
    month_expr = F.coalesce(F.date_format("o_posted_on", "yyyy-MM"), F.lit("unknown"))
    store = open_result_store(spark, out_dir, "refresh_partitions")
    if billing.name not in store.latest():
        with store.next_version() as draft:
            billing_df = platform.tables[billing.name].withColumn(
                "posted_month", month_expr
            )
            draft.replace_partitions(billing.name, billing_df, "posted_month")

    rewritten_partitions = views.refresh_partitions(
        store, billing, platform.changes(billing), "posted_month", month_expr
    )
    markers_df = _create_literal_df(
        spark,
        "posted_month string",
        [{"posted_month": month} for month in rewritten_partitions],
    )
    combined_df = aligned_union(
        store.read(billing.name), markers_df.withColumn("marker", F.lit(True))
    )
    return combined_df.groupBy("posted_month").agg(
        (F.count("marker") > 0).alias("rewritten"),
        F.count_if(F.col("marker").isNull()).alias("row_count"),
        F.sum("o_amount").alias("total_amount"),
    )


def compute_portfolio_refresh(platform: ProcurementPlatform) -> refresh.RefreshResult:
    """Compute an incremental refresh of the portfolio view from the changes since the last refresh."""
    return refresh.refresh_view(
        platform.view(platform.portfolio), platform.changes(platform.portfolio)
    )


def _publish_and_read(out_dir: str | None, table_name: str, df: DataFrame) -> DataFrame:
    return (
        open_result_store(df.sparkSession, out_dir, table_name)
        .publish({table_name: df})
        .read(table_name)
    )


def _reports_to_df(spark: SparkSession, reports: list[views.ViewReport]) -> DataFrame:
    return _create_literal_df(
        spark, _REPORT_SCHEMA, [asdict(report) for report in reports]
    )


def _create_literal_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame from a JSON literal. Unlike ``createDataFrame``, this needs no Python workers."""
    parsed_rows = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
