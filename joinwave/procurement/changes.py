"""Jobs that query, load and upsert the platform's change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinwave.jobs.logs import load_change_logs, merge_latest_changes
from joinwave.procurement.platform import (
    LAST_REFRESH,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources import changelogs
from joinwave.sources.scratch import releases_scratch


@releases_scratch
def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all four change logs into a single change feed."""
    return changelogs.build_change_feed(ProcurementPlatform(spark, data_dir).logs())


@releases_scratch
def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log rows since the last refresh."""
    return changelogs.get_changes_since(
        ProcurementPlatform(spark, data_dir).logs(), LAST_REFRESH
    )


@releases_scratch
def seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys that changed since the last refresh."""
    return changelogs.seed_keys(
        ProcurementPlatform(spark, data_dir).logs(), LAST_REFRESH
    )


@releases_scratch
def change_log_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the change logs into a table partitioned by day and count loaded, duplicate and rejected rows."""
    return load_change_logs(
        open_result_store(spark, out_dir, "change_log_load"),
        ProcurementPlatform(spark, data_dir).logs(),
    )


@releases_scratch
def change_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each key's latest change since the last refresh.

    An empty store is first initialized with each key's latest change before that refresh.
    """
    logs = ProcurementPlatform(spark, data_dir).logs()
    store = open_result_store(spark, out_dir, "change_log_upsert")
    if not store.version_numbers():
        merge_latest_changes(
            store, changelogs.get_valid_changes(logs, until=LAST_REFRESH)
        )
    return merge_latest_changes(
        store, changelogs.get_valid_changes(logs, since=LAST_REFRESH)
    )
