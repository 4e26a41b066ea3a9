"""Jobs that process the change logs by arrival time, including late-arriving rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from joinwave.jobs import schedule
from joinwave.operators.lateness import find_late_arrivals
from joinwave.procurement.platform import (
    LAST_REFRESH,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources.scratch import releases_scratch


@releases_scratch
def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
    overlap: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Refresh the stored portfolio as of ``run_time`` and return the run history.

    If ``run_time`` is omitted, catch up on all pending midnight runs.
    """
    platform = ProcurementPlatform(spark, data_dir)
    arrivals_df = platform.tables["log_arrivals"]
    store = open_result_store(spark, out_dir, "scheduled_refresh")
    schedule.init_schedule(
        store, platform.view(platform.portfolio), arrivals_df, LAST_REFRESH
    )
    if run_time is None:
        return schedule.run_nightly(store, platform.portfolio, arrivals_df, overlap)
    schedule.run_scheduled_refresh(
        store, platform.portfolio, arrivals_df, run_time, overlap
    )
    return store.read(schedule.RUN_TABLE)


@releases_scratch
def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late log rows that a nightly batch without overlap would miss, and the overlap each requires."""
    arrivals_df = ProcurementPlatform(spark, data_dir).tables["log_arrivals"]
    return find_late_arrivals(
        arrivals_df.select("module", "arrival_id", "pk", "update_ts", "arrived_ts")
    )
