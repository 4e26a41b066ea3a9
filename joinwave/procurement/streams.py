"""Structured Streaming jobs that consume the platform's change logs.

Each job processes all available log data and stops. Rerunning it with the same ``out_dir``
resumes from its checkpoint and processes only new log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinwave.plans.model import Workflow
from joinwave.procurement.platform import (
    CONTRACTS,
    LAST_REFRESH,
    PROJECTS,
    SPEND,
    SUPPLIERS,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources.scratch import releases_scratch
from joinwave.streaming.changes import (
    SEEDS_TABLE,
    VOLUME_TABLE,
    build_change_volume_writer,
    build_seed_keys_writer,
)
from joinwave.streaming.propagation import (
    AFFECTED_TABLE,
    JOINED_TABLE,
    build_affected_keys_writer,
    build_delta_join_writer,
    build_view_refresh_writer,
)
from joinwave.streaming.sinks import run_available_now

# Limit the bytes read from each log per micro-batch so that a large backlog is committed incrementally.
BATCH_LIMIT = {"maxBytesPerTrigger": str(16 * 1024**3)}


@releases_scratch
def stream_seed_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each key that changed since the last refresh exactly once."""
    store = open_result_store(spark, out_dir, "stream_seed_keys")
    run_available_now(
        build_seed_keys_writer(
            ProcurementPlatform(spark, data_dir).log_streams(**BATCH_LIMIT),
            LAST_REFRESH,
            store,
        )
    )
    return store.read(SEEDS_TABLE)


@releases_scratch
def stream_change_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count change log rows and distinct keys per module and day."""
    store = open_result_store(spark, out_dir, "stream_change_volume")
    run_available_now(
        build_change_volume_writer(
            ProcurementPlatform(spark, data_dir).log_streams(**BATCH_LIMIT), store
        )
    )
    return store.read(VOLUME_TABLE)


@releases_scratch
def stream_delta_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each spend object change event with the object's current amount and contract."""
    store = open_result_store(spark, out_dir, "stream_delta_join")
    [log] = ProcurementPlatform(spark, data_dir).log_streams([SPEND], **BATCH_LIMIT)
    columns = ["o_contract_id", "o_amount", "contract_id", "c_project_id", "c_status"]
    run_available_now(
        build_delta_join_writer(
            log,
            LAST_REFRESH,
            lambda: ProcurementPlatform(spark, data_dir).billing.mirrored(),
            columns,
            store,
        )
    )
    return store.read(JOINED_TABLE)


@releases_scratch
def stream_affected_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the contract and spend object keys affected by the changes processed so far."""
    store = open_result_store(spark, out_dir, "stream_affected_keys")
    logs = ProcurementPlatform(spark, data_dir).log_streams(
        [CONTRACTS, SPEND], **BATCH_LIMIT
    )
    run_available_now(
        build_affected_keys_writer(
            logs,
            LAST_REFRESH,
            lambda: Workflow(ProcurementPlatform(spark, data_dir).spending),
            store,
        )
    )
    return store.read(AFFECTED_TABLE)


@releases_scratch
def stream_refresh_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a copy of the portfolio view, refreshing it after each micro-batch."""
    platform = ProcurementPlatform(spark, data_dir)
    store = open_result_store(spark, out_dir, "stream_refresh_view")
    if "portfolio_view" not in store.latest():
        store.publish({"portfolio_view": platform.tables["portfolio_view"]})
    logs = platform.log_streams([PROJECTS, SUPPLIERS, CONTRACTS], **BATCH_LIMIT)
    run_available_now(
        build_view_refresh_writer(
            logs,
            LAST_REFRESH,
            lambda: [ProcurementPlatform(spark, data_dir).portfolio],
            store,
        )
    )
    return store.read("portfolio_view")
