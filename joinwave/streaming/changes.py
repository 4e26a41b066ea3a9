"""Streaming queries that read only change logs.

Log rows can arrive weeks late and must still be processed, so neither stream has a watermark. Their
state has one entry per distinct key, or key and day; use the RocksDB state store and start a new
stream, with a later cutoff, after each full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from joinwave.sources.changelogs import ChangeLog, seed_keys, get_valid_changes
from joinwave.sources.store import ResultStore
from joinwave.streaming.sinks import build_checkpointed_writer, build_versioned_writer

SEEDS_TABLE = "seed_keys"
VOLUME_TABLE = "change_volume"


def build_seed_keys_writer(
    logs: Iterable[ChangeLog], since: datetime, store: ResultStore
) -> DataStreamWriter:
    """Build a writer that appends the deduplicated keys logged at or after ``since`` to ``seed_keys``."""
    keys = seed_keys(logs, since)
    store.declare(SEEDS_TABLE, keys.schema)
    return build_versioned_writer(
        keys, store, lambda batch_df, pending: pending.append(SEEDS_TABLE, batch_df)
    )


def build_change_volume_writer(
    logs: Iterable[ChangeLog], store: ResultStore, since: datetime | None = None
) -> DataStreamWriter:
    """Build a writer for ``change_volume``: counts of ``log_rows`` and distinct ``changed_keys`` per module and day."""
    changes = get_valid_changes(logs, since).select(
        "module", F.to_date("update_ts").alias("change_day"), "pk"
    )
    # Streaming does not support distinct aggregations, so deduplicate first and count the rows.
    distinct_changes = changes.distinct().withColumn("is_first", F.lit(True))
    all_changes = changes.withColumn("is_first", F.lit(False))
    volume = (
        distinct_changes.unionByName(all_changes)
        .groupBy("module", "change_day")
        .agg(
            F.count_if(~F.col("is_first")).alias("log_rows"),
            F.count_if("is_first").alias("changed_keys"),
        )
    )
    store.declare(VOLUME_TABLE, volume.schema)
    writer = build_checkpointed_writer(volume, store).outputMode("complete")
    return writer.foreachBatch(lambda totals, _: store.publish({VOLUME_TABLE: totals}))
