"""Exactly-once streaming sinks for a result store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from joinwave.sources.scratch import materialize, scratch_scope
from joinwave.sources.store import PendingVersion, ResultStore


def build_checkpointed_writer(
    stream: DataFrame, store: ResultStore
) -> DataStreamWriter:
    """Build a writer that checkpoints inside the store, so the checkpoint stays with the data."""
    return stream.writeStream.option(
        "checkpointLocation", (store.root / "checkpoint").path
    )


def build_versioned_writer(
    stream: DataFrame,
    store: ResultStore,
    process_batch: Callable[[DataFrame, PendingVersion], object],
) -> DataStreamWriter:
    """Build a writer that commits each non-empty micro-batch as one version of the store.

    Each version records its batch ID, so a batch that Spark replays after a restart is skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Even a replayed batch must be fully consumed, since that rebuilds the streaming state.
            materialized = materialize(batch_df)
            if materialized.count and batch_id > store.latest().state.get(
                "batch_id", -1
            ):
                with store.next_version() as pending:
                    process_batch(materialized.rows, pending)
                    pending.state["batch_id"] = batch_id

    return build_checkpointed_writer(stream, store).foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, respecting the sources' batch size limits, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
