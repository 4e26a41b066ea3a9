"""Benchmark an incremental refresh against a full rebuild of the same view."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinwave.functions.columns import estimate_row_bytes
from joinwave.operators.impact import affected_keys_for_views
from joinwave.operators.joins import filter_source_columns, evaluate
from joinwave.operators.keysets import KeySet
from joinwave.operators.merge import aligned_union
from joinwave.operators.refresh import replace_affected
from joinwave.plans.model import View
from joinwave.sources.changelogs import ChangeLog, get_valid_changes
from joinwave.sources.meter import JobMetrics, measure
from joinwave.sources.scratch import scratch_scope
from joinwave.sources.store import ResultStore

TIMING_TABLE = "timing"


def benchmark_refresh(
    store: ResultStore, view: View, logs: Sequence[ChangeLog], since: datetime
) -> DataFrame:
    """Write the view with each method, to the tables ``rebuild`` and ``refresh``, and compare their metrics.

    Returns one row per ``method`` with its wall time in ``seconds`` (including reading the change logs);
    the task metrics ``input_rows``, ``input_bytes`` and ``shuffled_bytes``; the module rows fed into its
    final joins (``joined_rows`` and uncompressed ``joined_bytes``); and its ``result_rows``. Each method
    runs once before and once after the other, and the faster run is reported.
    """
    modules = view.link.modules
    module_dfs = [
        evaluate(
            module,
            filter_source_columns(module, [*view.columns, *view.link.join_columns]),
        )
        for module in modules
    ]
    affected_key_sets: list[KeySet] = []

    def rebuild() -> None:
        store.publish({"rebuild": evaluate(view.link, view.columns)})

    def refresh() -> None:
        seed_keys = KeySet.pin(
            get_valid_changes(logs, since), [module.name for module in modules]
        )
        affected_key_sets.append(affected_keys_for_views([view], seed_keys))
        store.publish({"refresh": replace_affected(view, affected_key_sets[-1]).rows})

    with scratch_scope(store.spark):
        first_refresh, *rebuilds, last_refresh = (
            measure(store.spark, job) for job in (refresh, rebuild, rebuild, refresh)
        )
        affected_dfs = [
            affected_key_sets[-1].restrict(df, module)
            for df, module in zip(module_dfs, modules)
        ]
        report_df = aligned_union(
            _build_timing_report(
                "rebuild", min(rebuilds), module_dfs, store.read("rebuild")
            ),
            _build_timing_report(
                "refresh",
                min(first_refresh, last_refresh),
                affected_dfs,
                store.read("refresh"),
            ),
        )
        return store.publish({TIMING_TABLE: report_df}).read(TIMING_TABLE)


def _build_timing_report(
    method: str, metrics: JobMetrics, join_inputs: list[DataFrame], result_df: DataFrame
) -> DataFrame:
    tagged_df = aligned_union(
        *[
            df.select(estimate_row_bytes(df.schema).alias("joined"))
            for df in join_inputs
        ],
        result_df.select(F.lit(True).alias("result")),
    )
    return tagged_df.agg(
        F.lit(method).alias("method"),
        F.lit(metrics.seconds).alias("seconds"),
        *[
            F.lit(getattr(metrics, name)).cast("long").alias(name)
            for name in metrics._fields[1:]
        ],
        F.count("joined").alias("joined_rows"),
        F.zeroifnull(F.sum("joined")).alias("joined_bytes"),
        F.count("result").alias("result_rows"),
    )
