"""Measure the input and shuffle volume of Spark jobs from their task metrics."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from joinwave.sources.scratch import create_scratch_folder

_TAG = "joinwave.meter"

# The Spark event log fields needed to identify tagged stages and read their task metrics.
_EVENT_SCHEMA = f"""
    Properties struct<`{_TAG}`: string>, `Stage Info` struct<`Stage ID`: long>, `Stage ID` long,
    `Task Metrics` struct<
        `Input Metrics`: struct<`Records Read`: long, `Bytes Read`: long>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: long>>"""


class JobMetrics(NamedTuple):
    """Elapsed time and I/O totals. Input metrics cover all scans, including those of intermediate results."""

    seconds: float
    input_rows: int
    input_bytes: int
    shuffled_bytes: int


def measure(spark: SparkSession, func: Callable[[], object]) -> JobMetrics:
    """Run ``func`` and collect its metrics from an event log in scratch storage. Excludes other threads' jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    log_dir = create_scratch_folder(spark, "events")
    scala_sc, jvm = sc._jsc.sc(), sc._jvm
    log_dir.create()
    try:
        conf = (
            scala_sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            tag,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.uri()),
            conf,
            scala_sc.hadoopConfiguration(),
        )
        listener.start()
        scala_sc.addSparkListener(listener)
        sc.setLocalProperty(_TAG, tag)
        try:
            start_time = time.perf_counter()
            func()
            elapsed_seconds = time.perf_counter() - start_time
            scala_sc.listenerBus().waitUntilEmpty()
        finally:
            sc.setLocalProperty(_TAG, None)
            scala_sc.removeSparkListener(listener)
            listener.stop()

        events_df = spark.read.schema(_EVENT_SCHEMA).json(log_dir.path)
        stages_df = events_df.filter(F.col("Properties")[_TAG] == tag).select(
            "`Stage Info`.*"
        )
        tasks_df = events_df.join(stages_df, "Stage ID", "left_semi").select(
            "`Task Metrics`.*"
        )
        totals = (
            tasks_df.select("`Input Metrics`.*", "`Shuffle Write Metrics`.*")
            .groupBy()
            .sum()
            .first()
        )
        return JobMetrics(elapsed_seconds, *(total or 0 for total in totals))
    finally:
        log_dir.remove()
