"""Scheduled incremental refreshes of a stored view, each resuming from the previous run's view and watermark."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joinwave.errors import ConfigurationError
from joinwave.jobs.batches import day_window
from joinwave.jobs.views import patch_view
from joinwave.operators.impact import affected_keys_for_views
from joinwave.operators.keysets import KeySet
from joinwave.operators.refresh import RefreshResult, refresh_view, replace_affected
from joinwave.plans.model import Link, View
from joinwave.sources.changelogs import ChangeLog, get_valid_changes
from joinwave.sources.scratch import scratch_scope
from joinwave.sources.store import ResultStore

RUN_TABLE = "runs"
MISSED_TABLE = "missed_log_rows"

_DAY = timedelta(days=1)

_RUN_SCHEMA = """run_ts timestamp_ntz, seed_keys bigint, affected_keys bigint,
    dropped_rows bigint, added_rows bigint, view_rows bigint"""


def init_schedule(
    store: ResultStore, view: View, arrivals: DataFrame, watermark: datetime
) -> None:
    """Store a view that is current as of ``watermark`` for ``run_scheduled_refresh``. No-op if it already exists."""
    if view.name not in store.latest():
        with store.next_version() as draft:
            draft.state.update(
                cutoff=watermark.isoformat(),
                view_rows=draft.replace(view.name, view.stored).count(),
            )
            draft.clear(RUN_TABLE, StructType.fromDDL(_RUN_SCHEMA))
            draft.clear(MISSED_TABLE, arrivals.schema)


def run_scheduled_refresh(
    store: ResultStore,
    link: Link,
    arrivals: DataFrame,
    run_time: datetime,
    overlap: timedelta,
) -> None:
    """Refresh the stored view from log rows that arrived before ``run_time`` and advance the watermark to it.

    ``arrivals`` has ``module``, ``pk``, ``update_ts`` and ``arrived_ts``. Seeds are the keys with an event time at
    or after the watermark minus ``overlap``; refreshing a key is idempotent. Rows that arrived since the watermark
    with an older event time are appended to ``missed_log_rows``, and runs with seeds are recorded in ``runs``.
    All writes are committed as one version. A run at or before the watermark is already complete and is a no-op.
    """
    watermark = get_watermark(store)
    if run_time <= watermark:
        return
    arrived_rows = _filter_valid_arrivals(arrivals, link).filter(
        F.col("arrived_ts") < _timestamp_lit(run_time)
    )
    within_lookback = F.col("update_ts") >= _timestamp_lit(watermark - overlap)

    with scratch_scope(store.spark), store.next_version() as draft:
        draft.state["cutoff"] = run_time.isoformat()
        draft.append(
            MISSED_TABLE,
            arrived_rows.filter(
                (F.col("arrived_ts") >= _timestamp_lit(watermark)) & ~within_lookback
            ),
        )
        changes = arrived_rows.filter(
            within_lookback & (F.col("update_ts") < _timestamp_lit(run_time))
        )
        seeds = KeySet.pin(changes, [module.name for module in link.modules])
        if any(seeds.counts.values()):
            view = View(link, draft.read(link.name))
            affected_keys = affected_keys_for_views([view], seeds)
            dropped_count, added_count = patch_view(
                draft, view, replace_affected(view, affected_keys)
            )
            draft.state["view_rows"] += added_count - dropped_count
            metrics = (
                sum(seeds.counts.values()),
                sum(affected_keys.counts.values()),
                dropped_count,
                added_count,
                draft.state["view_rows"],
            )
            run_record = store.spark.range(1, numPartitions=1).select(
                _timestamp_lit(run_time), *map(_long_lit, metrics)
            )
            draft.append(
                RUN_TABLE, run_record.toDF(*StructType.fromDDL(_RUN_SCHEMA).names)
            )


def run_nightly(
    store: ResultStore, link: Link, arrivals: DataFrame, overlap: timedelta
) -> DataFrame:
    """Call ``run_scheduled_refresh`` for each midnight until all arrivals are processed, and return ``runs``.

    Runs without seeds only record missed rows and advance the watermark, so consecutive ones share one version.
    """
    valid_arrivals = _filter_valid_arrivals(arrivals, link)

    def advance_past_empty_runs(until: datetime) -> None:
        if (watermark := get_watermark(store)) < until:
            arrived_rows = valid_arrivals.filter(
                (F.col("arrived_ts") >= _timestamp_lit(watermark))
                & (F.col("arrived_ts") < _timestamp_lit(until))
            )
            watermark_at_arrival = F.to_date("arrived_ts").cast("timestamp_ntz")
            with store.next_version() as draft:
                draft.append(
                    MISSED_TABLE,
                    arrived_rows.filter(
                        F.col("update_ts") < watermark_at_arrival - F.lit(overlap)
                    ),
                )
                draft.state["cutoff"] = until.isoformat()

    # Collect only dates to the driver. Use ordinals because adding a day to a sentinel date can overflow.
    days = valid_arrivals.selectExpr(
        "date(update_ts) AS stamped", "date(arrived_ts) AS came"
    )
    arrival_ranges = days.groupBy("stamped").agg(F.min("came"), F.max("came")).collect()
    run_ordinals = {
        ordinal
        for event_day, first_arrival, _ in arrival_ranges
        for ordinal in range(
            max(event_day, first_arrival).toordinal() + 1,
            event_day.toordinal() + 2 + math.ceil(overlap / _DAY),
        )
    }
    for ordinal in sorted(
        ordinal for ordinal in run_ordinals if ordinal <= date.max.toordinal()
    ):
        advance_past_empty_runs(datetime.fromordinal(ordinal) - _DAY)
        run_scheduled_refresh(
            store, link, arrivals, datetime.fromordinal(ordinal), overlap
        )
    if arrival_ranges:
        advance_past_empty_runs(
            day_window(max(last_arrival for *_, last_arrival in arrival_ranges))[1]
        )
    return store.read(RUN_TABLE)


def backfill_daily(
    store: ResultStore,
    get_link_as_of: Callable[[date], Link],
    logs: Sequence[ChangeLog],
    since: datetime,
    refresh: Callable[[View, KeySet], RefreshResult] = refresh_view,
) -> None:
    """Patch a stored view for each day with log rows, using end-of-day module snapshots from ``get_link_as_of``.

    Each day is committed as one version with its watermark, so a restart resumes after the last completed day.
    """
    watermark = get_watermark(store, since)
    days = (
        get_valid_changes(logs, watermark)
        .select(F.to_date("update_ts").alias("day"))
        .distinct()
    )
    for day in sorted(row.day for row in days.collect()):
        start, end = day_window(day)
        with scratch_scope(store.spark), store.next_version() as draft:
            link = get_link_as_of(day)
            view = View(link, draft.read(link.name))
            seeds = KeySet.pin(
                get_valid_changes(logs, max(start, watermark), end),
                [log.module for log in logs],
            )
            patch_view(draft, view, refresh(view, seeds))
            draft.state["cutoff"] = end.isoformat()


def get_watermark(store: ResultStore, default: datetime | None = None) -> datetime:
    """Return the timestamp up to which the store's views have been refreshed."""
    saved_watermark = store.latest().state.get("cutoff")
    if not (saved_watermark or default):
        raise ConfigurationError(
            f"{store.root.path} has no cutoff; call start_schedule first"
        )
    return datetime.fromisoformat(saved_watermark) if saved_watermark else default


def _filter_valid_arrivals(arrivals: DataFrame, link: Link) -> DataFrame:
    is_link_module = F.col("module").isin([module.name for module in link.modules])
    return arrivals.filter(is_link_module).dropna(
        subset=["pk", "update_ts", "arrived_ts"]
    )


def _timestamp_lit(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def _long_lit(number: int) -> Column:
    return F.lit(number).cast("long")
