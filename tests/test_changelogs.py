"""Tests for change logs and the tables derived from them."""

from datetime import date, datetime, timedelta

import pytest

from joinwave import ChangeLog
from joinwave.errors import SchemaError
from joinwave.jobs.logs import load_change_logs, merge_latest_changes
from joinwave.sources.changelogs import get_changes_since, seed_keys, get_valid_changes
from tests.helpers import to_multiset, physical_plan, settings, table

CUTOFF = datetime(2023, 7, 1)
JUST_BEFORE = CUTOFF - timedelta(microseconds=1)
NEXT_DAY = CUTOFF + timedelta(days=1)

ROWS = [
    (1, JUST_BEFORE),
    (2, CUTOFF),
    (2, CUTOFF),
    (3, NEXT_DAY),
    (None, CUTOFF),
    (4, None),
]


def log(spark, rows=ROWS):
    return ChangeLog(
        "orders", table(spark, "id bigint, at timestamp_ntz", rows), "id", "at"
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_time_window_includes_start_and_excludes_end(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert to_multiset(
            get_changes_since([log(spark)], CUTOFF).select("pk")
        ) == to_multiset([("2",), ("2",), ("3",), (None,)])
        assert to_multiset(seed_keys([log(spark)], CUTOFF, NEXT_DAY)) == to_multiset(
            [("orders", "2")]
        )


@pytest.mark.parametrize(
    "schema", ["id bigint, at string", "id bigint", "id array<int>, at timestamp"]
)
def test_change_log_requires_scalar_key_and_timestamp(spark, schema):
    with pytest.raises(SchemaError, match="change log of orders"):
        ChangeLog("orders", table(spark, schema, []), "id", "at")


def test_cutoff_filter_is_pushed_down_to_scan(spark, data_root):
    log_df = spark.read.parquet(str(data_root / "sf0.001" / "spend_log.parquet"))
    plan = physical_plan(
        get_changes_since([ChangeLog("spend", log_df, "objectcode")], CUTOFF)
    )
    assert "GreaterThanOrEqual(update_ts,2023-07-01" in plan


def test_load_quarantines_incomplete_rows_and_is_idempotent(spark, store):
    for _ in range(2):
        report = load_change_logs(store, [log(spark)])
        assert to_multiset(report.drop("module")) == to_multiset(
            [
                (date(2023, 6, 30), 1, 0, 0),
                (date(2023, 7, 1), 1, 1, 1),
                (date(2023, 7, 2), 1, 0, 0),
                (None, 0, 0, 1),
            ]
        )
        assert to_multiset(store.read("changes").select("pk")) == to_multiset(
            [("1",), ("2",), ("3",)]
        )
        quarantine = store.read("quarantine").select("pk", "reason", "copies")
        assert to_multiset(quarantine) == to_multiset(
            [(None, "missing_key", 1), ("4", "missing_time", 1)]
        )


def test_incremental_load_overwrites_only_affected_date_partitions(spark, store):
    load_change_logs(store, [log(spark)])
    before = store.latest()
    load_change_logs(store, [log(spark, [(3, NEXT_DAY), (5, NEXT_DAY)])])
    after = store.latest()
    assert after.paths("changes", ["2023-07-01"]) == before.paths(
        "changes", ["2023-07-01"]
    )
    assert to_multiset(
        after.read("changes", ["2023-07-02"]).select("pk")
    ) == to_multiset([("3",), ("5",)])


def test_merge_keeps_latest_timestamp_per_key(spark, store):
    merge_latest_changes(store, get_valid_changes([log(spark)]))
    updates = get_valid_changes([log(spark, [(2, NEXT_DAY), (3, CUTOFF), (5, CUTOFF)])])
    merged = merge_latest_changes(store, updates).drop("module")
    assert to_multiset(merged) == to_multiset(
        [
            ("1", JUST_BEFORE, "kept"),
            ("2", NEXT_DAY, "updated"),
            ("3", NEXT_DAY, "updated"),
            ("5", CUTOFF, "inserted"),
        ]
    )
    assert to_multiset(
        merge_latest_changes(store, updates).select("pk", "last_ts")
    ) == to_multiset(merged.select("pk", "last_ts"))
