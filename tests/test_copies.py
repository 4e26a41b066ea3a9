"""Tests for downstream replicas and history tables, checked against a sequential replay of versions."""

import random
from collections import Counter
from contextlib import nullcontext

import pytest

from joinwave.jobs import copies
from joinwave.settings import SMALL_TABLE_BYTES
from joinwave.sources.meter import measure
from joinwave.sources.scratch import write_scratch
from tests.helpers import (
    to_multiset,
    recorded_writes,
    settings,
    stopped_before_commit,
    table,
)

ROWS = [(key, value) for key in ("a", "A", None) for value in (1, None)]
CHANGES_SCHEMA = "version long, operation string, copies long, key string, value int"
VERSIONS = [1, 2, 4, 7, 8]

INITIAL_ROWS = [*ROWS[:4], ROWS[0], ("untouched", 0)]
_rng = random.Random(0)
VALID_CHANGES = [
    (
        _rng.choice(VERSIONS),
        _rng.choice(["delete", "insert"]),
        _rng.choice([1, 1, 2]),
        *_rng.choice(ROWS),
    )
    for _ in range(60)
]
# Synthetic invalid changes, mapped to their expected quarantine reasons.
INVALID_CHANGES = {
    (0, "insert", 1, "a", 1): "version is not positive",
    (1, "DELETE", 1, "a", 1): "unknown operation",
    (9, "insert", None, "a", 1): "copies is not positive",
}


def replay_versions_sequentially():
    snapshots = {0: Counter(INITIAL_ROWS)}
    missed_deletes = []
    for version in VERSIONS:
        op_counts = {"delete": Counter(), "insert": Counter()}
        for change_version, operation, count, *row in set(VALID_CHANGES):
            op_counts[operation][tuple(row)] += count * (change_version == version)
        previous = snapshots[max(snapshots)]
        missed_deletes += [
            (*row, version, count)
            for row, count in (op_counts["delete"] - previous).items()
        ]
        snapshots[version] = previous - op_counts["delete"] + op_counts["insert"]
    return snapshots, missed_deletes


def make_inputs(spark):
    return table(spark, "key string, value int", INITIAL_ROWS), table(
        spark, CHANGES_SCHEMA, [*VALID_CHANGES, *INVALID_CHANGES, *INVALID_CHANGES]
    )


def make_edge_case_inputs(spark):
    """Build synthetic inputs with nulls and duplicates, including two rows that differ only in null position."""
    rows = [("x", None), (None, "x"), (None, None), (None, None), ("", "")]
    changes = [
        (1, "delete", 3, "x", None),
        *[(2, "delete", 1, None, None)] * 2,
        (3, "insert", 1, "x", None),
    ]
    schema = "version int, operation string, copies int, a string, b string"
    return table(spark, "a string, b string", rows), table(
        spark, schema, [*changes, (None,) * 5]
    )


def count_source_scans(source_df, written_dfs):
    """Count the written DataFrames that read any input file of ``source_df``."""
    return sum(
        not set(source_df.inputFiles()).isdisjoint(df.inputFiles())
        for df in written_dfs
    )


def test_merge_applies_each_version_exactly_once(spark, store):
    (initial_df, changes_df), (snapshots, missed_deletes) = (
        make_inputs(spark),
        replay_versions_sequentially(),
    )
    copies.merge_changes(store, initial_df, changes_df.filter("version <= 3"))
    with stopped_before_commit():
        copies.merge_changes(store, initial_df, changes_df)
    assert to_multiset(copies.read_replica(store.latest())) == snapshots[2]

    merged = copies.merge_changes(store, initial_df, changes_df)
    assert (
        merged.state["applied"] == 8
        and to_multiset(copies.read_replica(merged)) == snapshots[8]
    )
    assert missed_deletes and to_multiset(
        merged.read(copies.MISSED_DELETES_TABLE)
    ) == to_multiset(missed_deletes)
    assert to_multiset(merged.read(copies.QUARANTINE_TABLE)) == to_multiset(
        (*row, reason) for row, reason in INVALID_CHANGES.items()
    )
    assert copies.merge_changes(store, initial_df, changes_df).number == merged.number


def test_merge_handles_nulls_and_duplicates(spark, store, any_size):
    merged = copies.merge_changes(store, *make_edge_case_inputs(spark))
    expected_report = [
        ("x", None, 1, 2),
        (None, "x", 1, 0),
        (None, None, 1, 0),
        ("", "", 1, 0),
    ]
    assert to_multiset(copies.build_merge_report(merged)) == to_multiset(
        expected_report
    )
    assert to_multiset(merged.read(copies.MISSED_DELETES_TABLE)) == to_multiset(
        [("x", None, 1, 2)]
    )
    assert to_multiset(merged.read(copies.QUARANTINE_TABLE)) == to_multiset(
        [(*[None] * 5, "version is not positive")]
    )


def test_replica_initializes_from_empty_inputs(spark, store):
    initial_df, changes_df = make_edge_case_inputs(spark)
    assert not to_multiset(
        copies.build_merge_report(
            copies.merge_changes(store, initial_df.limit(0), changes_df.limit(0))
        )
    )
    merged = copies.merge_changes(store, initial_df.limit(0), changes_df)
    assert to_multiset(copies.build_merge_report(merged)) == to_multiset(
        [("x", None, 1, 3), (None, None, 0, 1)]
    )


def test_merge_scans_replica_once(spark, store):
    with settings(spark, {SMALL_TABLE_BYTES.key: 0}), recorded_writes() as written_dfs:
        copies.merge_changes(store, *make_inputs(spark))
    assert (
        count_source_scans(store.version(1).read(copies.REPLICA_TABLE), written_dfs)
        == 1
    )


def test_fully_deleted_rows_are_written_only_for_missed_deletes(spark, store):
    initial_df = table(
        spark,
        "key string, value int",
        [("gone", 1), ("short", 1), ("stays", 1), ("stays", 1)],
    )
    deletes = [
        (1, "delete", 1, "gone", 1),
        (1, "delete", 3, "short", 1),
        (1, "delete", 1, "stays", 1),
    ]
    with recorded_writes() as written_dfs, pytest.MonkeyPatch.context() as patch:
        # Disable scratch cleanup so that intermediate results can be inspected afterwards.
        patch.setattr(copies, "scratch_scope", nullcontext)
        merged = copies.merge_changes(
            store, initial_df, table(spark, CHANGES_SCHEMA, deletes)
        )
    assert to_multiset(copies.build_merge_report(merged)) == to_multiset(
        [("short", 1, 0, 2), ("stays", 1, 1, 0)]
    )
    assert {
        row.key for df in written_dfs if "missed" in df.columns for row in df.collect()
    } == {"short", "stays"}


def test_history_extends_incrementally(spark, store):
    (initial_df, changes_df), (snapshots, _) = (
        make_inputs(spark),
        replay_versions_sequentially(),
    )
    copies.extend_history(store, initial_df, changes_df.filter("version <= 3"))
    history_df = copies.extend_history(
        store, initial_df.limit(0), changes_df.filter("version > 3")
    )
    for version, snapshot in snapshots.items():
        assert to_multiset(copies.snapshot_as_of(history_df, version)) == to_multiset(
            (*row, count) for row, count in snapshot.items()
        )
    intervals = history_df.collect()
    assert not {(*row[:3], row.valid_from) for row in intervals} & {
        (*row[:3], row.valid_to) for row in intervals
    }

    saved_version = store.latest().number
    assert (
        to_multiset(copies.extend_history(store, initial_df, changes_df))
        == to_multiset(intervals)
        and store.latest().number == saved_version
    )


def test_history_handles_nulls_and_duplicates(spark, store, any_size):
    history_df = copies.extend_history(store, *make_edge_case_inputs(spark))
    closed_intervals = [("x", None, 1, 0, 1), (None, None, 2, 0, 2)]
    open_intervals = [
        ("x", None, 1, 3, None),
        (None, "x", 1, 0, None),
        (None, None, 1, 2, None),
        ("", "", 1, 0, None),
    ]
    assert to_multiset(history_df) == to_multiset(closed_intervals + open_intervals)


def test_history_initializes_from_empty_inputs(spark, store):
    initial_df, changes_df = make_edge_case_inputs(spark)
    assert not to_multiset(
        copies.extend_history(store, initial_df.limit(0), changes_df.limit(0))
    )
    assert to_multiset(
        copies.extend_history(store, initial_df.limit(0), changes_df)
    ) == to_multiset([("x", None, 1, 3, None)])


def test_extend_history_scans_open_intervals_once(spark, store):
    with settings(spark, {SMALL_TABLE_BYTES.key: 0}), recorded_writes() as written_dfs:
        copies.extend_history(store, *make_inputs(spark))
    assert (
        count_source_scans(
            store.version(1).read(copies.OPEN_INTERVALS_TABLE), written_dfs
        )
        == 1
    )


def test_finding_latest_version_needs_no_extra_scan(spark, store):
    initial_df = table(spark, "key string", [("a",)])
    num_changes = 1000
    deletes_df = spark.range(num_changes).selectExpr(
        "id + 1 AS version", "'delete' AS operation", "1L AS copies", "'a' AS key"
    )
    changes_df = write_scratch(deletes_df)
    metrics = measure(
        spark, lambda: copies.extend_history(store, initial_df, changes_df)
    )
    assert store.latest().state["applied"] == num_changes
    # The changes are scanned three times: to compute net changes, find the affected rows, and apply the changes.
    assert metrics.input_rows // num_changes == 3


def test_history_does_not_advance_when_all_changes_are_invalid(spark, store):
    initial_df, _ = make_inputs(spark)
    copies.extend_history(
        store, initial_df, write_scratch(table(spark, CHANGES_SCHEMA, INVALID_CHANGES))
    )
    assert (store.latest().number, store.latest().state) == (1, {})
