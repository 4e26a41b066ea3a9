"""Tests for row fingerprints, snapshot diffs, and key and change log audits."""

from datetime import UTC, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from joinwave import ChangeLog, Link, Module, View
from joinwave.errors import SchemaError
from joinwave.functions.fingerprints import plain_fingerprint, safe_fingerprint
from joinwave.operators import audit, diff, profile
from tests.helpers import (
    to_multiset,
    make_key_set,
    settings,
    make_small_portfolio,
    table,
)

SNAPSHOT_SCHEMA = "id int, a string, b string"
OLD_ROWS = [
    (1, "x", "y"),
    (2, "x", None),
    (3, "x", "y"),
    (3, "x", "y"),
    (4, "x", "y"),
    (None, "", "y"),
]
NEW_ROWS = [
    (1, "x", "y"),
    (2, None, "x"),
    (3, "x", "y"),
    (5, "x", "y"),
    (None, None, "y"),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    return table(spark, SNAPSHOT_SCHEMA, OLD_ROWS), table(
        spark, SNAPSHOT_SCHEMA, NEW_ROWS
    )


@pytest.fixture(scope="module")
def changed_view(spark):
    """Return a stale view whose project keys name their change type since it was materialized."""
    schema = "project string, lead string, name string"
    old = [
        (key, "s1", "a")
        for key in ("deleted", "repointed", "updated", "unchanged", "unchanged")
    ]
    new = [
        ("inserted", "s1", "a"),
        ("repointed", None, "a"),
        ("updated", "s1", None),
        ("unchanged", "s1", "a"),
    ]
    suppliers = Module(
        "supplier", table(spark, "supplier string", [("s1",)]), "supplier"
    )
    link = Link(
        "leads",
        Module("project", table(spark, schema, new), "project"),
        suppliers,
        [("lead", "supplier")],
    )
    return View(link, table(spark, schema, old).selectExpr("*", "lead AS supplier"))


def test_plain_fingerprint_skips_nulls_but_not_empty_strings(spark):
    df = table(
        spark,
        "a string, b string, c string, d decimal(14, 2)",
        [("é", None, "", Decimal(10_000_000))],
    )
    assert (
        df.select(plain_fingerprint(df.columns)).first()[0]
        == sha256("é||||10000000.00".encode()).hexdigest()
    )


def test_safe_fingerprint_is_unique_per_distinct_row(spark):
    values = [None, "", "-", "a", "|", "||", "a||", "1:a", "0:"]
    df = table(
        spark, "a string, b string", [(a, b) for a in values for b in values] * 2
    )
    assert set(to_multiset(df.select(safe_fingerprint(df.schema))).values()) == {2}


def test_safe_fingerprint_distinguishes_values_with_same_string_representation(spark):
    # Both instants are 02:30 local time in Berlin because of the DST transition.
    first = datetime(2023, 10, 29, 0, 30, tzinfo=UTC)
    second = datetime(2023, 10, 29, 1, 30, tzinfo=UTC)
    rows = [(first, ["a, b"]), (second, ["a, b"]), (first, ["a", "b"])]
    df = table(spark, "at timestamp, tags array<string>", rows)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert df.select(safe_fingerprint(df.schema)).distinct().count() == 3


def test_snapshot_diff_counts_duplicates_and_matches_null_keys(snapshots):
    assert to_multiset(diff.snapshot_diff(*snapshots, ["id"])) == to_multiset(
        [
            (1, 1, 1, "unchanged"),
            (2, 1, 1, "changed"),
            (3, 2, 1, "changed"),
            (4, 1, 0, "removed"),
            (5, 0, 1, "added"),
            (None, 1, 1, "changed"),
        ]
    )
    expected = [(2, 1, 1), (3, 1, 0), (4, 1, 0), (5, 0, 1), (None, 1, 1)]
    assert to_multiset(diff.find_mismatches(*snapshots, ["id"])) == to_multiset(
        expected
    )


def test_apply_changeset_reproduces_target_snapshot_in_both_directions(
    snapshots, any_size
):
    old, new = snapshots
    duplicated = new.union(new)
    assert to_multiset(
        diff.apply_changeset(old, diff.changeset(old, duplicated))
    ) == to_multiset(duplicated)
    assert to_multiset(
        diff.apply_changeset(duplicated, diff.changeset(duplicated, old))
    ) == to_multiset(old)


def test_column_drift_compares_value_sets_per_column(snapshots, any_size):
    assert to_multiset(diff.column_drift(*snapshots, ["id"])) == to_multiset(
        [("a", 4, 2), ("b", 4, 1)]
    )


def test_hash_comparison_joins_duplicate_keys_and_leaves_null_keys_unmatched(
    snapshots, any_size
):
    pairs = diff.hash_comparison(*snapshots, "id").selectExpr(
        "id_old", "id", "hashkey_old = hashkey"
    )
    unmatched = [
        (4, None, None),
        (None, 5, None),
        (None, None, None),
        (None, None, None),
    ]
    assert to_multiset(pairs) == to_multiset(
        [(1, 1, True), (2, 2, True), (3, 3, True), (3, 3, True), *unmatched]
    )


def test_comparisons_raise_when_old_snapshot_is_missing_column(snapshots):
    old, new = snapshots
    with pytest.raises(SchemaError, match="lacks column.*b"):
        diff.snapshot_diff(old.drop("b"), new, ["id"])
    with pytest.raises(SchemaError, match="lacks column.*b"):
        diff.hash_comparison(old.drop("b"), new, "id")


def test_classifies_each_change_type(spark, changed_view):
    change_types = [
        "unknown",
        "inserted",
        "deleted",
        "repointed",
        "updated",
        "unchanged",
    ]
    result = audit.classify_changes(
        changed_view, changed_view.link.left, make_key_set(spark, project=change_types)
    )
    assert to_multiset(result) == to_multiset(
        ("project", change_type, change_type) for change_type in change_types
    )


def test_finds_changes_without_valid_log_entry(spark, changed_view, any_size):
    cutoff = datetime(2023, 7, 1)
    before_cutoff = datetime(2023, 6, 1)
    rows = [
        ("repointed", cutoff),
        ("updated", before_cutoff),
        ("deleted", None),
        ("deleted", None),
    ]
    log = ChangeLog(
        "project",
        table(spark, "project string, update_ts timestamp_ntz", rows),
        "project",
    )
    assert to_multiset(
        audit.find_unlogged_changes(
            changed_view, changed_view.link.left, log, cutoff
        ).drop("module")
    ) == to_multiset(
        [
            ("inserted", "inserted", None, 0),
            ("updated", "updated", before_cutoff, 0),
            ("deleted", "deleted", None, 2),
        ]
    )


def test_repeated_keys_distinguishes_exact_duplicates_from_conflicts(spark, any_size):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, ""), (3, None), (3, None)]
    duplicate_keys = audit.repeated_keys(
        Module("m", table(spark, "id int, value string", rows), "id")
    )
    assert to_multiset(duplicate_keys) == to_multiset(
        [("m", "2", 2, 1), ("m", "3", 3, 2)]
    )


def test_reports_deleted_keys_and_dangling_references(spark, any_size):
    projects, _, contracts = make_small_portfolio(spark).modules
    foreign_keys = [audit.ForeignKey(contracts, "c_project", projects)]
    ts = datetime(2023, 7, 1)
    log_df = table(
        spark,
        "id string, update_ts timestamp_ntz",
        [("p1", ts), ("p8", ts), ("p9", ts), (None, ts)],
    )
    missing_keys = audit.find_missing_logged_keys(
        projects, ChangeLog("project", log_df, "id"), foreign_keys
    )
    assert to_multiset(missing_keys) == to_multiset(
        [("project", "p8", ts, 0), ("project", "p9", ts, 1)]
    )
    assert to_multiset(audit.find_dangling_references(foreign_keys)) == to_multiset(
        [("c_project", "p9", 1)]
    )


def test_join_fanout_does_not_match_null_keys(spark):
    left = Module(
        "left", table(spark, "id int, a int", [(1, 7), (2, 7), (3, None), (4, 8)]), "id"
    )
    right = Module(
        "right",
        table(spark, "no int, b int", [(1, 7), (2, 7), (3, 7), (4, None)]),
        "no",
    )
    assert to_multiset(
        profile.join_fanout(Link("pairs", left, right, [("a", "b")]))
    ) == to_multiset([("pairs", 6, 2, 1, 3, 2)])


def test_reports_include_row_for_empty_module(spark):
    empty = Module("empty", table(spark, "id int", []), "id")
    seed_keys = make_key_set(spark, empty=[1])
    assert to_multiset(profile.profile_keys("empty", empty.rows, "id")) == to_multiset(
        [("empty", 0, 0, 0)]
    )
    assert to_multiset(
        profile.compute_prefilter_stats([empty], seed_keys)
    ) == to_multiset([("empty", 1, 1)])
    assert to_multiset(profile.build_savings_report([empty], seed_keys)) == to_multiset(
        [("empty", 0, 0, None)]
    )
