"""Tests for result stores and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from joinwave import FolderTables, ResultStore, scratch_scope
from joinwave.concurrency import run_concurrently
from joinwave.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from joinwave.settings import BROADCAST_BYTES, SMALL_TABLE_BYTES
from joinwave.sources.scratch import materialize, get_shared_folder, write_scratch
from tests.helpers import to_multiset, physical_plan, settings, table


def numbers(spark, *values):
    return table(spark, "n int", [(value,) for value in values])


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_publish_replaces_table_and_preserves_other_tables_and_old_versions(
    spark, store
):
    first_version = store.publish(
        {"a": numbers(spark, 1), 'odd, "name".x': numbers(spark, 2)}, cutoff="first"
    )
    store.publish({"a": store.read("a").selectExpr("n + 10 AS n")})

    latest_version = ResultStore(spark.newSession(), store.root.path).latest()
    assert to_multiset(latest_version.read("a")) == to_multiset([(11,)])
    assert to_multiset(latest_version.read('odd, "name".x')) == to_multiset([(2,)])
    assert latest_version.state == {"cutoff": "first"}
    assert to_multiset(store.version(first_version.number).read("a")) == to_multiset(
        [(1,)]
    )
    assert store.unused_paths(keep_versions=1) == first_version.paths("a")


def test_publish_is_atomic_on_write_failure(spark, store):
    store.publish({"a": numbers(spark, 1)})
    failing_df = spark.range(1).selectExpr("CAST(raise_error('stopped') AS int) AS n")
    with pytest.raises(PySparkException):
        store.publish({"a": numbers(spark, 2), "b": failing_df})
    assert store.latest().names == ["a"]
    assert to_multiset(store.read("a")) == to_multiset([(1,)])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.next_version() as pending:
        pending.replace("a", numbers(spark, 1))
        store.publish({"a": numbers(spark, 2)})
    assert to_multiset(store.read("a")) == to_multiset([(2,)])


def test_partition_values_allow_nulls_empty_strings_and_special_characters(
    spark, store
):
    rows = [(None, 1), ("", 2), ("a/b=c", 3), ("x", 4), ("gone", 5)]
    with store.next_version() as pending:
        pending.replace_partitions(
            "t", table(spark, "part string, n int", rows), "part"
        )
    with store.next_version() as pending:
        pending.replace_partitions(
            "t", table(spark, "part string, n int", [("", 9)]), "part", emptied=["gone"]
        )
    assert to_multiset(store.read("t")) == to_multiset(
        [(None, 1), ("", 9), ("a/b=c", 3), ("x", 4)]
    )
    assert to_multiset(
        store.latest().read("t", [None, "a/b=c", "gone"]).select("n")
    ) == to_multiset([(1,), (3,)])


@pytest.mark.parametrize(
    "limits", [{}, {SMALL_TABLE_BYTES.key: 0}, {BROADCAST_BYTES.key: 0}]
)
def test_positional_and_hash_based_patches_can_be_interleaved(spark, store, limits):
    expected_df = spark.range(0, 5000, 1, 2).selectExpr(
        "int(nullif(id % 3000, 0)) AS n"
    )
    store.publish({"t": expected_df})
    for condition, by_position in (
        ("n = 4", False),
        ("n % 2 = 0", True),
        ("n = 5", False),
        ("n IS NULL OR n < 4", True),
    ):
        should_drop = F.expr(f"coalesce({condition}, false)")
        added_df = numbers(spark, None, 3, 4, 4)
        with settings(spark, limits), store.next_version() as pending:
            current_df = (
                pending.read_with_places("t") if by_position else pending.read("t")
            )
            counts = pending.patch(
                "t",
                current_df.filter(~should_drop),
                current_df.filter(should_drop),
                added_df,
                ["n"],
            )
        assert counts == (expected_df.filter(should_drop).count(), 4)
        assert to_multiset(store.version(pending.number - 1).read("t")) == to_multiset(
            expected_df
        )
        expected_df = expected_df.filter(~should_drop).union(added_df)
        assert to_multiset(store.read("t")) == to_multiset(expected_df)
    assert {str(file.parent) for file in get_input_files(store.read("t"))}.isdisjoint(
        store.unused_paths(keep_versions=1)
    )


def test_positional_patches_are_compacted_above_patch_limit(spark, store, monkeypatch):
    monkeypatch.setattr("joinwave.sources.store._MOST_PATCHES", 2)
    store.publish({"t": numbers(spark, 1, 3)})
    for value, expected_folder_count in (1, 2), (2, 3), (3, 1):
        with store.next_version() as pending:
            df = pending.read_with_places("t")
            pending.patch(
                "t",
                df.filter(f"n != {value}"),
                df.filter(f"n = {value}"),
                numbers(spark, -value),
                ["n"],
            )
        assert len(store.latest().paths("t")) == expected_folder_count
    assert to_multiset(store.read("t")) == to_multiset([(-1,), (-2,), (-3,)])


def test_declared_table_is_empty_until_rows_are_appended(spark, store):
    store.declare("t", numbers(spark).schema)
    assert store.read("t").collect() == []
    for value in 1, 2:
        with store.next_version() as pending:
            pending.append("t", numbers(spark, value))
    store.declare("t", numbers(spark).schema)
    store.latest().register_views(prefix="result_")
    assert to_multiset(spark.sql("SELECT n FROM result_t")) == to_multiset([(1,), (2,)])


def test_missing_table_error_includes_table_name(spark, store, tmp_path):
    with pytest.raises(MissingTableError, match="orders"):
        store.read("orders")
    with pytest.raises(MissingTableError, match="orders"):
        FolderTables(spark, str(tmp_path))["orders"]


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = get_input_files(write_scratch(numbers(spark, 1)))
    with scratch_scope(spark):
        scratch_dfs = run_concurrently(
            spark, write_scratch, [numbers(spark, 2), numbers(spark, 3)]
        )
        scoped_files = [file for df in scratch_dfs for file in get_input_files(df)]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in scoped_files + unscoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (1000, False)])
def test_materialized_table_is_broadcast_only_within_size_limit(
    spark, limit, broadcast
):
    materialized = materialize(
        table(spark, "id bigint, text string", [(1, "x" * 2000), (2, None)])
    )
    assert materialized.count == 2
    with settings(
        spark, {BROADCAST_BYTES.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            "BroadcastHashJoin"
            in physical_plan(spark.range(9).join(materialized.for_join(), "id"))
        ) == broadcast
