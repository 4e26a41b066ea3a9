"""Test that every refresh strategy matches a full rebuild after random inserts, updates and deletes."""

from dataclasses import replace

import pytest

from joinwave import Link, Module, View, Workflow, affected_keys, refresh_view
from joinwave.errors import WorkflowError
from joinwave.operators.refresh import (
    impacted_rows,
    refresh_inner_view,
    refresh_pair_view,
    upsert,
)
from joinwave.plans.model import JOIN_TYPES
from tests import brute_force
from tests.brute_force import JOIN_TREES, Join, RandomScenario
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.helpers import (
    to_multiset,
    parametrize_concurrently,
    make_key_set,
    physical_plan,
    settings,
    make_small_portfolio,
    table,
)


def assert_refresh_equals_rebuild(spark, refresh, scenario):
    columns = brute_force.all_columns(scenario.tree)
    old_rows, new_rows = (
        brute_force.evaluate(scenario.tree, tables)
        for tables in (scenario.old, scenario.new)
    )
    result = refresh(
        View(
            scenario.link(spark),
            brute_force.make_string_table(spark, old_rows, columns),
        ),
        scenario.seed_set(spark),
    )

    retained_rows = to_multiset(result.kept)
    dropped_rows = to_multiset(result.dropped)
    assert retained_rows and dropped_rows
    assert retained_rows + dropped_rows == to_multiset(
        brute_force.as_tuples(old_rows, columns)
    )
    assert to_multiset(result.rows) == to_multiset(
        brute_force.as_tuples(new_rows, columns)
    )


def convert_to_inner_joins(tree):
    if isinstance(tree, str):
        return tree
    return replace(
        tree,
        left=convert_to_inner_joins(tree.left),
        right=convert_to_inner_joins(tree.right),
        how="inner",
    )


@parametrize_concurrently("shape", JOIN_TREES)
def test_refresh_matches_rebuild_for_every_join_tree(spark, shape):
    assert_refresh_equals_rebuild(
        spark, refresh_view, RandomScenario(JOIN_TREES[shape], seed=5)
    )


@parametrize_concurrently("shape", ["left_deep", "network"])
def test_refresh_matches_rebuild_when_keys_exceed_broadcast_threshold(
    spark, as_if_large, shape
):
    assert_refresh_equals_rebuild(
        spark, refresh_view, RandomScenario(JOIN_TREES[shape], seed=6)
    )


@parametrize_concurrently("shape", ["left_deep", "bushy", "across_modules"])
def test_refresh_propagates_to_leaf_modules_through_inner_joins(spark, shape):
    assert_refresh_equals_rebuild(
        spark,
        refresh_view,
        RandomScenario(convert_to_inner_joins(JOIN_TREES[shape]), seed=7),
    )


def test_bloom_filter_does_not_shuffle_module_rows(spark):
    link = make_small_portfolio(spark)
    affected = affected_keys(Workflow(link), make_key_set(spark, project=["p3"]))
    with settings(spark, NO_BROADCAST_SETTINGS):
        impacted_df = impacted_rows(
            link, affected, ["project_id", "supplier_id", "contract_id"]
        )
        assert "_page" not in physical_plan(impacted_df)
        assert to_multiset(impacted_df) == to_multiset([("p3", "s2", "c3")])


def test_refresh_inner_view_matches_rebuild(spark, any_size):
    assert_refresh_equals_rebuild(
        spark,
        refresh_inner_view,
        RandomScenario(convert_to_inner_joins(JOIN_TREES["bushy"]), seed=7),
    )


@parametrize_concurrently("how", JOIN_TYPES)
def test_refresh_pair_view_matches_rebuild(spark, how):
    assert_refresh_equals_rebuild(
        spark,
        refresh_pair_view,
        RandomScenario(Join("ab", "a", "b", "a_x=b_x a_y=b_y", how)),
    )


@pytest.mark.parametrize("refresh", [refresh_inner_view, refresh_pair_view])
def test_fast_paths_reject_views_that_require_propagation(spark, refresh):
    stored_df = table(
        spark, "project_id string, supplier_id string, contract_id string", []
    )
    with pytest.raises(WorkflowError, match="use refresh_view"):
        refresh(
            View(make_small_portfolio(spark), stored_df),
            make_key_set(spark, project=[]),
        )


def test_join_key_update_null_pads_previous_match_and_populates_new_column(spark):
    suppliers = Module(
        "supplier",
        table(spark, "supplier string", [("s1",), ("s2",), ("s4",)]),
        "supplier",
    )
    rows = [("p1", "s1", 10), ("p3", "s4", 30)]
    projects = Module(
        "project",
        table(spark, "project string, lead string, budget int", rows),
        "project",
    )
    link = Link("leads", suppliers, projects, [("supplier", "lead")], "left")
    stored_df = table(
        spark,
        "supplier string, project string",
        [("s1", "p1"), ("s2", "p3"), ("s4", None)],
    )

    result = refresh_view(
        View(link, stored_df, ["supplier", "project", "budget"]),
        make_key_set(spark, project=["p3"]),
    )
    assert to_multiset(result.rows) == to_multiset(
        [("s1", "p1", None), ("s2", None, None), ("s4", "p3", 30)]
    )
    assert to_multiset(result.changeset()) == to_multiset(
        [
            ("delete", 1, "s2", "p3", None),
            ("delete", 1, "s4", None, None),
            ("insert", 1, "s2", None, None),
            ("insert", 1, "s4", "p3", 30),
        ]
    )


def test_invalid_stored_rows_are_dropped_only_if_their_keys_are_affected(spark):
    # These rows are deliberately invalid: the left join never produces a contract without its project.
    rows = [(None, None, "c3"), (None, None, "c1"), (None, None, None)]
    stored_df = table(
        spark, "project_id string, supplier_id string, contract_id string", rows
    )
    result = refresh_view(
        View(make_small_portfolio(spark), stored_df),
        make_key_set(spark, project=["p3"]),
    )
    assert to_multiset(result.rows) == to_multiset(
        [("p3", "s2", "c3"), (None, None, "c1"), (None, None, None)]
    )


def test_upsert_inserts_updates_and_deletes_only_logged_keys(spark):
    target_df = table(
        spark, "value string, id int", [("stale", 1), ("old", 2), ("deleted", 3)]
    )
    source_rows = [(1, "unlogged", 0), (2, "new", 0), (2, "new", 0), (4, "inserted", 0)]
    module = Module(
        "m", table(spark, "id int, value string, other int", source_rows), "id"
    )
    merged_df = upsert(target_df, module, make_key_set(spark, m=[2, 3, 4]))
    assert to_multiset(merged_df) == to_multiset(
        [("stale", 1), ("new", 2), ("new", 2), ("inserted", 4)]
    )
