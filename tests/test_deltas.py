"""Tests for deltas (directly affected rows) and related set operations."""

import pytest

from joinwave import KeySet, Workflow
from joinwave.errors import SchemaError
from joinwave.operators.deltas import (
    LinkDeltas,
    delta_join,
    lookup_changed_rows,
    propagate_once,
)
from joinwave.operators.keysets import accumulate_keys
from joinwave.operators.merge import aligned_union, merge_distinct
from joinwave.settings import BROADCAST_BYTES
from tests import brute_force
from tests.helpers import (
    to_multiset,
    parametrize_concurrently,
    make_key_set,
    settings,
    make_small_portfolio,
    table,
)


def test_lookup_keeps_unmatched_keys_and_prefers_delta_columns_on_conflict(
    spark, any_size
):
    changed_df = table(spark, "id int, note string", [(1, "logged"), (9, "logged")])
    source_df = table(
        spark,
        "amount int, order_id int, note string",
        [(10, 1, "x"), (11, 1, "y"), (20, 2, "z")],
    )
    result_df = lookup_changed_rows(changed_df, source_df, "id", table_key="order_id")
    assert result_df.columns == ["id", "note", "amount", "order_id"]
    assert to_multiset(result_df) == to_multiset(
        [(1, "logged", 10, 1), (1, "logged", 11, 1), (9, "logged", None, None)]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "limit", [100_000, 400, 0], ids=["broadcast_delta", "broadcast_partners", "shuffle"]
)
def test_delta_join_matches_plain_join_for_every_strategy(
    spark, as_if_large, limit, how
):
    delta_df = table(
        spark,
        "a int, n int",
        [(value, n % 5) for value in (1, 2, 9, None) for n in range(8)],
    )
    full_df = table(spark, "b int, m int", [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4)])
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        assert to_multiset(
            delta_join(delta_df, full_df, [("a", "b")], how)
        ) == to_multiset(delta_df.join(full_df, delta_df.a == full_df.b, how))


@parametrize_concurrently("shape", brute_force.JOIN_TREES)
def test_link_deltas_match_brute_force(spark, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    workflow = scenario.workflow(spark)
    delta_df = LinkDeltas(workflow).of_keys(scenario.seed_set(spark))[
        workflow.outputs[0]
    ]
    expected = brute_force.compute_delta(
        scenario.tree, scenario.new, scenario.seeds, stored={}
    )
    assert to_multiset(delta_df) == to_multiset(
        brute_force.as_tuples(expected, delta_df.columns)
    )


def test_stale_stored_inputs_are_used_without_refresh(spark, any_size):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES["bushy"])
    sides = scenario.tree.left, scenario.tree.right
    stored_rows = {
        side.name: brute_force.evaluate(side, scenario.old) for side in sides
    }
    stored_inputs = {
        side.name: brute_force.make_string_table(
            spark, stored_rows[side.name], brute_force.all_columns(side)
        )
        for side in sides
    }
    delta_rows = brute_force.compute_delta(
        scenario.tree, scenario.new, scenario.seeds, stored_rows
    )
    expected = {key for row in delta_rows for key in brute_force.get_row_keys(row)}
    assert to_multiset(
        propagate_once(
            scenario.workflow(spark), scenario.seed_set(spark), stored_inputs
        )
    ) == to_multiset(expected)


def test_rejects_stored_input_with_missing_key_columns(spark):
    stored_inputs = {"sourcing": table(spark, "project_id string", [])}
    with pytest.raises(SchemaError, match="sourcing lacks.*supplier_id"):
        propagate_once(
            Workflow(make_small_portfolio(spark)),
            make_key_set(spark, contract=["c1"]),
            stored_inputs,
        )


def test_unions_align_by_name_and_keep_or_drop_duplicates(spark):
    first_df = table(spark, "a int, b int", [(1, None)])
    second_df = table(spark, "c int, a int", [(None, 1), (5, 2)])
    assert aligned_union(first_df, second_df).columns == ["a", "b", "c"]
    assert to_multiset(aligned_union(first_df, second_df)) == to_multiset(
        [(1, None, None), (1, None, None), (2, None, 5)]
    )
    assert to_multiset(merge_distinct(first_df, second_df)) == to_multiset(
        [(1, None, None), (2, None, 5)]
    )


def test_accumulate_keys_flags_only_new_keys(spark):
    known_df = table(spark, "pk int", [(1,), (2,)])
    incoming_df = table(spark, "pk int", [(2,), (3,), (3,)])
    assert to_multiset(accumulate_keys(known_df, incoming_df)) == to_multiset(
        [(1, False), (2, False), (3, True)]
    )


def test_key_set_drops_nulls_duplicates_and_unknown_modules(spark):
    rows = [("a", "1"), ("a", "1"), ("a", ""), ("a", None), ("other", "2")]
    keys = KeySet.pin(table(spark, "module string, pk string", rows), ["a", "b"])
    assert to_multiset(keys.rows) == to_multiset([("a", "1"), ("a", "")])
    assert keys.counts == {"a": 2, "b": 0}
