"""Tests for computing the complete set of affected keys."""

import random
from datetime import date
from decimal import Decimal

import pytest

from joinwave import Link, Module, View, Workflow, affected_keys
from joinwave.operators.branches import CoreGraph
from joinwave.operators.families import Families
from joinwave.operators.ties import KeyGraph
from tests import brute_force
from tests.helpers import (
    to_multiset,
    parametrize_concurrently,
    make_key_set,
    make_small_portfolio,
    table,
)


@pytest.mark.parametrize(
    ("seeds", "expected"),
    [
        pytest.param({"project": ["p1"]}, "p1 p2 s1 c1 c2", id="reaches_siblings"),
        pytest.param(
            {"contract": ["c4", "c5"], "supplier": ["s4"]},
            "p4 c4 c5 s4",
            id="stops_at_null_and_dangling",
        ),
        pytest.param(
            {"project": ["p9"]}, "p9 c5", id="deleted_key_reaches_its_pointers"
        ),
        pytest.param({"project": []}, "", id="no_seeds"),
    ],
)
def test_affected_keys_match_hand_computed_results(spark, seeds, expected):
    affected = affected_keys(
        Workflow(make_small_portfolio(spark)), make_key_set(spark, **seeds)
    )
    assert sorted(row.pk for row in affected.rows.collect()) == sorted(expected.split())


@parametrize_concurrently("shape", brute_force.JOIN_TREES)
def test_affected_keys_match_brute_force_graph_search(spark, any_size, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    expected = brute_force.compute_distances(
        brute_force.build_neighbour_graph(scenario.tree, scenario.new, scenario.seeds),
        scenario.seeds,
    )
    affected = affected_keys(scenario.workflow(spark), scenario.seed_set(spark))
    assert to_multiset(affected.rows) == to_multiset(list(expected))
    assert sum(affected.counts.values()) == len(expected)


@parametrize_concurrently("shape", ["bushy", "star"])
def test_stored_rows_connect_keys_despite_missing_values(spark, any_size, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape], seed=1)
    rng = random.Random(1)
    # Deliberately drop random values from the stored rows.
    stored_rows = [
        {name: value for name, value in row.items() if rng.random() > 0.2}
        for row in brute_force.evaluate(scenario.tree, scenario.old)
    ]
    expected = brute_force.compute_distances(
        brute_force.build_neighbour_graph(
            scenario.tree, scenario.new, scenario.seeds, stored_rows
        ),
        scenario.seeds,
    )
    view = View(
        scenario.link(spark),
        brute_force.make_string_table(
            spark, stored_rows, brute_force.all_columns(scenario.tree)
        ),
    )
    assert to_multiset(
        affected_keys(Workflow(view.link), scenario.seed_set(spark), [view]).rows
    ) == to_multiset(list(expected))


def test_links_with_shared_modules_can_form_cycle(spark):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES["left_deep"], seed=2)
    cycle_join = brute_force.Join("cb", "c", "b", "c_y=b_y")
    cycle_rows = brute_force.evaluate(cycle_join, scenario.new)
    graph = brute_force.build_neighbour_graph(
        scenario.tree, scenario.new, scenario.seeds, cycle_rows
    )
    chain = scenario.link(spark)
    workflow = Workflow(
        chain, Link("cb", chain.right, chain.left.right, cycle_join.pairs)
    )
    expected = list(brute_force.compute_distances(graph, scenario.seeds))
    assert to_multiset(
        affected_keys(workflow, scenario.seed_set(spark)).rows
    ) == to_multiset(expected)


def test_affected_keys_is_idempotent(spark):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES["network"], seed=3)
    affected = affected_keys(scenario.workflow(spark), scenario.seed_set(spark))
    assert affected_keys(scenario.workflow(spark), affected).counts == affected.counts


def test_changes_propagate_through_long_self_join_chain(spark):
    chain = random.Random(4).sample(range(10_000), 2000)
    rows = [
        *zip(chain, [None, *chain]),
        (20_000, 20_000),
        (20_001, 20_002),
        (20_002, 20_001),
        (20_003, 20_002),
    ]
    contracts = Module("contract", table(spark, "id bigint, parent int", rows), "id")
    workflow = Workflow(
        Link(
            "amendments",
            contracts,
            contracts.aliased("amended_"),
            [("parent", "amended_id")],
        )
    )
    affected = affected_keys(
        workflow, make_key_set(spark, contract=[chain[700], 20_000])
    )
    assert to_multiset(affected.of(contracts).rows) == to_multiset(
        (key,) for key in [*chain, 20_000]
    )


def test_supports_special_characters_in_names_and_date_and_decimal_keys(
    spark, any_size
):
    days_df = table(spark, "`the day` date", [(date(2023, 7, 1),), (date(2023, 7, 2),)])
    rates = [
        (Decimal("1.50"), date(2023, 7, 1)),
        (Decimal("2.00"), date(2023, 7, 1)),
        (Decimal("3"), date(2023, 7, 2)),
    ]
    link = Link(
        "daily rates",
        Module("db.o'clock", days_df, "the day"),
        Module(
            "rate",
            table(spark, "`rate.id` decimal(5, 2), `rate.day` date", rates),
            "rate.id",
        ),
        [("the day", "rate.day")],
    )
    affected = affected_keys(Workflow(link), make_key_set(spark, rate=["1.50"]))
    assert to_multiset(affected.rows) == to_multiset(
        [("db.o'clock", "2023-07-01"), ("rate", "1.50"), ("rate", "2.00")]
    )


def test_many_to_many_link_avoids_row_explosion(spark):
    num_rows = 20_000
    left = Module(
        "left",
        spark.range(num_rows).selectExpr("id AS left_id", "'same' AS left_kind"),
        "left_id",
    )
    right = Module(
        "right",
        spark.range(num_rows).selectExpr("id AS right_id", "'same' AS right_kind"),
        "right_id",
    )
    workflow = Workflow(Link("all_pairs", left, right, [("left_kind", "right_kind")]))
    assert Families(KeyGraph.of(workflow)).members.count() <= 3 * num_rows
    assert affected_keys(workflow, make_key_set(spark, left=[7])).counts == {
        "left": num_rows,
        "right": num_rows,
    }


def test_core_graph_contains_only_seeds_multi_parent_keys_and_their_ancestors(
    spark, any_size
):
    children = [(n, n % 50) for n in range(1000)] + [(3, 40), (4, 4)]
    link = Link(
        "family",
        Module("parent", spark.range(50).toDF("parent_id"), "parent_id"),
        Module(
            "child", table(spark, "child_id int, pointer int", children), "child_id"
        ),
        [("parent_id", "pointer")],
    )
    core_graph = CoreGraph(
        KeyGraph.of(Workflow(link)), make_key_set(spark, child=[7])
    ).graph
    keys = {
        module.name: sorted(row[0] for row in module.rows.collect())
        for module in core_graph.modules
    }
    assert keys == {"child": [3, 3, 7], "parent": [3, 7, 40]}
