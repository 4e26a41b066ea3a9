"""Tests for iterative key propagation and connected components of keys."""

from collections import Counter

import pytest

from joinwave import Link, Module, ResultStore, Workflow, propagate
from joinwave.errors import ConfigurationError, MaxRoundsExceededError
from joinwave.operators.graph import BreadthFirstSearch
from joinwave.operators.groups import KeyGroups, count_reachable_keys
from joinwave.operators.neighbours import KeyProjections, build_neighbour_rows
from joinwave.settings import HOT_VALUE_ROWS
from joinwave.sources.scratch import materialize, write_scratch
from joinwave.sources.store import PendingVersion
from tests import brute_force
from tests.helpers import (
    to_multiset,
    parametrize_concurrently,
    make_key_set,
    physical_plan,
    settings,
    make_small_portfolio,
    table,
)


@parametrize_concurrently("shape", ["network", "many_to_many"])
def test_trace_picks_smallest_predecessor_from_previous_round(spark, any_size, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    graph = brute_force.build_neighbour_graph(
        scenario.tree, scenario.new, scenario.seeds
    )
    hops = brute_force.compute_distances(graph, scenario.seeds)
    predecessors, origins = {}, {}
    for key in sorted(hops, key=hops.get):
        predecessors[key] = min(
            (neighbour for neighbour in graph[key] if hops[neighbour] < hops[key]),
            default=(None, None),
        )
        origins[key] = origins.get(predecessors[key], key)

    result = propagate(scenario.workflow(spark), scenario.seed_set(spark), trace=True)
    assert to_multiset(result.keys) == to_multiset(
        (*key, hops[key], *predecessors[key], *origins[key]) for key in hops
    )
    assert result.last_round == max(hops.values()) + 1


@parametrize_concurrently("shape", ["left_deep", "bushy"])
def test_propagation_with_stored_inputs_matches_iterated_link_deltas(
    spark, any_size, shape
):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    # Leave half of the changes unlogged so that stored rows contain deleted keys that are not seeds.
    scenario.seeds = set(sorted(scenario.seeds)[::2])
    child_joins = [
        side
        for side in (scenario.tree.left, scenario.tree.right)
        if isinstance(side, brute_force.Join)
    ]
    stored_rows = {
        join.name: brute_force.evaluate(join, scenario.old) for join in child_joins
    }
    round_by_key = dict.fromkeys(scenario.seeds, 0)
    for round_number in range(1, 25):
        for row in brute_force.compute_delta(
            scenario.tree, scenario.new, set(round_by_key), stored_rows
        ):
            round_by_key.update(
                dict.fromkeys(
                    brute_force.get_row_keys(row) - round_by_key.keys(), round_number
                )
            )

    stored_dfs = {
        join.name: brute_force.make_string_table(
            spark, stored_rows[join.name], brute_force.all_columns(join)
        )
        for join in child_joins
    }
    result = propagate(
        scenario.workflow(spark), scenario.seed_set(spark), stored=stored_dfs
    )
    assert to_multiset(result.keys) == to_multiset(
        (*key, round_number) for key, round_number in round_by_key.items()
    )


def test_deleted_key_in_stored_row_propagates_to_referencing_rows(spark, any_size):
    # Supplier s1 was deleted without a log row. The stored result still joins it to p3, and p1 and p2 reference it.
    workflow = Workflow(make_small_portfolio(spark)).with_rows(
        lambda module: module.rows.filter(f"{module.key} != 's1'")
    )
    stored_dfs = {
        "sourcing": table(
            spark, "project_id string, supplier_id string", [("p3", "s1")]
        )
    }
    result = propagate(
        workflow, make_key_set(spark, contract=["c3"]), stored=stored_dfs
    )
    assert sorted(row.pk for row in result.keys.collect()) == [
        "c1",
        "c2",
        "c3",
        "p1",
        "p2",
        "p3",
        "s1",
        "s2",
    ]


def test_many_to_many_propagation_avoids_row_explosion(spark):
    size = 20_000
    left = Module(
        "left",
        spark.range(size).selectExpr("id AS left_id", "0 AS left_kind"),
        "left_id",
    )
    right = Module(
        "right",
        spark.range(size).selectExpr("id AS right_id", "-0D AS right_kind"),
        "right_id",
    )
    workflow = Workflow(Link("all_pairs", left, right, [("left_kind", "right_kind")]))
    seeds = make_key_set(spark, left=[0])
    projections = KeyProjections.of(workflow, seeds, stored={})
    assert build_neighbour_rows(projections, seeds).count() == 4 * size + 1
    counts_df = (
        propagate(workflow, seeds, reach=projections)
        .keys.groupBy("found_round", "module")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [(0, "left", 1), (1, "right", size), (2, "left", size - 1)]
    )


def test_growth_ends_at_first_round_without_new_keys(spark):
    growth_df = propagate(
        Workflow(make_small_portfolio(spark)), make_key_set(spark, project=["p1"])
    ).growth()
    assert to_multiset(
        growth_df.filter("module = 'contract'").drop("module")
    ) == to_multiset([(1, 0, 1, True), (2, 1, 2, True), (3, 2, 2, False)])


def test_empty_seeds_produce_one_empty_round(spark):
    growth_df = propagate(
        Workflow(make_small_portfolio(spark)), make_key_set(spark, project=[])
    ).growth()
    assert to_multiset(growth_df) == to_multiset(
        (1, module, 0, 0, False) for module in ("project", "supplier", "contract")
    )


def test_exceeding_max_rounds_raises_instead_of_returning_partial_result(spark):
    workflow = Workflow(make_small_portfolio(spark))
    seeds = make_key_set(spark, project=["p1"])
    with pytest.raises(MaxRoundsExceededError):
        propagate(workflow, seeds, max_rounds=2)
    assert propagate(workflow, seeds, max_rounds=3).keys.count() == 5


def test_restart_reuses_committed_rounds_and_ignores_uncommitted_round(
    spark, store, monkeypatch
):
    workflow = Workflow(make_small_portfolio(spark))
    seeds = make_key_set(spark, project=["p1"])
    with pytest.raises(MaxRoundsExceededError):
        propagate(workflow, seeds, progress=store, max_rounds=1)
    committed_paths = store.latest().paths("keys")

    def interrupt_commit(pending):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PendingVersion, "commit", interrupt_commit)
        propagate(workflow, seeds, progress=store)

    result = propagate(
        workflow, seeds, progress=ResultStore(spark.newSession(), store.root.path)
    )
    assert to_multiset(result.keys.drop("module")) == to_multiset(
        [("p1", 0), ("s1", 1), ("c1", 1), ("p2", 2), ("c2", 2)]
    )
    assert store.latest().paths("keys")[:2] == committed_paths
    with pytest.raises(ConfigurationError, match="different propagation"):
        propagate(workflow, make_key_set(spark, project=["p3"]), progress=store)


def test_large_frontier_join_does_not_shuffle_graph(spark, as_if_large):
    edges_df = spark.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS node", "array(string(id + 1)) AS neighbours"
    )
    frontier_df = spark.range(500).selectExpr("string(id) AS node", "0 AS found_round")
    plans = []

    def record_plan_and_write(df):
        plans.append(physical_plan(df))
        return write_scratch(df)

    with settings(spark, {HOT_VALUE_ROWS.key: 100}), BreadthFirstSearch(
        materialize(edges_df), [materialize(frontier_df)]
    ) as search:
        search.advance(write=record_plan_and_write)
    plan_above_scan = plans[0][
        plans[0].index("SortMergeJoin") : plans[0].index("InMemoryTableScan")
    ]
    assert "salt" in plan_above_scan
    assert "Exchange" not in plan_above_scan


@parametrize_concurrently("shape", ["network", "many_to_many"])
def test_key_groups_match_connected_components(spark, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    graph = brute_force.build_neighbour_graph(scenario.tree, scenario.new, set())
    components = {key: brute_force.compute_distances(graph, {key}) for key in graph}
    expected = [
        (*key, *min(component), len(component)) for key, component in components.items()
    ]
    assert to_multiset(KeyGroups(scenario.workflow(spark)).labelled()) == to_multiset(
        expected
    )


def test_reachable_key_counts_match_component_of_each_seed(spark, as_if_large):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES["left_deep"])
    graph = brute_force.build_neighbour_graph(
        scenario.tree, scenario.new, scenario.seeds
    )
    expected = []
    for seed in scenario.seeds:
        reachable = brute_force.compute_distances(graph, {seed})
        counts = Counter(module for module, _ in reachable)
        expected.append(
            (
                *seed,
                counts["a"],
                counts["b"],
                counts["c"],
                len(scenario.seeds & reachable.keys()),
            )
        )
    assert to_multiset(
        count_reachable_keys(scenario.workflow(spark), scenario.seed_set(spark))
    ) == to_multiset(expected)
