"""Test broadcast and shuffle behaviour for tables above the small-table threshold but below the broadcast limit."""

from pyspark.sql import functions as F

from joinwave import Link, Module, View, evaluate, refresh_view
from joinwave.operators.graph import (
    BreadthFirstSearch,
    find_component_leaders,
    find_reachable_nodes,
)
from joinwave.operators.groups import KeyGroups
from joinwave.operators.joins import anti_join, semi_join
from joinwave.settings import HOT_VALUE_ROWS, SMALL_TABLE_BYTES
from joinwave.sources.meter import measure
from joinwave.sources.scratch import materialize, write_scratch
from tests import brute_force
from tests.helpers import (
    to_multiset,
    make_key_set,
    physical_plan,
    recorded_writes,
    settings,
)

ZERO_LIGHT_BYTES_CONFIG = {SMALL_TABLE_BYTES.key: 0}


def test_semi_and_anti_joins_do_not_broadcast_large_key_sets(spark):
    df = spark.range(60_000).selectExpr("id", "md5(string(nullif(id, 3))) AS key")
    keys = materialize(
        spark.range(0, 90_000, 3).selectExpr("md5(string(id)) AS wanted")
    )
    matched_df = semi_join(df, ["key"], keys)
    unmatched_df = anti_join(df, ["key"], keys)
    for plan in map(physical_plan, (matched_df, unmatched_df)):
        assert all(
            "_page" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
        )
    is_match = F.expr("id % 3 = 0 AND id != 3")
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset(df.filter(is_match)),
        to_multiset(df.filter(~is_match)),
    )


def test_patch_masks_bulk_deletes_without_rewriting_retained_rows(spark, store):
    expected_df = spark.range(0, 40_000, 1, 3).selectExpr("nullif(id % 35000, 0) AS id")
    base_paths = store.publish({"numbers": expected_df}).paths("numbers")
    patch_cases = [
        ("id % 2 = 0", {}, False),
        ("id = 4", {}, True),
        ("id IS NULL OR id % 3 = 0", ZERO_LIGHT_BYTES_CONFIG, False),
    ]
    for condition, config_overrides, reads_digests in patch_cases:
        is_deleted = F.expr(f"coalesce({condition}, false)")
        inserts_df = spark.range(2, 7)
        with settings(spark, config_overrides), store.next_version() as draft:
            current_df = draft.read("numbers")
            draft.patch(
                "numbers",
                current_df.filter(~is_deleted),
                current_df.filter(is_deleted),
                inserts_df,
                ["id"],
            )
        expected_df = expected_df.filter(~is_deleted).union(inserts_df)
        assert to_multiset(store.read("numbers")) == to_multiset(expected_df)
        assert ("_dropped_in" in physical_plan(store.read("numbers"))) == reads_digests
    assert store.latest().paths("numbers")[:1] == base_paths
    input_files = store.read("numbers").inputFiles()
    assert not any(
        path.rpartition("/")[2] in file
        for path in store.unused_paths(keep_versions=1)
        for file in input_files
    )


def test_reachability_search_does_not_broadcast_large_graph(spark):
    low_expr = "if(id = 1, '', md5(string(id div 20))) AS low"
    edges = materialize(
        spark.range(1, 16_000).selectExpr("md5(string(id)) AS high", low_expr)
    )
    with recorded_writes() as written_dfs:
        reachable_nodes = find_reachable_nodes(edges, "")
    assert reachable_nodes.rows.count() == 1 + 20 + 20**2 + 20**3
    assert not any("Broadcast" in physical_plan(df) for df in written_dfs)


def test_graph_contraction_does_not_broadcast_edges(spark):
    def build_node_expr(id_expr):
        return f"concat(({id_expr}) % 3, md5(string({id_expr})))"

    followers_df = spark.range(90_000).filter("id % 3 > 0")
    with recorded_writes() as written_dfs:
        leaders_df = find_component_leaders(
            followers_df.selectExpr(
                f"{build_node_expr('id')} AS high",
                f"{build_node_expr('id - 1')} AS low",
            )
        )
    assert to_multiset(leaders_df) == to_multiset(
        followers_df.selectExpr(build_node_expr("id"), build_node_expr("id - id % 3"))
    )
    assert not any("Broadcast" in physical_plan(df) for df in written_dfs)


def test_labelling_many_groups_does_not_broadcast_leaders_or_sizes(spark):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES["network"])
    graph = brute_force.build_neighbour_graph(scenario.tree, scenario.new, set())
    expected_groups = {
        key: brute_force.compute_distances(graph, {key}) for key in graph
    }
    with settings(spark, ZERO_LIGHT_BYTES_CONFIG), recorded_writes() as written_dfs:
        labelled_df = KeyGroups(scenario.workflow(spark)).labelled()
        plan_lines = [
            line
            for df in [*written_dfs, labelled_df]
            for line in physical_plan(df).splitlines()
        ]
    assert not any(
        "BroadcastHashJoin" in line
        for line in plan_lines
        if "follower" in line or "summarised" in line
    )
    assert to_multiset(labelled_df) == to_multiset(
        (*key, *min(group), len(group)) for key, group in expected_groups.items()
    )


def test_bushy_join_refresh_broadcasts_filters_instead_of_keys_and_rows(spark):
    def build_bushy_join(c_foreign_key_expr):
        def build_module(name, row_count, foreign_key_expr="id div 2"):
            df = spark.range(row_count).selectExpr(
                f"id AS {name}", f"{foreign_key_expr} AS {name}_up"
            )
            return Module(name, write_scratch(df), name)

        left = Link(
            "ab", build_module("a", 20), build_module("b", 40), [("a", "b_up")], "full"
        )
        right = Link(
            "cd",
            build_module("c", 80, c_foreign_key_expr),
            build_module("d", 160),
            [("c", "d_up")],
        )
        return Link("abcd", left, right, [("b", "c_up")])

    stored_df = write_scratch(evaluate(build_bushy_join("id div 2")))
    link = build_bushy_join("if(id = 7, 30, id div 2)")
    with settings(spark, ZERO_LIGHT_BYTES_CONFIG):
        refreshed_df = refresh_view(
            View(link, stored_df), make_key_set(spark, c=[7])
        ).rows
        assert all(
            "_page" in line
            for line in physical_plan(refreshed_df).splitlines()
            if "BroadcastHashJoin" in line
        )
    assert to_multiset(refreshed_df) == to_multiset(evaluate(link))


def test_large_bfs_frontier_in_much_larger_graph_shuffles_only_matching_rows(
    spark, as_if_large
):
    node_expr = "md5(string(if(id % 100 = 0, 0, id))) AS node"
    graph = materialize(
        spark.range(50_000).selectExpr(
            node_expr, "array(md5(string(-id - 1))) AS neighbours"
        )
    )
    initial_frontier = materialize(
        spark.range(500).selectExpr("md5(string(id)) AS node", "0 AS found_round")
    )
    with settings(spark, {HOT_VALUE_ROWS.key: 100}), BreadthFirstSearch(
        graph, [initial_frontier]
    ) as search:
        metrics = measure(spark, search.advance)
    expected_df = (
        spark.range(50_000)
        .filter("id < 500 OR id % 100 = 0")
        .selectExpr("md5(string(-id - 1))", "1")
    )
    assert to_multiset(search.found[-1].rows) == to_multiset(expected_df)
    assert metrics.shuffled_bytes < graph.size / 2
