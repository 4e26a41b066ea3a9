"""Tests for salted joins and link evaluation."""

import pytest
from pyspark.sql import functions as F

from joinwave import evaluate
from joinwave.operators.joins import anti_join, equi_join, mark_any_join, semi_join
from joinwave.plans.model import JOIN_TYPES
from joinwave.settings import BROADCAST_BYTES, HOT_VALUE_ROWS
from joinwave.sources.scratch import materialize, write_scratch
from tests import brute_force
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.helpers import (
    to_multiset,
    parametrize_concurrently,
    physical_plan,
    recorded_writes,
    settings,
    make_small_portfolio,
    table,
)


@parametrize_concurrently("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    # (left, right) row counts per join key, covering skew on one side, skew on both, and unmatched keys.
    key_counts = {
        1: (40, 2),
        2: (1, 30),
        3: (9, 8),
        4: (20, 0),
        5: (0, 20),
        6: (1, 0),
        7: (0, 1),
        None: (15, 15),
    }
    left_rows = [
        (key, "k", n % 25)
        for key, (count, _) in key_counts.items()
        for n in range(count)
    ]
    right_rows = [
        (key, "k", {"n": n}, n % 25)
        for key, (_, count) in key_counts.items()
        for n in range(count)
    ]
    left_df = table(spark, "a int, a_kind string, a_n int", left_rows)
    right_df = table(
        spark, "b bigint, b_kind string, extra map<string, int>, b_n int", right_rows
    )

    salted_df = equi_join(left_df, right_df, [("a", "b"), ("a_kind", "b_kind")], how)
    expected_df = left_df.join(right_df, F.expr("a = b AND a_kind = b_kind"), how)
    assert "_salt" in physical_plan(salted_df)
    assert salted_df.columns == expected_df.columns
    assert to_multiset(salted_df.withColumn("extra", F.col("extra.n"))) == to_multiset(
        expected_df.withColumn("extra", F.col("extra.n"))
    )


@pytest.mark.parametrize("hot_value", ["0", "NULL"])
def test_skewed_key_is_distributed_across_partitions(spark, as_if_large, hot_value):
    parents_df = spark.range(3000).toDF("parent")
    children_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_value}, id % 3000) AS pointer"
    )
    with settings(
        spark, {HOT_VALUE_ROWS.key: 300, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = equi_join(parents_df, children_df, [("parent", "pointer")], "full")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize(
    "limit", [1_000_000, 2000, 0], ids=["broadcast", "bloom_filter", "shuffle"]
)
def test_filtering_joins_are_exact_for_every_strategy(spark, as_if_large, limit):
    df = spark.range(5000).selectExpr("int(nullif(id, 30)) AS a", "string(id) AS b")
    multiples_of_ten = materialize(spark.range(0, 20_000, 10))
    multiples_of_seven = materialize(spark.range(0, 5000, 7).selectExpr("string(id)"))
    is_multiple_of_ten = F.expr("coalesce(a % 10 = 0, false)")
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        matched_df = semi_join(df, ["a"], multiples_of_ten)
        above_join, _, below_join = physical_plan(matched_df).partition("LeftSemi")
        assert ("_words" in above_join, "_words" in below_join) == (
            False,
            limit == 2000,
        )
        assert to_multiset(matched_df) == to_multiset(df.filter(is_multiple_of_ten))
        assert to_multiset(anti_join(df, ["a"], multiples_of_ten)) == to_multiset(
            df.filter(~is_multiple_of_ten)
        )
        marked_df = mark_any_join(
            df, [(["a"], multiples_of_ten), (["b"], multiples_of_seven)], "either"
        )
        assert to_multiset(marked_df) == to_multiset(
            df.withColumn("either", is_multiple_of_ten | F.expr("int(b) % 7 = 0"))
        )


def test_full_rows_are_shuffled_once_with_multiple_non_broadcast_lookups(spark):
    df = write_scratch(
        spark.range(100).selectExpr("id AS a", "id % 7 AS b", "'wide' AS payload")
    )
    with settings(spark, NO_BROADCAST_SETTINGS), recorded_writes() as written_dfs:
        marked_df = mark_any_join(
            df, [(["a"], spark.range(5)), (["b"], spark.range(1))], "either"
        )
        plan = physical_plan(marked_df)
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 2)
    assert not any("payload" in physical_plan(written_df) for written_df in written_dfs)


@parametrize_concurrently("shape", ["bushy", "network"])
def test_links_use_declared_join_types(spark, any_size, shape):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape])
    expected = brute_force.as_tuples(
        brute_force.evaluate(scenario.tree, scenario.new),
        brute_force.all_columns(scenario.tree),
    )
    assert to_multiset(evaluate(scenario.link(spark))) == to_multiset(expected)


def test_precomputed_result_is_used_only_if_it_has_required_columns(spark):
    portfolio = make_small_portfolio(spark)
    precomputed = {portfolio.left: table(spark, "project_id string", [("p1",)])}
    assert to_multiset(
        evaluate(portfolio, ["contract_id"], ready=precomputed)
    ) == to_multiset([("c1",)])
    assert to_multiset(evaluate(portfolio, ready=precomputed)) == to_multiset(
        evaluate(portfolio)
    )
