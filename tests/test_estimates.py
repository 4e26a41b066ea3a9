"""Tests that compare sketches and estimates with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from joinwave import Link, Module, View, Workflow, evaluate
from joinwave.operators.estimates import estimate_affected_share, estimate_staleness
from joinwave.operators.sketches import (
    estimate_changed_keys,
    bloom_prefilter,
    find_frequent_values,
)
from joinwave.sources.scratch import materialize, write_scratch
from tests.conftest import LARGE_DATA_SETTINGS, NO_BROADCAST_SETTINGS
from tests.helpers import to_multiset, make_key_set, settings, table


def billing(spark, spend_df):
    contracts = Module("contract", spark.range(1000).toDF("contract"), "contract")
    return Link(
        "billing",
        contracts,
        Module("spend", spend_df, "id"),
        [("contract", "paid_under")],
    )


def test_estimates_distinct_keys_per_day_and_overall(spark):
    high_volume_df = spark.range(90_000).selectExpr(
        "'busy' AS module",
        "string(id % 50000) AS pk",
        "timestamp_seconds(43200 + 86400 * (id DIV 60000)) AS update_ts",
    )
    empty_key_df = high_volume_df.limit(3).selectExpr(
        "'odd' AS module", "'' AS pk", "update_ts"
    )
    estimates = {
        (row.module, row.period): row
        for row in estimate_changed_keys(high_volume_df.union(empty_key_df)).collect()
    }
    exact_counts = {
        "1970-01-01": (60_000, 50_000),
        "1970-01-02": (30_000, 30_000),
        "all": (90_000, 50_000),
    }
    for period, (row_count, key_count) in exact_counts.items():
        assert estimates["busy", period].log_rows == row_count
        assert estimates["busy", period].approx_keys == pytest.approx(
            key_count, rel=0.05
        )
    assert estimates["odd", "all"].approx_keys == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(concat('key-', id), 'key-7') AS value")
    keys = materialize(
        spark.range(0, 100_000, 20).selectExpr("concat('key-', id) AS key")
    )
    candidates = {row.value for row in bloom_prefilter(df, "value", keys).collect()}
    expected_keys = {row.key for row in keys.rows.collect()}
    assert expected_keys <= candidates
    assert None not in candidates
    assert len(candidates - expected_keys) < 0.005 * 95_000
    for thresholds in ({}, LARGE_DATA_SETTINGS, NO_BROADCAST_SETTINGS):
        with settings(spark, thresholds):
            assert {
                row.value for row in bloom_prefilter(df, "value", keys).collect()
            } == candidates
            assert (
                bloom_prefilter(df, "value", materialize(keys.rows.limit(0))).count()
                == 0
            )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 10 = 1 THEN NULL WHEN id % 600 IN (2, 4, 5) THEN ''
            WHEN id % 600 = 7 THEN 'too rare' ELSE string(id) END AS pointer""",
        "id",
    )
    exact_counts = Counter(row.pointer for row in df.collect())
    non_null_count = exact_counts.total() - exact_counts[None]
    frequent_values = find_frequent_values(
        [(df, ["pointer", "id"])], min_share=0.005
    ).collect()
    assert {(row.column_name, row.join_value) for row in frequent_values} == {
        ("pointer", "third"),
        ("pointer", ""),
    }
    assert all(
        abs(row.approx_rows - exact_counts[row.join_value]) <= 0.00125 * non_null_count
        for row in frequent_values
    )


def test_leaf_rows_are_counted_and_can_propagate_changes(spark):
    # Half of the spend rows belong to contract 0, which is reachable only through a second row for spend key 1.
    spend_df = spark.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS paid_under"
    )
    spend_df = spend_df.union(table(spark, "id bigint, paid_under bigint", [(1, 0)]))
    workflow = Workflow(billing(spark, spend_df))
    seeds = make_key_set(spark, spend=[1001])

    estimate_df = estimate_affected_share(workflow, seeds)
    shares = {
        row.module: (row.total_rows, row.approx_pct_affected)
        for row in estimate_df.collect()
    }
    assert shares["contract"] == (1000, pytest.approx(0.2))
    assert shares["spend"] == (40_001, pytest.approx(100 * 20_041 / 40_001))
    repartitioned = Workflow(billing(spark, spend_df.repartition(3)))
    assert to_multiset(estimate_affected_share(repartitioned, seeds)) == to_multiset(
        estimate_df
    )


@pytest.mark.parametrize(("stale_copies", "share"), [(0, 10.0), (20_000, 40.0)])
def test_staleness_estimate_handles_heavily_duplicated_row(spark, stale_copies, share):
    spend_df = spark.range(40_000).selectExpr(
        "id", "id % 1000 AS paid_under", "nullif(id % 5, 0) AS amount"
    )
    stored_df = evaluate(billing(spark, spend_df)).withColumn(
        "amount", F.expr("if(id % 10 = 3, NULL, amount)")
    )
    stored_df = write_scratch(
        stored_df.union(spark.range(stale_copies).selectExpr("1L", "-1L", "1L", "1L"))
    )
    estimate_df = estimate_staleness(
        View(billing(spark, spend_df), stored_df),
        F.col("_metadata.row_index"),
        sample_rows=5000,
    )
    assert tuple(estimate_df.first()) == (
        40_000 + stale_copies,
        pytest.approx(share, rel=0.15),
    )
    assert to_multiset(
        estimate_staleness(View(billing(spark, spend_df), stored_df))
    ) == to_multiset([(40_000 + stale_copies, share)])


def test_staleness_is_zero_for_fresh_view_and_null_for_empty_view(spark):
    link = billing(
        spark,
        table(
            spark,
            "id int, paid_under int, amount int",
            [(1, 1, None), (1, 1, None), (2, 1, 5)],
        ),
    )
    assert to_multiset(estimate_staleness(View(link, evaluate(link)))) == to_multiset(
        [(3, 0.0)]
    )
    assert to_multiset(
        estimate_staleness(View(link, evaluate(link).limit(0)))
    ) == to_multiset([(0, None)])
