"""Tests for batch jobs that write to a result store, including interruptions and reruns."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from joinwave import ChangeLog, Link, Module, View, Workflow, evaluate
from joinwave.jobs import views
from joinwave.jobs.batches import catch_up
from joinwave.jobs.timing import benchmark_refresh
from joinwave.sources.meter import measure
from joinwave.sources.scratch import write_scratch
from tests import brute_force
from tests.helpers import (
    to_multiset,
    make_key_set,
    run_concurrently,
    make_small_portfolio,
    stopped_before_commit,
    table,
)


def billing(spark, spend_rows):
    contracts = Module(
        "contract",
        table(spark, "contract string", [("c1",), ("c2",), ("c3",)]),
        "contract",
    )
    spend = Module(
        "spend",
        table(spark, "id int, paid_under string, month int, amount int", spend_rows),
        "id",
    )
    return Link("billing", contracts, spend, [("contract", "paid_under")])


OLD_SPEND = [(1, "c1", 1, 10), (2, "c2", 2, 20), (3, "c3", 3, 30), (4, "c1", 3, 40)]
NEW_SPEND = [(1, "c1", 1, 10), (3, "c3", 4, 31), (4, "c1", 3, 40)]


def test_views_are_refreshed_atomically(spark, store):
    portfolio = make_small_portfolio(spark)
    initial_workflow = Workflow(portfolio).with_rows(
        lambda module: module.rows.filter(F.col(module.key) != "p3")
    )
    initial_version = views.rebuild_views(store, dict.fromkeys(initial_workflow.links))
    stored_views = [
        View(link, initial_version.read(link.name)) for link in portfolio.links
    ]
    seeds = make_key_set(spark, project=["p3"])

    with stopped_before_commit():
        views.refresh_views(store, stored_views, seeds)
    assert store.latest().number == initial_version.number

    reports = views.refresh_views(store, stored_views, seeds)
    assert reports == [
        views.ViewReport(name, "refresh", 6, 1, 6) for name in ("sourcing", "portfolio")
    ]
    assert all(
        to_multiset(store.read(link.name)) == to_multiset(evaluate(link))
        for link in portfolio.links
    )


@pytest.mark.parametrize(("threshold", "mode"), [(0.5, "refresh"), (0.49, "rebuild")])
def test_view_is_rebuilt_only_above_threshold(spark, store, threshold, mode):
    view = View(billing(spark, NEW_SPEND), evaluate(billing(spark, OLD_SPEND)))
    reports = views.refresh_views(
        store, [view], make_key_set(spark, spend=[2, 3]), rebuild_above=threshold
    )
    assert reports == [views.ViewReport("billing", mode, 4, 2, 3)]


def test_only_impacted_partitions_are_rewritten(spark, store):
    period = F.concat(F.lit("month "), "month")
    with store.next_version() as initial_version:
        initial_version.replace_partitions(
            "billing",
            evaluate(billing(spark, OLD_SPEND)).withColumn("period", period),
            "period",
        )
    link = billing(spark, NEW_SPEND)
    seeds = make_key_set(spark, spend=[2, 3])

    with stopped_before_commit():
        views.refresh_partitions(store, link, seeds, "period", period)
    rewritten_partitions = views.refresh_partitions(
        store, link, seeds, "period", period
    )

    assert sorted(rewritten_partitions) == ["month 2", "month 3", "month 4"]
    assert to_multiset(store.read("billing").drop("period")) == to_multiset(
        evaluate(link)
    )
    assert store.latest().paths("billing", ["month 1"]) == initial_version.paths(
        "billing", ["month 1"]
    )
    assert store.latest().paths("billing", ["month 2"]) == []


def test_aggregates_are_recomputed_or_removed_for_affected_keys_only(spark, store):
    view = View(billing(spark, NEW_SPEND), evaluate(billing(spark, OLD_SPEND)))
    agg_exprs = [F.sum("amount").alias("total")]
    store.publish(
        {"totals": views.aggregate_by_key(view.stored, view.link.left, agg_exprs)}
    )
    totals_df = views.refresh_aggregates(
        store,
        "totals",
        view,
        view.link.left,
        agg_exprs,
        make_key_set(spark, spend=[2, 3]),
    )
    assert to_multiset(totals_df) == to_multiset([("c1", 50, False), ("c3", 31, True)])


def test_upsert_is_atomic_and_idempotent(spark, store):
    store.publish({"spend": billing(spark, OLD_SPEND).right.rows})
    module = billing(spark, NEW_SPEND).right
    seeds = make_key_set(spark, spend=[2, 3])
    with stopped_before_commit():
        views.upsert_module(store, module, seeds)
    assert to_multiset(store.read("spend")) == to_multiset(OLD_SPEND)
    for _ in range(2):
        assert to_multiset(views.upsert_module(store, module, seeds)) == to_multiset(
            NEW_SPEND
        )


def test_benchmark_reports_input_join_and_output_metrics_per_method(spark, store):
    link = (
        Workflow(billing(spark, NEW_SPEND))
        .with_rows(lambda module: write_scratch(module.rows))
        .outputs[0]
    )
    log_df = table(
        spark,
        "id int, update_ts timestamp_ntz",
        [(key, datetime(2023, 7, 1)) for key in (2, 3)] * 500,
    )
    view = View(link, write_scratch(evaluate(billing(spark, OLD_SPEND))))
    report_df = benchmark_refresh(
        store,
        view,
        [ChangeLog("spend", write_scratch(log_df), "id")],
        datetime(2023, 7, 1),
    )
    assert to_multiset(
        report_df.select("method", "joined_rows", "result_rows")
    ) == to_multiset([("rebuild", 6, 3), ("refresh", 3, 3)])
    rows_read = dict(report_df.select("method", "input_rows").collect())
    # A rebuild scans its six input rows twice: to profile them and to join them. A refresh also reads the change log.
    assert rows_read["rebuild"] == 12 and rows_read["refresh"] > 1000 + 12
    assert (
        report_df.filter("seconds > 0 AND input_bytes > 0 AND joined_bytes > 0").count()
        == 2
    )
    assert to_multiset(store.read("refresh")) == to_multiset(store.read("rebuild"))


def test_measure_counts_every_scan_and_ignores_other_threads(spark):
    df = write_scratch(spark.range(1000))

    def scan(_=None):
        df.groupBy(F.col("id") % 2).count().collect()

    metrics = measure(
        spark, lambda: (scan(), scan(), run_concurrently(scan, ["another thread"]))
    )
    assert metrics.input_rows == 2000 and metrics.shuffled_bytes > 0


def test_daily_batches_complete_partial_day_and_reprocess_day_with_late_data(
    spark, store
):
    def run_catch_up(*log_entries, **options):
        rows = [(key, datetime(2023, 7, day, hour)) for key, day, hour in log_entries]
        log = ChangeLog(
            "project", table(spark, "pk string, update_ts timestamp_ntz", rows), "pk"
        )
        keys_df = catch_up(
            store,
            Workflow(make_small_portfolio(spark)),
            [log],
            datetime(2023, 7, 1),
            **options,
        )
        return sorted(f"{row.batch_day.day}{row.pk}" for row in keys_df.collect())

    initial_entries = [("p4", 1, 9), ("p9", 2, 9), ("p5", 3, 9)]
    assert run_catch_up(*initial_entries) == "1c4 1p4 2c5 2p9 3p5 3s3".split()
    initial_version = store.latest()
    assert initial_version.state["cutoff"] == "2023-07-03T00:00:00"

    for _ in range(2):
        updated_keys = run_catch_up(
            *initial_entries,
            ("p4", 3, 15),
            ("p5", 1, 23),
            ("p9", 2, 10),
            overlap=timedelta(days=2),
        )
        assert updated_keys == "1c4 1p4 1p5 1s3 2c5 2p9 3c4 3p4 3p5 3s3".split()
        assert store.latest().number == initial_version.number + 2
    assert store.latest().paths(
        "affected_keys", ["2023-07-02"]
    ) == initial_version.paths("affected_keys", ["2023-07-02"])


@pytest.mark.parametrize("shape", ["network", "across_modules"])
def test_daily_batches_resume_after_interruption_and_defer_incomplete_days(
    spark, store, shape
):
    scenario = brute_force.RandomScenario(brute_force.JOIN_TREES[shape], seed=8)
    days = [date(2023, 7, day_of_month) for day_of_month in (1, 2, 4, 5)]
    seeds_by_day = {
        day: set(sorted(scenario.seeds)[index :: len(days)])
        for index, day in enumerate(days)
    }
    log_rows = [
        (*seed, datetime(day.year, day.month, day.day))
        for day in days
        for seed in seeds_by_day[day]
    ]
    log_df = table(spark, "module string, pk string, update_ts timestamp_ntz", log_rows)
    logs = [
        ChangeLog(name, log_df.filter(F.col("module") == name), "pk")
        for name in scenario.new
    ]

    def find_affected_keys(seeds):
        return brute_force.compute_distances(
            brute_force.build_neighbour_graph(scenario.tree, scenario.new, seeds), seeds
        )

    def compute_expected(*batch_days):
        return to_multiset(
            (day, *key)
            for day in batch_days
            for key in find_affected_keys(seeds_by_day[day])
        )

    def run_catch_up():
        return catch_up(
            store, scenario.workflow(spark), logs, datetime(2023, 7, 1), before=days[-1]
        )

    with stopped_before_commit(after=1):
        run_catch_up()
    initial_version = store.latest()
    assert initial_version.state["cutoff"] == "2023-07-02T00:00:00"
    assert to_multiset(initial_version.read("affected_keys")) == compute_expected(
        days[0]
    )

    for _ in range(2):
        assert to_multiset(run_catch_up()) == compute_expected(*days[:3])
        assert store.latest().state["cutoff"] == "2023-07-05T00:00:00"
    assert store.latest().paths(
        "affected_keys", ["2023-07-01"]
    ) == initial_version.paths("affected_keys")
