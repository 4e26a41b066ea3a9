"""Tests for scheduled view refreshes across multiple runs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from joinwave import ChangeLog, Link, Module, View, evaluate
from joinwave.errors import SchemaError
from joinwave.jobs import schedule
from joinwave.operators.lateness import find_late_arrivals
from joinwave.operators.refresh import refresh_pair_view
from joinwave.procurement import nightly
from joinwave.procurement.platform import MODULES, PORTFOLIO_COLUMNS
from joinwave.settings import BROADCAST_BYTES
from tests.helpers import (
    to_multiset,
    open_procurement_database,
    settings,
    make_small_portfolio,
    stopped_before_commit,
    table,
)

ARRIVALS_SCHEMA = (
    "module string, pk string, update_ts timestamp_ntz, arrived_ts timestamp_ntz"
)
JOINED_MODULES = ["projects", "supplier_profiles", "contracts"]


def july(day, hour=0, microsecond=0):
    return datetime(2023, 7, day, hour, microsecond=microsecond)


def simulate_nightly_runs(database):
    """Return the expected run records and final view, using DuckDB for joins and Python sets for propagation."""

    def join_modules(seeds, how):
        inputs = [
            f"(FROM {name} UNION ALL BY NAME SELECT unnest(?::VARCHAR[]) AS {MODULES[name].key})"
            for name in JOINED_MODULES
        ]
        sql = f"""SELECT {", ".join(PORTFOLIO_COLUMNS)} FROM {inputs[0]}
            FULL JOIN {inputs[1]} ON p_supplier_id = supplier_id {how} JOIN {inputs[2]} ON project_id = c_project_id"""
        return database.execute(
            sql,
            [[pk for module, pk in seeds if module == name] for name in JOINED_MODULES],
        ).fetchall()

    def get_row_keys(row):
        row_keys = [
            (name, row[PORTFOLIO_COLUMNS.index(MODULES[name].key)])
            for name in JOINED_MODULES
        ]
        return {key for key in row_keys if key[1] is not None}

    view_rows, run_records = database.sql("FROM portfolio_view").fetchall(), []
    log = database.sql(
        "SELECT module, pk, update_ts, arrived_ts FROM log_arrivals"
    ).fetchall()
    log = [row for row in log if row[0] in JOINED_MODULES and None not in row]
    for run_ts in map(july, range(2, 32)):
        seeds = {
            (module, pk)
            for module, pk, update_ts, arrived_ts in log
            if arrived_ts < run_ts
            and run_ts - timedelta(hours=72) <= update_ts < run_ts
        }
        if seeds:
            neighbours = defaultdict(set)
            for row_keys in map(get_row_keys, join_modules(seeds, "FULL") + view_rows):
                for key in row_keys:
                    neighbours[key] |= row_keys
            affected = frontier = seeds
            while (
                frontier := set().union(*(neighbours[key] for key in frontier))
                - affected
            ):
                affected = affected | frontier
            retained = [row for row in view_rows if not get_row_keys(row) & affected]
            added = [
                row for row in join_modules([], "LEFT") if get_row_keys(row) & affected
            ]
            run_records.append(
                (
                    run_ts,
                    len(seeds),
                    len(affected),
                    len(view_rows) - len(retained),
                    len(added),
                    len(retained + added),
                )
            )
            view_rows = retained + added
    return run_records, view_rows


def test_nightly_runs_match_in_memory_simulation(spark, data_root, store):
    runs_df = nightly.scheduled_refresh(
        spark, str(data_root / "sf0.01"), store.root.path
    )
    with open_procurement_database(data_root / "sf0.01") as database:
        expected_runs, expected_view = simulate_nightly_runs(database)
    assert to_multiset(runs_df) == to_multiset(expected_runs)
    assert to_multiset(store.read("portfolio_view")) == to_multiset(expected_view)


def test_restart_is_idempotent_and_reports_rows_outside_overlap_window(spark, store):
    missed_row = "project", "p1", july(1, 23), july(3)
    arrivals_df = table(
        spark,
        ARRIVALS_SCHEMA,
        [
            missed_row,
            ("project", "p4", july(8), july(9, 23)),
            ("other", *missed_row[1:]),
        ],
    )
    link = make_small_portfolio(spark).left
    overlap = timedelta(hours=24)
    schedule.init_schedule(
        store,
        View(link, evaluate(link).filter("p_supplier IS NOT NULL")),
        arrivals_df,
        july(1),
    )

    with stopped_before_commit(after=1):
        schedule.run_nightly(store, link, arrivals_df, overlap)
    for _ in range(2):
        assert to_multiset(
            schedule.run_nightly(store, link, arrivals_df, overlap)
        ) == to_multiset([(july(10), 1, 1, 0, 1, 5)])
        assert to_multiset(store.read(schedule.MISSED_TABLE)) == to_multiset(
            [missed_row]
        )


def test_daily_backfill_writes_only_impacted_rows(spark, store):
    def build_link_for_day(day):
        children_df = spark.range(5000).selectExpr(
            "id", "id % 1000 AS pointer", f"if(id = 7, {day.day}, 0) AS edited"
        )
        parents = Module("parent", spark.range(1000).toDF("parent"), "parent")
        return Link(
            "family",
            parents,
            Module("child", children_df, "id"),
            [("parent", "pointer")],
            "left",
        )

    first_version = store.publish({"family": evaluate(build_link_for_day(july(1)))})
    log = ChangeLog(
        "child",
        table(spark, "id long, update_ts timestamp_ntz", [(7, july(2)), (7, july(4))]),
        "id",
    )
    with stopped_before_commit(after=1):
        schedule.backfill_daily(
            store, build_link_for_day, [log], july(1), refresh_pair_view
        )
    schedule.backfill_daily(
        store, build_link_for_day, [log], july(1), refresh_pair_view
    )

    assert to_multiset(store.read("family")) == to_multiset(
        evaluate(build_link_for_day(july(4)))
    )
    base_path, *patch_paths = store.latest().paths("family")
    assert [base_path] == first_version.paths("family") and [
        spark.read.parquet(path).count() for path in patch_paths
    ] == [5, 5]


def test_patches_are_compacted_before_reads_require_shuffle(spark, store):
    store.publish({"numbers": spark.range(10).selectExpr("nullif(id, 0) AS id")})

    def apply_patch(delete_condition, added_rows):
        with store.next_version() as pending:
            current_df = pending.read("numbers")
            retained_df = current_df.filter(f"NOT ({delete_condition})")
            dropped_df = current_df.filter(delete_condition)
            return pending.patch(
                "numbers",
                retained_df,
                dropped_df,
                table(spark, "id long", added_rows),
                ["id"],
            )

    assert apply_patch("id IS NULL OR id > 2", [(3,), (3,)]) == (8, 2)
    assert (
        to_multiset(store.read("numbers")) == to_multiset([(1,), (2,), (3,), (3,)])
        and store.unused_paths(keep_versions=1) == []
    )
    with pytest.raises(SchemaError), store.next_version() as pending:
        pending.append("numbers", spark.range(1))
    with settings(spark, {BROADCAST_BYTES.key: 0}):
        assert apply_patch("id = 3", [(None,)]) == (2, 1)
    assert to_multiset(spark.read.parquet(*store.latest().paths("numbers"))) == Counter(
        [(1,), (2,), (None,)]
    )


def test_finds_late_arrivals_at_day_boundaries(spark):
    rows = [
        ("m", "a", july(1, 23), july(2)),
        ("m", "b", july(1, 22, 1), july(3, 5)),
        ("m", "c", july(1), july(2)),
        ("m", "a", july(1, 2), july(1, 23)),
        ("m", "c", july(4), july(3)),
        ("other", "b", july(5), july(5)),
        ("m", "a", july(1, 23), july(2)),
        ("m", None, july(1), july(9)),
        ("m", "d", None, july(9)),
    ]
    late_df = find_late_arrivals(table(spark, ARRIVALS_SCHEMA, rows)).select(
        "pk", "cutoff_ts", "overlap_hours", "covered", "pct_caught"
    )
    assert to_multiset(late_df) == to_multiset(
        [
            *[("a", july(2), 1, True, 50)] * 2,
            ("c", july(2), 24, True, 75),
            ("b", july(3), 26, False, 100),
        ]
    )
