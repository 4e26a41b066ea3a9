"""Test the procurement jobs on the sample tables against reference SQL or exact counts."""

import math

import pytest

from joinwave.procurement import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    deltas,
    deltas_sql,
    downstream,
    downstream_sql,
    estimates,
    estimates_sql,
    nightly,
    nightly_sql,
    propagation,
    propagation_sql,
    streams,
    streams_sql,
    views,
    views_sql,
    workflows,
    workflows_sql,
)
from joinwave.sources.scratch import create_scratch_folder, scratch_scope
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    physical_plan,
    open_procurement_database,
    recorded_writes,
    run_concurrently,
    get_selected_params,
    settings,
)

SQL_BY_JOB = {
    workflows.workflow_run: workflows_sql.AFFECTED_KEYS_THROUGH_STORED_SOURCING,
    workflows.workflow_scan: workflows_sql.DOCUMENT_ACTIONS,
    workflows.join_steps: workflows_sql.JOIN_STEPS,
    workflows.join_key_pairs: workflows_sql.JOIN_KEY_PAIRS,
    workflows.workflow_validation: workflows_sql.DOCUMENT_PROBLEMS,
    workflows.workflow_lineage: workflows_sql.SOURCE_TABLES,
    workflows.stale_targets: workflows_sql.STALE_TARGETS,
    workflows.multi_workflow_keys: workflows_sql.AFFECTED_KEYS_PER_WORKFLOW,
    workflows.workflow_impacted_rows: workflows_sql.IMPACTED_AWARD_ROWS,
    workflows.module_scan: workflows_sql.LEDGER_INPUT_COUNTS,
    changes.change_feed: changes_sql.CHANGE_FEED,
    changes.changed_since: changes_sql.CHANGED_SINCE,
    changes.seed_keys: changes_sql.SEED_KEYS,
    changes.change_log_load: changes_sql.LOAD_COUNTS,
    changes.change_log_upsert: changes_sql.LATEST_CHANGES,
    deltas.key_projection: deltas_sql.CONTRACT_KEY_PROJECTION,
    deltas.prefilter: deltas_sql.CHANGED_CONTRACTS,
    deltas.prefilter_semi: deltas_sql.CHANGED_SPEND,
    deltas.prefilter_stats: deltas_sql.PREFILTER_COUNTS,
    deltas.delta_join: deltas_sql.CHANGED_CONTRACTS_WITH_SPEND,
    deltas.delta_join_reverse: deltas_sql.CHANGED_SPEND_WITH_CONTRACTS,
    deltas.link_base_base: deltas_sql.SOURCING_DELTA,
    deltas.link_derived_base: deltas_sql.PORTFOLIO_DELTA,
    deltas.link_base_derived: deltas_sql.AWARDS_DELTA,
    deltas.link_derived_derived: deltas_sql.LEDGER_DELTA,
    deltas.link_stored_inputs: deltas_sql.LEDGER_DELTA_FROM_STORED_INPUTS,
    deltas.aligned_union: deltas_sql.UNIONED_SOURCING_DIRECTIONS,
    deltas.merge_dedup: deltas_sql.MERGED_SPENDING_DIRECTIONS,
    deltas.harvest_keys: deltas_sql.KEYS_OF_TOUCHED_ROWS,
    deltas.accumulate_keys: deltas_sql.ACCUMULATED_SUPPLIERS,
    deltas.propagate_round: deltas_sql.SEEDS_AND_LEDGER_NEIGHBOURS,
    propagation.affected_keys: propagation_sql.AFFECTED_PORTFOLIO_KEYS,
    propagation.affected_keys_network: propagation_sql.AFFECTED_AWARD_KEYS,
    propagation.affected_keys_bushy: propagation_sql.AFFECTED_LEDGER_KEYS,
    propagation.affected_keys_composite: propagation_sql.AFFECTED_DOMESTIC_KEYS,
    propagation.affected_keys_many_to_many: propagation_sql.AFFECTED_CANDIDATE_KEYS,
    propagation.affected_keys_self_join: propagation_sql.AFFECTED_AMENDMENTS,
    propagation.former_partners: propagation_sql.FORMER_PARTNERS,
    propagation.savings_report: propagation_sql.SKIPPED_SHARES,
    propagation.publish_results: propagation_sql.PUBLISHED_RESULTS,
    propagation.daily_batches: propagation_sql.DAILY_AFFECTED_KEYS,
    propagation.resume_after_stop: propagation_sql.PAYEE_KEYS_BY_ROUND,
    propagation.key_growth: propagation_sql.KEY_GROWTH,
    propagation.impact_trace: propagation_sql.IMPACT_PATHS,
    propagation.seed_reach: propagation_sql.SEED_REACH,
    propagation.refresh_groups: propagation_sql.KEY_COMPONENTS,
    views.full_rebuild: views_sql.CURRENT_PORTFOLIO,
    views.impacted_rows: views_sql.IMPACTED_PORTFOLIO_ROWS,
    views.refresh_view: views_sql.REFRESHED_PORTFOLIO,
    views.refresh_changeset: views_sql.PORTFOLIO_CHANGESET,
    downstream.changeset_replay: views_sql.REFRESHED_PORTFOLIO,
    downstream.changeset_merge: downstream_sql.MERGED_COPY,
    downstream.view_history: downstream_sql.ROW_VALIDITY_INTERVALS,
    nightly.late_log_rows: nightly_sql.LATE_LOG_ROWS,
    views.refresh_inner_view: views_sql.REFRESHED_BILLING,
    views.refresh_new_columns: views_sql.WIDENED_SOURCING,
    views.refresh_all_views: views_sql.JOINT_REFRESH_COUNTS,
    views.refresh_or_rebuild: views_sql.REFRESH_OR_REBUILD_CHOICES,
    views.refresh_partitions: views_sql.REFRESHED_BILLING_MONTHS,
    audits.hash_comparison: audits_sql.PAIRED_FINGERPRINTS,
    audits.snapshot_diff: audits_sql.PORTFOLIO_DIFF,
    audits.column_drift: audits_sql.COLUMN_DRIFT,
    audits.verify_refresh: audits_sql.REFRESH_MISMATCHES,
    audits.row_fingerprint: audits_sql.CONTRACT_FINGERPRINTS,
    audits.change_kinds: audits_sql.CHANGE_KINDS,
    audits.unlogged_changes: audits_sql.UNLOGGED_CHANGES,
    audits.ghost_keys: audits_sql.MISSING_LOGGED_KEYS,
    audits.primary_key_check: audits_sql.DUPLICATE_KEYS,
    audits.dangling_references: audits_sql.DANGLING_REFERENCES,
    audits.key_profile: audits_sql.KEY_COUNTS,
    audits.join_fanout: audits_sql.JOIN_FANOUT,
    streams.stream_seed_keys: changes_sql.SEED_KEYS,
    streams.stream_change_volume: streams_sql.CHANGE_VOLUME,
    streams.stream_delta_join: streams_sql.ENRICHED_SPEND_CHANGES,
    streams.stream_affected_keys: streams_sql.AFFECTED_SPENDING_KEYS,
    streams.stream_refresh_view: views_sql.REFRESHED_PORTFOLIO,
}

# Physical plan operators that compare every pair of rows or run Python outside the JVM.
FORBIDDEN_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def exact(data_dir):
    with open_procurement_database(data_dir) as database:
        yield lambda sql: database.sql(sql).fetchall()


@pytest.fixture
def written():
    with recorded_writes() as tables:
        yield tables


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Compare each job with its reference SQL; return the comparisons and all tables the jobs wrote or returned."""

    def compare_with_sql(job):
        tables.append(result_df := job(spark, str(data_dir)))
        assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)

    with recorded_writes() as tables:
        return (
            run_concurrently(
                compare_with_sql,
                get_selected_params(request, "test_job_matches_its_sql", "job"),
            ),
            tables,
        )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(outcomes, job):
    comparisons, _ = outcomes
    comparisons[job].result()


def test_jobs_use_only_equi_joins_and_no_python_udfs(outcomes):
    _, tables = outcomes
    plans = "".join(map(physical_plan, tables))
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plans] == []


def test_refresh_scans_view_three_times_and_reads_all_columns_once(
    spark, data_dir, written
):
    views.refresh_view(spark, str(data_dir))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans = "".join(map(physical_plan, written))
    scans = [line for line in plans.splitlines() if "portfolio_view.parquet" in line]
    assert (len(scans), sum("p_name" in scan for scan in scans)) == (3, 1)
    assert len(written) <= 16


def test_job_retains_only_scratch_tables_its_result_reads(spark, data_dir, written):
    with scratch_scope(spark):
        result_df = propagation.refresh_groups(spark, str(data_dir))
        remaining_folders = create_scratch_folder(spark, "probe").parent.children()
        assert set(remaining_folders) == {
            file.split("/")[-2] for file in result_df.inputFiles()
        }
        assert len(remaining_folders) < len(written) and result_df.count()


def test_propagation_reads_only_key_columns(spark, data_dir, written):
    propagation.affected_keys_bushy(spark, str(data_dir))
    plans = "".join(map(physical_plan, written))
    assert "o_contract_id" in plans
    assert [
        name
        for name in ("p_name", "s_name", "c_terms", "o_memo", "o_amount")
        if name in plans
    ] == []


def test_estimated_key_counts_are_within_tolerance(spark, data_dir, exact):
    estimated = {
        row[:2]: row[2:]
        for row in estimates.key_profile_approx(spark, str(data_dir)).collect()
    }
    assert estimated == {
        (module, period): (row_count, pytest.approx(key_count, rel=0.05, abs=2))
        for module, period, row_count, key_count in exact(
            estimates_sql.EXACT_KEYS_PER_PERIOD
        )
    }


def test_approximate_prefilter_has_no_false_negatives(spark, data_dir, exact):
    actual = to_multiset(estimates.prefilter_approx(spark, str(data_dir)))
    expected = to_multiset(exact(estimates_sql.SPEND_OF_CHANGED_CONTRACTS))
    [(contract_count,)] = exact(
        "SELECT count(DISTINCT o_contract_id) FROM spend_objects"
    )
    assert not expected - actual
    assert len({contract for _, contract in actual - expected}) <= 0.01 * contract_count


def test_hot_join_keys_meet_frequency_threshold(spark, data_dir, exact):
    reported = {
        row[:2]: row.approx_rows
        for row in estimates.hot_join_keys(spark, str(data_dir)).collect()
    }
    counts = {
        (column, value): (count, total)
        for column, value, count, total in exact(estimates_sql.JOIN_VALUE_COUNTS)
    }
    assert {
        join_key
        for join_key, (count, total) in counts.items()
        if count >= 0.005 * total
    } <= reported.keys()
    for join_key, estimate in reported.items():
        count, total = counts[join_key]
        assert count >= 0.0025 * total
        assert abs(estimate - count) <= math.ceil(0.0025 * total)


def test_savings_estimate_counts_all_rows(spark, data_dir, exact):
    estimated = {
        row.module: row[1:]
        for row in estimates.savings_estimate(spark, str(data_dir)).collect()
    }
    shares = exact(estimates_sql.EXACT_AFFECTED_SHARES)
    assert estimated == {
        module: (row_count, pytest.approx(share)) for module, row_count, share in shares
    }


def test_staleness_estimate_counts_all_rows(spark, data_dir, exact):
    [(row_count, share)] = exact(estimates_sql.EXACT_STALE_SHARE)
    assert tuple(estimates.staleness_estimate(spark, str(data_dir)).first()) == (
        row_count,
        pytest.approx(share),
    )


def test_refresh_timing_reports_rebuild_and_refresh_row_counts(spark, data_dir, exact):
    costs = {
        row.method: row for row in audits.refresh_timing(spark, str(data_dir)).collect()
    }
    assert costs["rebuild"].result_rows == len(exact(views_sql.CURRENT_PORTFOLIO))
    assert costs["refresh"].result_rows == len(exact(views_sql.REFRESHED_PORTFOLIO))
    assert costs["refresh"].joined_rows < costs["rebuild"].joined_rows
