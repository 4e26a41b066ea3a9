"""Jobs that read the platform's workflow documents."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinwave.concurrency import run_concurrently
from joinwave.errors import WorkflowError
from joinwave.jobs.publish import run_workflow
from joinwave.operators.impact import affected_keys
from joinwave.operators.merge import aligned_union
from joinwave.operators.profile import count_joinable_rows
from joinwave.operators.refresh import impacted_rows
from joinwave.plans import documents, lineage
from joinwave.plans.loader import load_validated_steps, load_workflows
from joinwave.procurement.platform import (
    LAST_REFRESH,
    MODULES,
    ProcurementPlatform,
    open_result_store,
)
from joinwave.sources.changelogs import seed_keys
from joinwave.sources.scratch import releases_scratch, write_scratch

logger = logging.getLogger(__name__)

CONFIGURED_WORKFLOWS = ["portfolio", "awards", "ledger", "split", "payees"]

AWARD_COLUMNS = [
    "project_id",
    "p_name",
    "p_status",
    "contract_id",
    "c_title",
    "c_value",
    "supplier_id",
    "s_name",
    "s_status",
]


@releases_scratch
def workflow_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str = "portfolio",
) -> DataFrame:
    """Run a registered workflow end to end and return the published keys.

    The workflow document is first copied to the result store as an audit record.
    """
    platform = ProcurementPlatform(spark, data_dir)
    store = open_result_store(spark, out_dir, "workflow_run")
    workflow_row = (
        platform.tables["workflow_docs"].filter(F.col("workflow") == workflow).first()
    )
    if workflow_row is None:
        raise WorkflowError(f"workflow {workflow!r} not found")
    document_file = store.root / "workflows" / f"{uuid.uuid4().hex}.json"
    document_file.create_text(workflow_row.document)

    published = run_workflow(document_file.path, platform, LAST_REFRESH, store)
    key_dfs = [
        published.read(name).select(
            F.lit(name).alias("module"),
            F.col(MODULES[name].key).cast("string").alias("pk"),
        )
        for name in published.state["modules"]
    ]
    return aligned_union(*key_dfs)


@releases_scratch
def workflow_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actions in each workflow document and flag documents that cannot be parsed."""
    return documents.list_actions(ProcurementPlatform(spark, data_dir).documents)


@releases_scratch
def join_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the join steps in each workflow document, with join columns as comma-separated strings."""
    steps_df = documents.join_steps(ProcurementPlatform(spark, data_dir).documents)
    return steps_df.withColumns(
        {
            column: F.array_join(column, ",")
            for column in ("left_columns", "right_columns")
        }
    )


@releases_scratch
def join_key_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each step's join key pairs. Steps whose keys cannot be paired are published as ``rejected_steps``."""
    steps_df = write_scratch(
        documents.join_steps(ProcurementPlatform(spark, data_dir).documents)
    )
    store = open_result_store(spark, out_dir, "join_key_pairs")
    report = store.publish({"rejected_steps": documents.find_unpaired_steps(steps_df)})
    if rejected_count := report.read("rejected_steps").count():
        logger.warning(
            "%d steps have unusable column lists; see rejected_steps in %s",
            rejected_count,
            store.root.path,
        )
    return documents.explode_join_key_pairs(steps_df)


@releases_scratch
def workflow_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors that prevent each workflow from running."""
    return documents.find_problems(ProcurementPlatform(spark, data_dir).documents)


@releases_scratch
def workflow_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream source tables of each join target across all workflows."""
    return lineage.source_tables(ProcurementPlatform(spark, data_dir).documents)


@releases_scratch
def stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join targets, across all workflows, that need a refresh because an upstream module changed."""
    platform = ProcurementPlatform(spark, data_dir)
    seed_counts_df = seed_keys(platform.logs(), LAST_REFRESH).groupBy("module").count()
    return lineage.find_stale_targets(
        platform.documents, dict(seed_counts_df.collect())
    )


@releases_scratch
def multi_workflow_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys affected by one batch of changes in each configured workflow."""
    platform = ProcurementPlatform(spark, data_dir)
    workflows = load_workflows(platform.documents, CONFIGURED_WORKFLOWS, platform)
    seeds = platform.seeds(MODULES, LAST_REFRESH)

    def get_workflow_keys(name: str) -> DataFrame:
        return affected_keys(workflows[name], seeds).rows.select(
            F.lit(name).alias("workflow"), "module", "pk"
        )

    return aligned_union(*run_concurrently(spark, get_workflow_keys, workflows))


@releases_scratch
def workflow_impacted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impacted rows of the ``awards`` workflow, using its declared join types."""
    platform = ProcurementPlatform(spark, data_dir)
    workflow = load_workflows(platform.documents, ["awards"], platform)["awards"]
    affected = affected_keys(workflow, platform.changes(workflow))
    return impacted_rows(workflow.outputs[-1], affected, AWARD_COLUMNS)


@releases_scratch
def module_scan(
    spark: SparkSession, data_dir: str, workflow: str = "ledger"
) -> DataFrame:
    """Count the total and joinable rows in both inputs of each join step in a workflow."""
    platform = ProcurementPlatform(spark, data_dir)
    steps = load_validated_steps(platform.documents, [workflow])[workflow]
    inputs = [
        (step, side, step[f"{side}_table"])
        for step in steps
        for side in ("left", "right")
    ]
    input_dfs = platform.tables.open_all(name for _, _, name in inputs)
    count_dfs = [
        count_joinable_rows(name, df, step[f"{side}_columns"]).select(
            F.lit(step.action_pos).alias("action_pos"),
            F.lit(step.step_pos).alias("step_pos"),
            F.lit(side).alias("side"),
            "*",
        )
        for (step, side, name), df in zip(inputs, input_dfs)
    ]
    return aligned_union(*count_dfs)
