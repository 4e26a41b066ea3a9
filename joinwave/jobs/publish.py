"""Workflow execution and publishing of the keys and rows affected by a batch of changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from joinwave.functions.columns import cols
from joinwave.operators.deltas import LinkDeltas
from joinwave.operators.keysets import KeySet
from joinwave.operators.neighbours import KeyProjections
from joinwave.operators.propagation import propagate
from joinwave.plans.loader import load_workflow_file, load_stored_inputs
from joinwave.plans.model import Workflow
from joinwave.sources.catalog import ModuleCatalog
from joinwave.sources.scratch import scratch_scope
from joinwave.sources.store import ResultStore, Version

GROWTH_TABLE = "key_growth"


def build_result_tables(
    workflow: Workflow,
    affected_keys: KeySet,
    deltas: LinkDeltas | None = None,
    keys_only: bool = False,
) -> dict[str, DataFrame]:
    """Map each module name to its affected keys, and ``merged_<link>`` to each link's delta.

    Deltas are deduplicated and contain the key and join columns, or just the keys if ``keys_only`` is set.
    """
    tables = {
        name: affected_keys.of(module).rows
        for name, module in workflow.modules_by_name.items()
    }
    for link, delta in (deltas or LinkDeltas(workflow)).of_keys(affected_keys).items():
        tables[f"merged_{link.name}"] = (
            delta.select(cols(link.keys)) if keys_only else delta
        ).distinct()
    return tables


def run_workflow(
    workflow_file: str,
    catalog: ModuleCatalog,
    since: datetime,
    store: ResultStore,
    *,
    until: datetime | None = None,
    use_stored_results: bool = True,
    max_rounds: int | None = None,
) -> Version:
    """Propagate logged changes through a workflow's joins and publish the results.

    The output of ``build_result_tables`` and ``key_growth`` are committed as one version of ``store``
    after propagation completes. With ``use_stored_results``, a target used by a downstream step is read
    from the table of the same name, even if stale, instead of being recomputed.
    """
    workflow = load_workflow_file(workflow_file, catalog)
    stored_inputs = load_stored_inputs(workflow, catalog) if use_stored_results else {}
    with scratch_scope(catalog.spark):
        seeds = catalog.seeds(workflow.module_names, since, until)
        key_projections = KeyProjections.of(workflow, seeds, stored_inputs)
        propagation = propagate(
            workflow,
            seeds,
            stored=stored_inputs,
            max_rounds=max_rounds,
            reach=key_projections,
        )
        tables = build_result_tables(
            workflow,
            KeySet.pin(propagation.keys, workflow.module_names),
            key_projections.deltas(),
        )
        tables[GROWTH_TABLE] = propagation.growth()
        return store.publish(
            tables, modules=workflow.module_names, since=since.isoformat()
        )
