"""Build workflows from workflow documents, resolving their modules from a catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from joinwave.errors import WorkflowError
from joinwave.plans.documents import read_documents, with_validation_errors
from joinwave.plans.model import Input, Link, Workflow
from joinwave.sources.catalog import ModuleCatalog

# Marks an intermediate result that feeds a later step with the same target, as in "payees#0".
_INTERMEDIATE_MARKER = "#"


def load_validated_steps(
    documents: DataFrame, names: Sequence[str]
) -> dict[str, list[Row]]:
    """Return the join steps of the named documents. Raise ``WorkflowError`` if any is missing or invalid."""
    rows = with_validation_errors(
        documents.filter(F.col("workflow").isin(list(names)))
    ).collect()
    return {
        name: _require_single_valid_document(
            [row for row in rows if row.workflow == name], name
        )
        for name in names
    }


def load_workflows(
    documents: DataFrame, names: Sequence[str], catalog: ModuleCatalog
) -> dict[str, Workflow]:
    """Load the named workflows from a DataFrame of parsed documents."""
    return {
        name: _workflow(steps, catalog)
        for name, steps in load_validated_steps(documents, names).items()
    }


def load_workflow_file(path: str, catalog: ModuleCatalog) -> Workflow:
    """Load a workflow from a single multi-line JSON file."""
    try:
        documents = read_documents(catalog.spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise WorkflowError(f"workflow {str(path)!r} not found") from error
        raise
    return _workflow(
        _require_single_valid_document(
            with_validation_errors(documents).take(2), str(path)
        ),
        catalog,
    )


def load_stored_inputs(
    workflow: Workflow, catalog: ModuleCatalog
) -> dict[str, DataFrame]:
    """Load the stored table for each target that another link reads, keyed by target name."""
    table_names = [
        link.name
        for link in workflow.links
        if link not in workflow.outputs and not is_intermediate(link)
    ]
    return dict(zip(table_names, catalog.tables.open_all(table_names)))


def is_intermediate(link: Link) -> bool:
    """Return whether the link is an intermediate step of a target, with no table of its own."""
    _, marker, position = link.name.rpartition(_INTERMEDIATE_MARKER)
    return bool(marker) and position.isdigit()


def _require_single_valid_document(matches: Sequence[Row], name: str) -> list[Row]:
    if len(matches) != 1:
        raise WorkflowError(
            f"workflow {name!r} {'holds several documents' if matches else 'not found'}"
        )
    if matches[0].problems:
        raise WorkflowError(
            f"workflow {name!r} is invalid: {', '.join(matches[0].problems)}"
        )
    return matches[0].steps


def _workflow(steps: Sequence[Row], catalog: ModuleCatalog) -> Workflow:
    """Build a workflow from join steps. The join type defaults to inner.

    Each input resolves to the most recent preceding link with that target name, or otherwise to a module.
    """
    last_step_by_target = {
        step.target_name: position for position, step in enumerate(steps)
    }
    source_names = [
        name
        for step in steps
        for name in (step.left_table, step.right_table)
        if name not in last_step_by_target
    ]
    inputs: dict[str, Input] = {
        module.name: module for module in catalog.modules(source_names)
    }
    links = []
    for position, step in enumerate(steps):
        target = step.target_name
        name = (
            target
            if last_step_by_target[target] == position
            else f"{target}{_INTERMEDIATE_MARKER}{position}"
        )
        on = list(zip(step.left_columns, step.right_columns))
        inputs[target] = Link(
            name,
            inputs[step.left_table],
            inputs[step.right_table],
            on,
            step.join_type or "inner",
        )
        links.append(inputs[target])
    return Workflow(*links)
