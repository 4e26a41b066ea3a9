"""Incremental refresh of multi-table joins on Spark.

Define the joins with ``Module``, ``Link`` and ``Workflow``, load the changed keys from the
change logs as a ``KeySet``, then call ``affected_keys`` or ``refresh_view``.
"""

from joinwave.operators.impact import affected_keys
from joinwave.operators.joins import evaluate
from joinwave.operators.keysets import KeySet
from joinwave.operators.propagation import propagate
from joinwave.operators.refresh import impacted_rows, refresh_view
from joinwave.plans.loader import load_workflow_file
from joinwave.plans.model import Link, Module, View, Workflow
from joinwave.sources.catalog import ModuleCatalog, ModuleSpec
from joinwave.sources.changelogs import ChangeLog
from joinwave.sources.scratch import scratch_scope
from joinwave.sources.store import ResultStore
from joinwave.sources.tables import CatalogTables, FolderTables

__all__ = [
    "CatalogTables",
    "ChangeLog",
    "FolderTables",
    "KeySet",
    "Link",
    "Module",
    "ModuleCatalog",
    "ModuleSpec",
    "ResultStore",
    "View",
    "Workflow",
    "affected_keys",
    "evaluate",
    "impacted_rows",
    "load_workflow_file",
    "propagate",
    "refresh_view",
    "scratch_scope",
]
