"""Module, join and materialized view definitions for the procurement platform."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from joinwave.operators.audit import ForeignKey
from joinwave.operators.keysets import KeySet
from joinwave.plans.documents import parse_documents
from joinwave.plans.model import Input, Link, View, Workflow
from joinwave.sources.catalog import ModuleCatalog, ModuleSpec
from joinwave.sources.scratch import get_shared_folder
from joinwave.sources.store import ResultStore
from joinwave.sources.tables import FolderTables

# Timestamp of the last materialized view refresh.
LAST_REFRESH = datetime(2023, 7, 1)

PROJECTS = "projects"
SUPPLIERS = "supplier_profiles"
CONTRACTS = "contracts"
SPEND = "spend_objects"

MODULES = {
    PROJECTS: ModuleSpec(key="project_id", log="project_log"),
    SUPPLIERS: ModuleSpec(key="supplier_id", log="supplier_log"),
    CONTRACTS: ModuleSpec(key="contract_id", log="contract_log"),
    SPEND: ModuleSpec(key="objectcode", log="spend_log"),
}

SOURCING_COLUMNS = [
    "project_id",
    "p_supplier_id",
    "p_name",
    "p_status",
    "p_budget",
    "supplier_id",
    "s_name",
    "s_country",
]
PORTFOLIO_COLUMNS = [
    *SOURCING_COLUMNS,
    "contract_id",
    "c_project_id",
    "c_status",
    "c_owner",
    "c_approver",
    "c_value",
]
BILLING_COLUMNS = [
    "contract_id",
    "c_project_id",
    "c_status",
    "c_currency",
    "objectcode",
    "o_amount",
    "o_posted_on",
]
VIEW_COLUMNS = {
    "sourcing_view": SOURCING_COLUMNS,
    "portfolio_view": PORTFOLIO_COLUMNS,
    "billing_view": BILLING_COLUMNS,
}

PROJECT_JOIN_KEYS = [("project_id", "c_project_id")]


class ProcurementPlatform(ModuleCatalog):
    """Catalog of the platform's tables, loaded lazily from a single directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(FolderTables(spark, data_dir), MODULES)

    @cached_property
    def sourcing(self) -> Link:
        """Full outer join of projects and suppliers on the project's lead supplier."""
        projects, suppliers = self.modules([PROJECTS, SUPPLIERS])
        return Link(
            "sourcing_view",
            projects,
            suppliers,
            [("p_supplier_id", "supplier_id")],
            "full",
        )

    @cached_property
    def portfolio(self) -> Link:
        """Left join of sourcing to contracts on project ID (a left-deep join tree)."""
        *_, contracts = self.modules([PROJECTS, SUPPLIERS, CONTRACTS])
        return Link(
            "portfolio_view", self.sourcing, contracts, PROJECT_JOIN_KEYS, "left"
        )

    @cached_property
    def billing(self) -> Link:
        """Inner join of contracts and spend objects on contract ID and currency."""
        join_keys = [("contract_id", "o_contract_id"), ("c_currency", "o_currency")]
        return Link("billing_view", *self.modules([CONTRACTS, SPEND]), join_keys)

    @cached_property
    def spending(self) -> Link:
        """Left join of contracts to spend objects on contract ID, regardless of currency."""
        return Link(
            "spending",
            *self.modules([CONTRACTS, SPEND]),
            [("contract_id", "o_contract_id")],
            "left",
        )

    @cached_property
    def payees(self) -> Link:
        """Left join of spending to suppliers on each spend object's payee."""
        *_, suppliers = self.modules([CONTRACTS, SPEND, SUPPLIERS])
        return Link(
            "payees",
            self.spending,
            suppliers,
            [("o_supplier_id", "supplier_id")],
            "left",
        )

    @cached_property
    def ledger(self) -> Link:
        """Inner join of sourcing and billing (a bushy join tree over all four modules)."""
        self.tables.open_all(MODULES)
        return Link("ledger", self.sourcing, self.billing, PROJECT_JOIN_KEYS)

    @cached_property
    def awards(self) -> Link:
        """Join of contracts to their awarded supplier, then to their project (a right-deep join tree)."""
        projects, suppliers, contracts = self.modules([PROJECTS, SUPPLIERS, CONTRACTS])
        awarded = Link(
            "awarded", contracts, suppliers, [("c_supplier_id", "supplier_id")]
        )
        return Link("awards", projects, awarded, PROJECT_JOIN_KEYS, "right")

    @cached_property
    def foreign_keys(self) -> list[ForeignKey]:
        projects, suppliers, contracts, spend = self.modules()
        return [
            ForeignKey(projects, "p_supplier_id", suppliers),
            ForeignKey(contracts, "c_supplier_id", suppliers),
            ForeignKey(spend, "o_supplier_id", suppliers),
            ForeignKey(contracts, "c_project_id", projects),
            ForeignKey(contracts, "c_parent_id", contracts),
            ForeignKey(spend, "o_contract_id", contracts),
        ]

    @cached_property
    def documents(self) -> DataFrame:
        """All parsed workflow documents."""
        return parse_documents(self.tables["workflow_docs"])

    def view(self, link: Link) -> View:
        """Return the materialized sourcing, portfolio or billing view as of the last refresh."""
        return View(link, self.tables[link.name], VIEW_COLUMNS[link.name])

    def changes(self, source: Input | Workflow) -> KeySet:
        """Return the keys logged as changed in the source's modules since the last refresh."""
        return self.seeds([module.name for module in source.modules], LAST_REFRESH)


def open_result_store(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> ResultStore:
    """Open the result store at ``out_dir``, defaulting to a new one in the cluster's shared folder."""
    default_subdir = f"joinwave-results/{job_name}-{uuid.uuid4().hex}"
    return ResultStore(
        spark, out_dir or (get_shared_folder(spark) / default_subdir).path
    )
