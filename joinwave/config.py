"""Job configuration for the CLI."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from joinwave.errors import ConfigurationError
from joinwave.sources.catalog import ModuleCatalog, ModuleSpec
from joinwave.sources.files import HadoopPath
from joinwave.sources.store import ResultStore
from joinwave.sources.tables import CatalogTables, FolderTables


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a workflow and its inputs and outputs.

    ``tables`` is a directory of Parquet tables; if unset, table names are resolved in the session
    catalog. ``columns`` selects the columns of each target view, defaulting to all of its modules' columns.
    """

    workflow: str
    modules: Mapping[str, ModuleSpec]
    since: datetime
    output: str
    tables: str | None = None
    columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> JobConfig:
        config_file = HadoopPath(spark, path)
        if not config_file.exists():
            raise ConfigurationError(f"configuration {path} not found")
        try:
            raw_config = json.loads(config_file.read_text())
            modules = {
                name: ModuleSpec(**spec)
                for name, spec in dict(raw_config["modules"]).items()
            }
            return cls(
                **{
                    **raw_config,
                    "modules": modules,
                    "since": datetime.fromisoformat(raw_config["since"]),
                }
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ConfigurationError(
                f"configuration {path} is invalid: {error!r}"
            ) from error

    def catalog(self, spark: SparkSession) -> ModuleCatalog:
        """Return a new catalog reflecting the current state of the modules."""
        return ModuleCatalog(
            FolderTables(spark, self.tables) if self.tables else CatalogTables(spark),
            self.modules,
        )

    def store(self, spark: SparkSession, name: str) -> ResultStore:
        return ResultStore(spark, (HadoopPath(spark, self.output) / name).path)
