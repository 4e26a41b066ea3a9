"""Catalog that maps each module of a data platform to its table, key column and change log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from joinwave.errors import WorkflowError
from joinwave.operators.keysets import KeySet
from joinwave.plans.model import Module
from joinwave.sources.changelogs import ChangeLog, get_valid_changes
from joinwave.sources.tables import TableCatalog


@dataclass(frozen=True)
class ModuleSpec:
    """A module's key column, change log table and change log timestamp column."""

    key: str
    log: str
    time_column: str = "update_ts"


class ModuleCatalog:
    """Loads modules and their change logs by the module's table name."""

    def __init__(self, tables: TableCatalog, specs: Mapping[str, ModuleSpec]) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.specs = dict(specs)
        self._modules: dict[str, Module] = {}

    def module(self, name: str) -> Module:
        return self.modules([name])[0]

    def modules(self, names: Iterable[str] | None = None) -> list[Module]:
        """Return the named modules (all modules by default)."""
        names = self._configured(names)
        for name, df in zip(names, self.tables.open_all(names)):
            self._modules.setdefault(name, Module(name, df, self.specs[name].key))
        return [self._modules[name] for name in names]

    def logs(self, names: Iterable[str] | None = None) -> list[ChangeLog]:
        """Return the change logs of the named modules (all modules by default)."""
        names = self._configured(names)
        log_dfs = self.tables.open_all(self.specs[name].log for name in names)
        return [
            ChangeLog(name, df, self.specs[name].key, self.specs[name].time_column)
            for name, df in zip(names, log_dfs)
        ]

    def log_streams(
        self, names: Iterable[str] | None = None, **options: str
    ) -> list[ChangeLog]:
        """Return the change logs as streams, passing ``options`` such as ``maxFilesPerTrigger`` to the source."""
        return [
            replace(log, rows=self.tables.stream(self.specs[log.module].log, **options))
            for log in self.logs(names)
        ]

    def seeds(
        self, names: Iterable[str], since: datetime, until: datetime | None = None
    ) -> KeySet:
        """Return the keys of the named modules that changed in ``[since, until)``."""
        names = self._configured(names)
        return KeySet.pin(get_valid_changes(self.logs(names), since, until), names)

    def _configured(self, names: Iterable[str] | None) -> list[str]:
        names = list(dict.fromkeys(self.specs if names is None else names))
        unknown_names = [name for name in names if name not in self.specs]
        if unknown_names:
            raise WorkflowError(
                f"no module is configured for table(s): {', '.join(unknown_names)}"
            )
        return names
