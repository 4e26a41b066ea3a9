"""Load tables by name from the session catalog or from a directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from joinwave.concurrency import run_concurrently
from joinwave.errors import MissingTableError

_NOT_FOUND = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


class TableCatalog(ABC):
    """A catalog of named tables. Each is loaded once, so all steps of a job see the same file listing."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                self._opened[name] = self._read(name)
            except AnalysisException as error:
                if error.getCondition() in _NOT_FOUND:
                    raise MissingTableError(f"table {name!r} not found") from error
                raise
        return self._opened[name]

    def open_all(self, names: Iterable[str]) -> list[DataFrame]:
        """Load several tables concurrently, since listing files and reading schemas is I/O-bound."""
        names = list(names)
        run_concurrently(
            self.spark, self.__getitem__, sorted(set(names) - set(self._opened))
        )
        return [self[name] for name in names]

    @abstractmethod
    def stream(self, name: str, **options: str) -> DataFrame:
        """Return a streaming DataFrame of the table's existing and future rows."""

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table."""


class CatalogTables(TableCatalog):
    """Tables and views in the session catalog, such as ``sales.contracts``."""

    def stream(self, name: str, **options: str) -> DataFrame:
        return self.spark.readStream.options(**options).table(name)

    def _read(self, name: str) -> DataFrame:
        # The session may have cached a stale file listing for the table.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)


class FolderTables(TableCatalog):
    """Files or subdirectories named ``<table>.<format>`` in one directory, in a self-describing format."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")
        self._format = file_format

    def stream(self, name: str, **options: str) -> DataFrame:
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self._folder}/{{{name}.{self._format}}}"
        reader = self.spark.readStream.format(self._format).schema(self[name].schema)
        return reader.options(**options).load(pattern)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.format(self._format).load(
            f"{self._folder}/{name}.{self._format}"
        )
